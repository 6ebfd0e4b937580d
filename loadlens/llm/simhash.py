"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes, bit by bit, the majority over the hashes of a text's word
shingles. Fingerprints at few differing bits are found by anchor points:

* The 64 bits are cut into three parts. Of two fingerprints that differ in at
  most ``max_distance`` bits, one part differs in at most a third of that.
* The anchors of a part are the words of a covering code: a Hamming code on its
  first 15 bits, every value on the rest. No value is further than one bit
  (the covering radius) from an anchor.
* Each part is copied to every anchor within the covering radius plus the
  part's share of the distance. Two close parts meet at the anchor nearest to
  either of them, so comparing per anchor finds every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.frames import id_and_text, map_texts
from loadlens.session import materialize, ship_python_steps

SEED = 42
PARTS = ((0, 21), (21, 21), (42, 22))  # first bit and width of each part
CODE_BITS, RADIUS = 15, 1
CHUNK = 100_000  # shingles hashed at once
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, 0 for one without words."""
    words = text.lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""

    def step(_, texts):
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"fingerprint": pa.array(found.view(np.int64))}

    return map_texts(id_and_text(docs, id_col, text_col), "fingerprint long", step)


def _syndrome(bits: int) -> int:
    """Which of the first 15 bits to flip, counted from 1, to reach a code word; 0 for a code word."""
    found = 0
    for k in range(CODE_BITS):
        if bits >> k & 1:
            found ^= k + 1
    return found


def _flips(width: int, reach: int) -> list[list[int]]:
    """By syndrome: the flips of at most ``reach`` bits that lead from a part to an anchor."""
    by_syndrome: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(reach + 1):
        for places in combinations(range(width), n):
            mask = sum(1 << p for p in places)
            by_syndrome[_syndrome(mask)].append(mask)
    return by_syndrome


def _flipped(part: Column, offset: Column) -> Callable[[Column], Column]:
    return lambda mask: part.bitwiseXOR(mask) + offset


def anchors(value: Column, max_distance: int) -> Column:
    """The cells (part and anchor, as one long) that a fingerprint is copied to."""
    share = max_distance // len(PARTS)
    cells = []
    for number, (first, width) in enumerate(PARTS):
        part = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        syndrome = F.lit(0)
        for bit in range(4):
            checked = sum(1 << k for k in range(CODE_BITS) if (k + 1) >> bit & 1)
            syndrome = syndrome + (F.bit_count(part.bitwiseAND(F.lit(checked))) % 2) * (1 << bit)
        flips = F.array(*(F.array(*(F.lit(m).cast("long") for m in masks)) for masks in _flips(width, RADIUS + share)))
        offset = F.lit(number << 32).cast("long")
        cells.append(F.transform(F.get(flips, syndrome), _flipped(part, offset)))
    return F.concat(*cells)


def cell_links(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one cell that are reachable from each other.

    Each fingerprint is compared with those not reached yet, so a group of g
    close fingerprints gives g - 1 links and not all of its pairs.
    """
    if len(values) ** 2 <= PAIRS_AT_ONCE:
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_distance
        if np.count_nonzero(close) == len(values):
            return []
    links, left = [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                links.append((np.full(len(found), at), found))
                reached.extend(found)
    return links


def links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints in column ``fingerprint``
    that connect whatever is connected by steps of at most ``max_distance`` bits."""
    ship_python_steps()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cells, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(cells, prints):
            found = []
            if len(cells):
                for group in np.split(prints, np.flatnonzero(np.diff(cells)) + 1):
                    if len(group) > 1:
                        found += cell_links(group, max_distance)
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        parts = []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            if not len(cells):
                continue
            parts.append((cells, prints))
            if cells[0] != cells[-1] or (len(parts) > 1 and parts[0][0][0] != cells[-1]):
                held_cells, held = (np.concatenate(x) for x in zip(*parts))
                cut = np.searchsorted(held_cells, held_cells[-1])  # the last cell may go on
                yield linked(held_cells[:cut], held[:cut])
                parts = [(held_cells[cut:], held[cut:])]
        if parts:
            yield linked(*(np.concatenate(x) for x in zip(*parts)))

    return (
        values.select(F.explode(anchors(F.col("fingerprint"), max_distance)).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits) and ``component``,
    the smallest id that is reachable over links of at most ``max_distance`` bits.

    Words are separated by white space, A-Z is lower-cased. A text of fewer words
    than a shingle is one shingle; texts without words (null, empty, blank) have
    fingerprint zero and are linked like any other. Repeated rows are repeated in
    the result. A null id is larger than any other; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    found = connected_components(links(distinct, max_distance))
    in_component = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = in_component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = in_component.join(smallest, "component").select("fingerprint", "component_id")
    own = materialize(  # a table of its own, so that Spark can split the join below at a frequent fingerprint
        distinct.join(joined, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component")
        )
    )
    return prints.join(own, "fingerprint", "left").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component"
    )
