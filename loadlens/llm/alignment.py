"""How the tokens of two tokenizers line up.

Both tokenizers cut the same bytes, so a token is a byte interval. The intervals of
both are sorted by start; where one starts at or beyond the furthest end so far, both
tokenizers end a token there and a new group begins. Every place where a token of either
starts, up to the next such place, lies in exactly one token of each: that is one link.

Counting the links of the whole corpus takes a second look at every document. Texts are
tokenized once; the linked pairs of each document are stored for it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import id_and_text, map_batches, map_texts, stored

MAX_SHARED_PAIRS = 4_000_000  # pairs whose counts every worker holds, 16 bytes each
CHUNK_BYTES = 1_000_000  # text aligned at a time

# The split rule of byte-level vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_tokens(vocabulary: bytes) -> dict[bytes, int]:
    """Bytes and id of each ordinary token in a byte-level BPE file (JSON).

    Its merges must stand in the order of their ids, which then rank them.
    """
    parsed = json.loads(vocabulary)
    alphabet = byte_alphabet()
    special = {token["content"] for token in parsed["added_tokens"]}
    entries = parsed["model"]["vocab"]
    merged = [entries["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of their ids")
    return {bytes(alphabet[c] for c in entry): i for entry, i in entries.items() if entry not in special}


def piece_bytes(piece: str) -> bytes:
    """The text of a sentence piece: U+2581 is a space, ``<0x0A>`` the byte 10."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Both tokenizers and the tables that put their tokens into bytes and text."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = byte_tokens(byte_vocabulary)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_size = np.array([len(t) for t in self.a_bytes])
        self.b_size = np.array([len(t) for t in self.b_bytes])
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        # An id with what follows it: A's end with , or | and B's with , or ; or nothing.
        self.words = [f"{i}{end}" for end in (",", "|") for i in range(n_a)]
        self.words += [f"{i}{end}" for end in (",", ";", "") for i in range(n_b)]

    def tokens(self, texts: list[bytes]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both for each text; none if either does not give back its bytes."""
        decoded = [t.decode() for t in texts]
        for text, whole, b in zip(decoded, texts, self.b.encode(decoded, num_threads=1)):
            if text:
                a, spaced = self.a.encode_ordinary(" " + text), b" " + whole
                if b"".join(map(self.a_bytes.__getitem__, a)) == spaced == b"".join(map(self.b_bytes.__getitem__, b)):
                    yield a, b
                    continue
            yield [], []

    def align(self, texts: list[bytes]) -> dict[str, np.ndarray | list]:
        """Counts, digest and linked pairs of each text, all of them at once."""
        ids = list(self.tokens(texts))
        n_a, n_b = (np.array([len(pair[side]) for pair in ids]) for side in (0, 1))
        a, b = (np.array([i for pair in ids for i in pair[side]], np.int64) for side in (0, 1))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        start = np.concatenate([a_end - self.a_size[a], b_end - self.b_size[b]])
        end = np.concatenate([a_end, b_end])
        of_b = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((of_b, start))
        start, end, of_b = start[order], end[order], of_b[order]

        reach = np.maximum.accumulate(end)
        opens = np.ones(len(start), bool)
        opens[1:] = start[1:] >= reach[:-1]
        group = np.cumsum(opens) - 1
        a_group, b_group = group[of_b == 0], group[of_b == 1]

        # A link for each place where tokens start: the latest token of either side.
        last = np.ones(len(start), bool)
        last[:-1] = start[1:] != start[:-1]
        seen_b = np.cumsum(of_b)[last]
        link_a, link_b = np.flatnonzero(last) - seen_b, seen_b - 1
        doc = np.repeat(np.arange(len(ids)), n_a)
        links = doc[link_a] << 40 | a[link_a] * len(self.b_bytes) + b[link_b]
        pairs, times = np.unique(links, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(1, len(ids)) << 40)

        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(doc[opens[of_b == 0]], minlength=len(ids)),
            "n_links": np.bincount(doc[link_a], minlength=len(ids)),
            "groups_sha256": self._digests(a, b, a_group, b_group, n_a, n_b),
            "pairs": [p.tobytes() for p in np.split((pairs & (1 << 40) - 1).astype(np.uint32), cuts)],
            "times": [t.tobytes() for t in np.split(times.astype(np.uint32), cuts)],
        }

    def _digests(self, a, b, a_group, b_group, n_a, n_b) -> list[str]:
        """SHA-256 of each text's groups in writing; empty without tokens."""
        a_ends, b_ends = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
        b_ends = b_ends.astype(int)
        b_ends[np.cumsum(n_b)[n_b > 0] - 1] = 2  # nothing follows the last one of a text
        words = np.empty(len(a) + len(b), np.int64)
        a_until, b_until = np.cumsum(np.bincount(a_group)), np.cumsum(np.bincount(b_group))  # end of each group
        words[np.arange(len(a)) + np.append(0, b_until)[a_group]] = a + a_ends * len(self.a_bytes)
        words[np.arange(len(b)) + a_until[b_group]] = b + b_ends * len(self.b_bytes) + 2 * len(self.a_bytes)
        written = list(map(self.words.__getitem__, words.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        return [
            hashlib.sha256("".join(written[stop - n : stop]).encode()).hexdigest() if n else ""
            for stop, n in zip(stops, (n_a + n_b).tolist())
        ]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def aligned_tokens(
    docs: DataFrame,
    byte_vocabulary: bytes,
    piece_model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_shared_pairs: int = MAX_SHARED_PAIRS,
) -> DataFrame:
    """Per document, how tokenizer A (a byte-level BPE file) and B (a sentence-piece model)
    cut ``space + text``: ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A pair's count is the number of links of the whole corpus that hold it. ``count_sum``
    adds it up over the document's links; ``n_best`` counts those links whose pair is the most
    frequent of its B token, ties included. Texts that are null, empty or not given back
    byte for byte by both have no tokens: zeros and an empty digest. Repeated documents
    count each time.

    The ``max_shared_pairs`` most frequent counts go to every worker; documents meet the
    counts of rarer pairs in a join.
    """
    rows = id_and_text(docs, id_col, text_col)
    models = rows.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    ready = []  # each task builds its own

    def align(_, texts):
        if not ready:
            ready.append(Aligner(*models.value))
        parts = [ready[0].align(chunk) for chunk in _chunks(texts)]
        return {
            name: np.concatenate([p[name] for p in parts]) if name.startswith("n_") else [v for p in parts for v in p[name]]
            for name in parts[0]
        }

    schema = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    cut = stored(map_texts(rows, schema, align).withColumn("row", F.monotonically_increasing_id()))
    return _with_counts(cut, len(Aligner(byte_vocabulary, piece_model).b_bytes), max_shared_pairs)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and times of a batch's rows one after the other, and the number of each row's."""
    pairs, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).astype(np.int64) for c in ("pairs", "times"))
    return pairs, times, np.array([len(p) // 4 for p in batch.column("pairs").to_pylist()], np.int64)


def _pair_counts(cut: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            pairs, times, _ = _arrays(batch)
            found, at = np.unique(pairs, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, times, len(found)).astype(np.int64))], ["pair", "n"])

    return map_batches(cut.select("pairs", "times"), "pair long, n long", count).groupBy("pair").agg(F.sum("n").alias("n"))


def _with_counts(cut: DataFrame, n_b: int, max_shared_pairs: int) -> DataFrame:
    context = cut.sparkSession.sparkContext
    counts = stored(_pair_counts(cut))
    tops = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(n_b, np.int64)
    best[tops["b"].to_numpy()] = tops["n"].to_numpy()
    frequent = counts.orderBy(F.desc("n"), "pair").limit(max_shared_pairs).orderBy("pair").toArrow()
    known = context.broadcast((frequent["pair"].to_numpy(), frequent["n"].to_numpy(), best))

    def lookup(pairs):
        codes, numbers, _ = known.value
        at = np.minimum(np.searchsorted(codes, pairs), len(codes) - 1)
        return np.where(codes[at] == pairs, numbers[at], 0) if len(codes) else np.zeros(len(pairs), np.int64)

    def add_up(batches):
        for batch in batches:
            pairs, times, sizes = _arrays(batch)
            number, row = lookup(pairs), np.repeat(np.arange(len(sizes)), sizes)
            is_best = number == known.value[2][pairs % n_b]
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], row, times * is_best)
            np.add.at(sums[1], row, times * number)
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n not in ("pairs", "times")]
            names = [n for n in batch.schema.names if n not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    kept = cut.select("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    found = map_batches(cut, schema, add_up)
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if len(frequent) < max_shared_pairs:
        return found.select(*columns)

    def rare(batches):
        for batch in batches:
            pairs, times, sizes = _arrays(batch)
            left = lookup(pairs) == 0
            row = np.repeat(batch.column("row").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(v[left]) for v in (row, pairs, times)], ["row", "pair", "times"])

    top = cut.sparkSession.createDataFrame(tops).toDF("b", "top")
    more = (
        map_batches(cut, "row long, pair long, times long", rare)
        .join(counts, "pair")
        .join(top, F.col("pair") % n_b == F.col("b"))
        .groupBy("row")
        .agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times"))).alias("b"), F.sum(F.col("times") * F.col("n")).alias("s"))
    )
    with_rare = found.join(more, "row", "left")
    return with_rare.select(
        *[
            (F.col(c) + F.coalesce(more[extra], F.lit(0))).alias(c) if (extra := {"n_best": "b", "count_sum": "s"}.get(c)) else c
            for c in columns
        ]
    )
