"""Benchmark passages inside training documents, by Wu-Manber search over words.

The patterns are all windows of consecutive benchmark words. The search looks at
the last words of the place where a pattern could end: a shift table says how many
words can be skipped before any pattern may end there. Where the shift is zero, a hash
of the suffix read so far, as long as a pattern, picks the bucket of patterns that are
compared word by word.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import id_and_text, map_texts, share

WINDOW = 13
BLOCK_BYTES = 32_000_000  # benchmark text searched for in one pass
SPREAD = 1_000_003  # sets the first word of a block apart from the second
# Everything in ASCII but digits and letters separates words; other characters belong to them.
_BREAKS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_BREAKS).split()


class Patterns:
    """Search tables for patterns of ``length`` words: all windows of some items.

    ``text`` holds the numbers of all benchmark words. The tables are flat arrays that take
    a few bytes a word. Blocks that share a place in ``shift`` share the smallest shift.
    """

    def __init__(self, length: int, text: np.ndarray, items: list[tuple[int, int, int]]):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        n_words = sum(size for _, _, size in items)
        self.mask = (1 << (2 * n_words).bit_length()) - 1
        self.shift_mask = (1 << (8 * n_words).bit_length()) - 1  # mostly free, so that most shifts are long
        starts = np.concatenate([np.arange(at, at + size - length + 1) for _, at, size in items])
        owners = np.repeat([item for item, _, _ in items], [size - length + 1 for _, _, size in items])
        self.shift = np.full(self.shift_mask + 1, self.longest, np.min_scalar_type(self.longest))
        for end in range(self.block, length + 1):  # the smallest shift comes last and stays
            first, last = (text[starts + place].astype(np.int64) for place in (end - self.block, end - 1))
            self.shift[(first * SPREAD + last) & self.shift_mask] = length - end
        packed, width = text.tobytes(), text.itemsize
        windows = (packed[at * width : (at + length) * width] for at in starts.tolist())
        suffixes = np.fromiter((crc32(w) & self.mask for w in windows), np.int64, len(starts))
        order = np.argsort(suffixes, kind="stable")
        self.starts, self.owners = starts[order].astype(np.int32), owners[order].astype(np.int32)
        self.bucket = np.searchsorted(suffixes[order], np.arange(self.mask + 2)).astype(np.int32)

    def occurrences(
        self, words: list[bytes], number: Callable[[bytes, int], int], text: np.ndarray
    ) -> Iterable[tuple[int, list[int]]]:
        """Start of each occurrence, with the items it stands in when it is met first.

        Only the words it looks at are turned into their ``number``.
        """
        shift, shift_mask, block, length = memoryview(self.shift), self.shift_mask, self.block, self.length
        met: dict[bytes, bool] = {}
        end, last = length, len(words)
        while end <= last:
            step = shift[(number(words[end - block], -1) * SPREAD + number(words[end - 1], -1)) & shift_mask]
            if step:
                end += step
                continue
            suffix = array("i", [number(word, -1) for word in words[end - length : end]]).tobytes()
            items = []
            if suffix not in met:
                at = crc32(suffix) & self.mask
                for i in range(self.bucket[at], self.bucket[at + 1]):
                    if text[self.starts[i] : self.starts[i] + length].tobytes() == suffix:
                        items.append(int(self.owners[i]))
                met[suffix] = bool(items)
            if met[suffix]:
                yield end - length, items
            end += 1


class Benchmark:
    """Benchmark items, ready to be searched for: one table for the full windows and one for
    each length of shorter items."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        self.names: list[str] = []
        self.numbers: dict[bytes, int] = {}
        text, by_length = array("i"), defaultdict(list)
        for name, content in items:
            words = words_of(content)
            if words:
                by_length[min(window, len(words))].append((len(self.names), len(text), len(words)))
                text.extend(self.numbers.setdefault(word, len(self.numbers)) for word in words)
                self.names.append(name)
        self.text = np.array(text, np.int32)
        self.tables = [Patterns(length, self.text, found) for length, found in sorted(by_length.items())]

    def hits(self, words: list[bytes]) -> tuple[list[dict[str, int]], set[str]]:
        """Covered stretches, in order and apart from each other, and the items found."""
        places, found = [], set()
        for table in self.tables:
            for start, items in table.occurrences(words, self.numbers.get, self.text):
                found.update(self.names[i] for i in items)
                places.append((start, start + table.length))
        stretches: list[dict[str, int]] = []
        for start, end in sorted(places):
            if stretches and start <= stretches[-1]["end"]:
                stretches[-1]["end"] = max(end, stretches[-1]["end"])
            else:
                stretches.append({"start": start, "end": end})
        return stretches, found


def blocks_of(benchmark: DataFrame, block_bytes: int) -> Iterable[list[tuple[str, bytes]]]:
    """The benchmark in pieces of bounded size, fetched one after the other."""
    held, size = [], 0
    for row in benchmark.toLocalIterator():
        held.append(("" if row["id"] is None else str(row["id"]), row["text"].encode()))
        size += len(held[-1][1])
        if size >= block_bytes:
            yield held
            held, size = [], 0
    yield held


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    min_share: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: ``id, n_words, n_hit`` (words inside any occurrence of a window),
    ``n_items, items_sha256`` (the items met, sorted as text, comma-joined) and
    ``contaminated`` (at least one hit, and hits make up ``min_share`` of the words).

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. An
    item shorter than a window is one window; items without words never match. Null
    texts have no words. Items that share an id count once; a null item id reads as
    empty text. Repeated documents are judged one by one. A benchmark larger than
    ``block_bytes`` is searched for in several passes whose hits are merged.
    """
    rows = id_and_text(docs, id_col, text_col)
    passes = []
    for items in blocks_of(id_and_text(benchmark, item_col, item_text_col), block_bytes):
        searched = share(rows.sparkSession, Benchmark(items, window))

        def step(_, texts, searched=searched):
            columns = {"digest": [], "n_words": [], "stretches": [], "items": []}
            for text in texts:
                words = words_of(text)
                stretches, found = searched().hits(words)
                for name, value in zip(columns, (hashlib.sha256(text).digest(), len(words), stretches, sorted(found))):
                    columns[name].append(value)
            return columns

        passes.append(map_texts(rows, "digest binary, n_words long, stretches array<struct<start:long,end:long>>, items array<string>", step))
    found = passes[0] if len(passes) == 1 else _merged(passes)
    return found.withColumn("n_hit", _covered("stretches")).select(
        "id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share).cast("decimal(10,6)"))).alias(
            "contaminated"
        ),
    )


def _covered(stretches: str) -> Column:
    """Words inside any of the sorted stretches."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, at: Column) -> Column:
        end = F.greatest(done["end"], at["end"])
        return F.struct(end.alias("end"), (done["words"] + end - F.greatest(done["end"], at["start"])).alias("words"))

    return F.aggregate(stretches, start, add, lambda done: done["words"])


def _merged(passes: list[DataFrame]) -> DataFrame:
    """The passes over several benchmark blocks as one: hits and items of each document together.

    Equal rows (same id and text) have equal hits; they are counted and repeated again.
    """
    numbered = [found.withColumn("pass", F.lit(number)) for number, found in enumerate(passes)]
    return (
        reduce(DataFrame.union, numbered)
        .groupBy("id", "digest", "n_words")
        .agg(
            F.array_sort(F.flatten(F.collect_set("stretches"))).alias("stretches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.count(F.when(F.col("pass") == 0, 1)).alias("copies"),
        )
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    )
