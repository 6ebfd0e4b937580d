"""Long passages that stand in an earlier document too, found with compressed text indexes.

Indexing everything and searching for everything grows with the square of the corpus, so
the corpus is cut into shards by content. A window of words belongs to the shard of its
anchor, the smallest hash among its word groups: equal windows have equal anchors and
meet. Neighbouring windows mostly share their anchor and travel as one segment, and only
segments whose anchor occurs in several documents travel at all, each distinct one once.

A shard is an FM-index: the Burrows-Wheeler transform of its segments in a wavelet
matrix. Each segment is matched against it from its last word to its first, which gives
the first document that holds each of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import map_batches, stored

GRAM = 8  # words hashed together to find anchors
SEGMENT = 64  # windows that travel together at most
MAX_GROUP = 20_000  # segments; the windows of more frequent anchors travel one by one
BLOCK_WORDS = 1_000_000  # words of one index

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits count."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RunHashes:
    """Hashes of any runs of a sequence, from prefix sums of a polynomial (modulo 2^64)."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.powers):
            size = 2 * len(values) + 1
            for name, base in (("powers", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return mixed((sums[stop] - sums[start]) * self.inverse[start] + (stop - start).astype(np.uint64))


RUN_HASHES = RunHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are what stands between white space."""
    codes = np.frombuffer(text, np.uint8)
    space = np.ones(len(codes) + 2, bool)
    space[1:-1] = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return RUN_HASHES(_BYTES[codes], edges[::2], edges[1::2])


def segments_of(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first word and number of windows of each segment of a text."""
    windows = len(words) - window + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 4
    gram = min(GRAM, window)
    at = np.arange(len(words) - gram + 1)
    least, width, whole = RUN_HASHES(words, at, at + gram), 1, window - gram + 1
    while width < whole:  # minimum over twice as many word groups, until they fill a window
        step = min(width, whole - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = np.arange(windows)
    new = np.append(True, least[1:] != least[:-1])
    run_start = np.maximum.accumulate(np.where(new, place, 0))
    start = place[new | ((place - run_start) % SEGMENT == 0)]
    count = np.diff(np.append(start, windows))
    content = RUN_HASHES(words, start, start + count + window - 1)
    return least[start].view(np.int64), content.view(np.int64), start, count


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)).astype(np.int32)

    def ones(self, stop: np.ndarray) -> np.ndarray:
        word = stop >> 6
        below = (np.uint64(1) << (stop & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers, one bit vector for each of their bits."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(max(int(values.max()).bit_length(), 1))):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def place(self, value: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Where ``value`` at ``stop`` would stand once the sequence is sorted by reversed bits;
        grows by one with each earlier occurrence of the same value."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones(stop)
            stop = np.where(value >> shift & 1, zeros + ones, stop - ones)
        return stop


class ShardIndex:
    """FM-index over many texts that knows the first holder of each window of words."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, holders: np.ndarray, window: int):
        self.sizes, self.window = sizes, window
        self.ends = np.cumsum(sizes + 1) - 1  # a separator follows each text
        self.text = np.zeros(len(words) + len(sizes), np.int64)
        is_word = np.ones(len(self.text), bool)
        is_word[self.ends] = False
        self.text[is_word] = np.unique(words, return_inverse=True)[1] + 1
        order, group = self._sorted()
        self.wavelet = WaveletMatrix(self.text[order - 1])
        symbols = np.arange(int(self.text.max()) + 1)
        below = np.append(0, np.cumsum(np.bincount(self.text)))[:-1]
        self.step = below - self.wavelet.place(symbols, np.zeros(len(symbols), np.int64))
        opens = np.append(True, group[1:] != group[:-1])
        self.group, self.group_start = Bits(opens), np.flatnonzero(opens)
        self.first_holder = np.minimum.reduceat(np.repeat(holders, sizes + 1)[order], self.group_start)

    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """All places of the text, sorted by the next ``window`` words, and the rank of each.
        Ranks by few words are combined into ranks by many."""
        size = len(self.text)
        rank, depth = self.text, 1
        bits = size.bit_length()
        while True:
            parts = min(63 // bits, -(-self.window // depth))
            deeper = min(self.window, depth * parts)
            key = np.zeros(size, np.int64)
            for part in range(parts):
                at = min(part * depth, deeper - depth)
                key <<= bits
                key[: size - at] |= rank[at:]
            order = np.argsort(key)
            ranked = np.cumsum(np.append(0, np.diff(key[order]) != 0))
            if deeper == self.window:
                return order, ranked
            rank, depth = np.empty(size, np.int64), deeper
            rank[order] = ranked

    def first_holders(self) -> np.ndarray:
        """For each window of each text, in order, the first holder of an equal one.

        All texts are matched backwards at the same time. ``row`` is the first row that starts
        with the words matched so far; beyond a full window, the last word is let go.
        """
        windows = self.sizes - self.window + 1
        found = np.empty(int(windows.sum()), np.int64)
        offset = np.cumsum(windows) - windows
        texts, row = np.arange(len(self.sizes)), np.zeros(len(self.sizes), np.int64)
        for matched in range(1, int(self.sizes.max()) + 1):
            longer = self.sizes[texts] >= matched
            texts, row = texts[longer], row[longer]
            word = self.text[self.ends[texts] - matched]
            row = self.step[word] + self.wavelet.place(word, row)
            if matched >= self.window:
                group = self.group.ones(row + 1) - 1
                row = self.group_start[group]
                found[offset[texts] + self.sizes[texts] - matched] = self.first_holder[group]
        return found


PLACE = ["id", "text_hash", "key", "content", "start", "windows"]


def _rows(doc: pa.RecordBatch, at: int, n: int) -> list[pa.Array]:
    """Id and text hash of one document, ``n`` times."""
    return [pa.array([doc.column(c)[at].as_py()] * n, pa.int64()) for c in ("id", "text_hash")]


def _anchored(docs: DataFrame, window: int) -> DataFrame:
    """The segments of all documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments_of(word_hashes(t), window) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = [len(f[0]) for f in found]
            of_doc = pa.array(np.repeat(np.arange(len(found)), sizes))
            columns = [batch.column(c).take(of_doc) for c in ("id", "text_hash")]
            columns += [pa.array(np.concatenate(part).astype(np.int64)) for part in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, PLACE)

    return map_batches(docs, ", ".join(f"{c} long" for c in PLACE), cut)


def _with_words(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Documents with the list of their ``places``."""
    lists = places.groupBy("id", "text_hash").agg(F.collect_list(F.struct(*PLACE[2:])).alias("places"))
    return docs.join(lists, ["id", "text_hash"])


def _one_by_one(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The windows of segments as segments of their own, anchored by all their words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (text, wanted) in enumerate(zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places").to_pylist())):
                start = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in wanted])
                content = pa.array(RUN_HASHES(word_hashes(text), start, start + window).view(np.int64))
                ones = pa.array(np.ones(len(start), np.int64))
                yield pa.RecordBatch.from_arrays([*_rows(batch, at, len(start)), content, content, pa.array(start), ones], PLACE)

    return map_batches(_with_words(docs, places), ", ".join(f"{c} long" for c in PLACE), cut)


def _distinct(places: DataFrame) -> DataFrame:
    """The first place of each distinct segment whose anchor occurs in several documents."""
    segments = stored(  # so that only one row per distinct segment meets its anchor
        places.groupBy("key", "content").agg(
            F.min(F.struct("id", "text_hash", "start", "windows")).alias("first"), F.max("id").alias("last_id")
        )
    )
    several = segments.groupBy("key").agg(F.min("first.id").alias("a"), F.max("last_id").alias("b")).where("a < b")
    found = segments.join(several, "key", "left_semi")
    return found.select("first.id", "first.text_hash", "key", "content", "first.start", "first.windows")


def _searched(docs: DataFrame, places: DataFrame, window: int, block_words: int) -> DataFrame:
    """``key, content, at, n, holder``: runs of ``n`` windows of a segment, from its window
    ``at`` on, and the first document that holds them."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"key": [], "content": [], "id": [], "words": []}
            for row_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places"))):
                words = word_hashes(text.encode())
                for p in wanted:
                    values = p["key"], p["content"], row_id, words[p["start"] : p["start"] + p["windows"] + window - 1].tobytes()
                    for column, value in zip(out.values(), values):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(out)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _blocks(batches, block_words):
            texts = segments["words"].to_pylist()
            sizes = np.array([len(t) // 8 for t in texts])
            index = ShardIndex(np.frombuffer(b"".join(texts), np.uint64), sizes, segments["id"].to_numpy(), window)
            holder, windows = index.first_holders(), sizes - window + 1
            offset = np.cumsum(windows) - windows
            new = np.append(True, holder[1:] != holder[:-1])
            new[offset] = True
            run = np.flatnonzero(new)
            segment = np.searchsorted(offset, run, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(segments[c].to_numpy()[segment]) for c in ("key", "content")),
                    *map(pa.array, (run - offset[segment], np.diff(np.append(run, len(holder))), holder[run])),
                ],
                ["key", "content", "at", "n", "holder"],
            )

    segments = map_batches(_with_words(docs, places), "key long, content long, id long, words binary", fetch)
    shards = segments.repartition("key").sortWithinPartitions("key", "content")
    return map_batches(shards, "key long, content long, at long, n long, holder long", search)


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.Table]:
    """The sorted segments of whole anchors, many anchors at a time; repeated ones once."""
    held: list[pa.RecordBatch] = []
    words, last = 0, None
    for batch in batches:
        key, content = (batch.column(c).to_numpy() for c in ("key", "content"))
        before = np.append(last[0] if last else ~key[:1], key[:-1]), np.append(last[1] if last else content[:1], content[:-1])
        new_key = key != before[0]
        size = np.cumsum([len(w) // 8 for w in batch.column("words").to_pylist()])
        keep, start, done = new_key | (content != before[1]), 0, 0
        for at in np.flatnonzero(new_key):
            if words + (size[at - 1] if at else 0) - done >= block_words:
                held.append(batch.slice(start, at - start).filter(pa.array(keep[start:at])))
                yield pa.Table.from_batches(held)
                held, words, start, done = [], 0, at, size[at - 1] if at else 0
        if len(key):
            held.append(batch.slice(start).filter(pa.array(keep[start:])))
            words, last = words + size[-1] - done, (key[-1], content[-1])
    if held:
        yield pa.Table.from_batches(held)


def without_earlier_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    max_group: int = MAX_GROUP,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``id, n_words, n_removed, kept_text`` for every row.

    Words are what stands between white space. A word is removed if it lies in ``window``
    consecutive words that also stand in a document with a smaller id, whatever is removed
    there; the other words are joined by single spaces. Ids are whole numbers; a null id is
    larger than any other. Null texts have no words. Rows with the same id take nothing from
    each other.
    """
    last = F.lit((1 << 63) - 1)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), last).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    places = stored(_anchored(rows, window))
    distinct = stored(_distinct(places))
    frequent = stored(distinct.groupBy("key").count().where(F.col("count") > max_group))
    if not frequent.isEmpty():
        single = _one_by_one(rows, places.join(frequent, "key", "left_semi").select(PLACE), window)
        places = stored(places.join(frequent, "key", "left_anti").select(PLACE).union(single))
        distinct = _distinct(places)
    holders = stored(_searched(rows, distinct, window, block_words))
    covered = (
        places.join(holders, ["key", "content"])
        .where(F.col("holder") < F.col("id"))
        .select("id", "text_hash", (F.col("start") + F.col("at")).alias("from"), (F.col("start") + F.col("at") + F.col("n") + window - 1).alias("to"))
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("from", "to")).alias("covered"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": []}
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("covered").to_pylist()):
                words = text.split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["from"] : span["to"]] = False
                kept = [w for w, k in zip(words, keep.tolist()) if k] if spans else words
                for column, value in zip(out.values(), (len(words), len(words) - len(kept), b" ".join(kept).decode())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, out.values())], ["id", *out])

    found = map_batches(rows.join(covered, ["id", "text_hash"], "left"), "id long, n_words long, n_removed long, kept_text string", cut)
    return found.withColumn("id", F.nullif("id", last))
