"""Spelling variants: rare words one edit away from a frequent one.

Words that differ by one edit have the same letters before and after it. So the
vocabulary is split into groups that share all letters but those of a zone, and every
pair of near words meets in exactly one group: the one whose zone holds the edit. Each
group is a sorted list. Every word scans the words behind it, row by row through the
matrix of edits, of which only the band that one edit can reach is kept. Rows stay valid
for the letters that adjacent words share, and a stretch of words is skipped once the
letters that they share are more than one edit away.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import id_and_text, map_batches, stored

MAX_GROUP = 20_000  # words; larger groups are split by narrower zones
BLOCK_CHARS = 2_000_000  # letters scanned at a time


def count_words(docs: DataFrame, id_col: str, text_col: str, min_chars: int, drop_one_in: int) -> DataFrame:
    """``word, n`` over all texts. In one of ``drop_one_in`` words of a document, chosen by
    checksum, a letter is left out."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                start = zlib.crc32(f"{row_id}:".encode())
                for word, n in Counter(letters.findall(text.lower().decode())).items():
                    if drop_one_in and (check := zlib.crc32(word.encode(), start)) % drop_one_in == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    found[word] += n
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    counts = map_batches(id_and_text(docs, id_col, text_col), "word string, n long", count)
    return counts.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows with the key of their group: length of a pair's longer word (``longest``), zone
    (``first`` to ``until`` in it) and the letters that stand before and after the zone."""
    tail = F.when(F.col("longest") > F.col("until"), F.expr("right(word, longest - until)")).otherwise("")
    key = F.concat_ws(":", "longest", "first", "until", F.expr("substr(word, 1, first)"), tail)
    return rows.select("word", "n", "longest", "first", "until", key.alias("key"))


def _halves(first: Column, until: Column) -> Column:
    middle = F.floor((first + until) / 2).cast("int")
    return F.inline(F.array(
        F.struct(first.alias("first"), middle.alias("until")), F.struct(middle.alias("first"), until.alias("until"))
    ))


def near_words(words: DataFrame, max_group: int = MAX_GROUP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``word, near, near_n``: all pairs of distinct words (``word, n``) one edit apart, both ways round."""
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"))
    rows = _grouped(rows.select("*", _halves(F.lit(0), F.col("longest"))))
    ready = []
    while True:
        rows = stored(rows)
        large = stored(
            rows.where(F.col("until") - F.col("first") > 1).groupBy("key").count().where(F.col("count") > max_group)
        )
        if large.isEmpty():
            break
        ready.append(rows.join(large, "key", "left_anti"))
        split = rows.join(large, "key", "left_semi").withColumnsRenamed({"first": "start", "until": "end"})
        rows = _grouped(split.select("word", "n", "longest", _halves(F.col("start"), F.col("end"))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_chars):
            words, counts = np.array(block["word"], object), np.array(block["n"], np.int64)
            one, other = near_pairs(block)
            for at in range(0, len(one), 50_000):
                a, b = one[at : at + 50_000], other[at : at + 50_000]
                a, b = np.concatenate([a, b]), np.concatenate([b, a])
                yield pa.RecordBatch.from_pydict({"word": words[a], "near": words[b], "near_n": counts[b]})

    placed = reduce(DataFrame.unionByName, ready, rows).repartition("key").sortWithinPartitions("longest", "key", "word")
    return map_batches(placed, "word string, near string, near_n long", scan)


def _blocks(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[dict[str, list]]:
    """Whole groups of sorted rows, many at a time, all of one length."""
    held: dict[str, list] = defaultdict(list)
    for batch in batches:
        rows = batch.to_pydict()
        keys, longest = rows["key"], rows["longest"]
        start = 0
        for at in range(len(keys)):
            before = keys[at - 1] if at else (held["key"] or [None])[-1]
            if keys[at] != before and before is not None:
                size = len(held["key"]) + at - start
                if size * longest[at] >= block_chars or longest[at] != (longest[at - 1] if at else held["longest"][-1]):
                    for name, values in rows.items():
                        held[name] += values[start:at]
                    yield held
                    held, start = defaultdict(list), at
        for name, values in rows.items():
            held[name] += values[start:]
    if held:
        yield held


def near_pairs(block: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs one edit apart within the groups of a block.

    All words scan at the same time, each at a place of its own: step by step every word
    adds one row to its matrix, notes a pair, or goes on to the next word or stretch.
    """
    size, longest = len(block["word"]), block["longest"][0]
    text = np.array(block["word"], f"<U{longest}").view(np.uint32).reshape(size, longest)
    length = np.count_nonzero(text, axis=1)
    keys = np.array(block["key"], object)
    shared = np.full(size + 1, -1)  # letters shared with the word before; -1 where a group ends
    shared[1:-1] = np.where(keys[1:] == keys[:-1], _common(text[1:], text[:-1]), -1)
    # The next word, from each one on, that shares fewer letters with its predecessor than a depth.
    beyond = np.empty((longest + 1, size + 1), np.int32)
    for depth in range(longest + 1):
        at = np.where(shared < depth, np.arange(size + 1), size)
        beyond[depth] = np.minimum.accumulate(at[::-1])[::-1]
    # Edits between the first `depth` letters of the scanned word and as many of the scanning
    # word, one fewer, or one more; 2 stands for any larger number.
    matrix = np.tile(np.array([1, 0, 1], np.int8), (size, longest + 1, 1))
    matrix[:, 0, 0] = 2

    word = np.flatnonzero(shared[1:] >= 0)
    other = word + 1
    depth = shared[other]
    found = []
    while len(word):
        row = matrix[word, depth]
        ended = depth == length[other]
        column = length[word] - depth + 1
        near = ended & (column >= 0) & (column <= 2)
        near[near] = row[near, column[near]] == 1
        found.append((word[near], other[near]))

        grow = np.flatnonzero(~ended)
        w, d, old = word[grow], depth[grow], row[grow]
        letter = text[other[grow], d]
        after = np.empty_like(old)
        after[:, 0] = np.minimum(old[:, 0] + (letter != text[w, d - 1]), old[:, 1] + 1)
        after[:, 1] = np.minimum(np.minimum(old[:, 1] + (letter != text[w, d]), old[:, 2] + 1), after[:, 0] + 1)
        after[:, 2] = np.minimum(old[:, 2] + (letter != text[w, np.minimum(d + 1, longest - 1)]), after[:, 1] + 1)
        np.minimum(after, 2, out=after)
        matrix[w, d + 1] = after

        depth[grow] += 1
        leave = ended.copy()
        leave[grow] = after.min(axis=1) > 1
        # A word that ended shares all its letters only with longer ones, which are read on.
        limit = np.where(ended, longest, depth)[leave]
        other[leave] = np.where(ended[leave], other[leave] + 1, beyond[limit, other[leave] + 1])
        depth[leave] = shared[other[leave]]
        if (depth < 0).any():
            going = depth >= 0
            word, other, depth = word[going], other[going], depth[going]
    if not found:
        return np.empty(0, int), np.empty(0, int)
    one, two = (np.concatenate(side) for side in zip(*found))
    # The pair's edit must lie in the group's zone; other groups have the rest.
    edit = _common(text[one], text[two])
    first, until = np.array(block["first"])[one], np.array(block["until"])[one]
    here = (edit >= first) & (edit < until) & (np.maximum(length[one], length[two]) == longest)
    return one[here], two[here]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that the rows share at their start."""
    return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)


def spelling_variants(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    drop_one_in: int = 31,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of the corpus.

    Words are runs of Latin letters (A-Z and U+00C0 to U+00FF, A-Z lower-cased) of at least
    ``min_chars`` letters that occur ``min_count`` times. One in ``drop_one_in`` words of a
    document first loses a letter, which gives every corpus misspellings to group; 0 turns
    that off. ``n_near`` counts the words one inserted, deleted or replaced letter away. The
    most frequent of them (ties: the first in code-point order) is the word's ``form`` if it
    occurs at least ``ratio`` times as often; ``root`` is where following the forms ends.
    Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(count_words(docs, id_col, text_col, min_chars, drop_one_in).where(F.col("n") >= min_count))
    nearest = near_words(words, max_group).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top")
    )
    common = -F.col("top.n") >= F.col("n") * ratio
    found = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("top.near")).alias("form"), F.when(common, -F.col("top.n")).alias("form_n"),
    ))
    # Counts grow by the ratio with each step, so few steps reach every root; each pass doubles them.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = 1 + math.floor(math.log(most, ratio))
    chain = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = stored(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(chain, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
