"""Spelling variants against a plain version that compares all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from loadlens.llm.spelling import near_words, spelling_variants

# Words made up for the test: a chain of forms, ties, other scripts and very long words.
CHAIN = "walking " * 220 + "walkings " * 20 + "walkinggs walkinggs " + "talkings talkings"
ODD = [
    (1, None), (2, ""), (3, "short words only"), (4, CHAIN), (5, CHAIN), (None, "Überfluss überfluss ÜBERFLUSS"),
    (6, "colours colors" + "x" * 5000 + " colors" + "x" * 5000 + " colours"), (6, "aaaaaaa aaaaaaaa aaaaaaa aaaaaaaa aaaaaaaaa"),
    (7, "straße×gänge÷weiter straße×gänge÷weiter"), (8, "abcdefg abcdefh abcdefg abcdefh bcdefgh bcdefgh"),
]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain(rows, drop=31):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{i}:{run}".encode())
            if drop and check % drop == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, out = {}, {}
    for w, n in words.items():
        close = [v for v in words if near(w, v)]
        top = min(close, key=lambda v: (-words[v], v), default=None)
        forms[w] = top if top and words[top] >= 10 * n else None
        out[w] = (n, len(close), words.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_variants(spark, max_group):
    """Also where large groups are split again and again."""
    generator = random.Random(5)
    made = [(i, " ".join("".join(generator.choices("ab", k=generator.choice((7, 8, 9)))) for _ in range(60))) for i in range(10, 20)]
    docs = spark.createDataFrame([(*r, "x") for r in ODD + made], "doc_id long, text string, word string").repartition(3)
    found = spelling_variants(docs, max_group=max_group).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain(ODD + made)
    assert len(found) == len({r[0] for r in found})


def test_small_blocks_keep_groups_whole(spark):
    words = [(f"{a}{b}cdefg{c}", 1) for a in "abcd" for b in "abcd" for c in "abc"]
    found = near_words(spark.createDataFrame(words, "word string, n long"), block_chars=10).collect()
    pairs = [(a, b) for a, _ in words for b, _ in words if near(a, b)]
    assert sorted((r[0], r[1]) for r in found) == sorted(pairs)


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in spelling_variants(docs).collect()} == plain(rows)
