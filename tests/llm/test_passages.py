"""Passages of earlier documents against a plain version that compares all windows."""

from __future__ import annotations

import random

import pytest

from loadlens.llm.passages import without_earlier_passages


def plain(rows, window=50):
    first = {}
    key = lambda i: float("inf") if i is None else i
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - window + 1):
            part = tuple(words[at : at + window])
            first[part] = min(first.get(part, key(i)), key(i))
    out = []
    for i, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < key(i):
                gone.update(range(at, at + window))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out.append((str(i), len(words), len(gone), kept))
    return sorted(out)


def made_up(seed, window):
    """Texts of few words with copied passages, repeated phrases and odd white space."""
    pick = random.Random(seed)
    word = lambda: pick.choice(["a", "b", "ü", " ", "c-d"]) if pick.random() < 0.5 else str(pick.randrange(500))
    shared = [[word() for _ in range(pick.randint(window - 2, 3 * window))] for _ in range(4)]
    rows = [(None, " ".join(shared[0])), (900, None), (901, ""), (902, "\t \n"), (903, "x " * 700), (904, "x " * 900), (7, "x " * window)]
    for i in range(60):
        words = []
        for _ in range(pick.randint(0, 4)):
            words += pick.choice(shared) if pick.random() < 0.5 else [word() for _ in range(pick.randint(1, 2 * window))]
        rows.append((pick.choice([i, 5]), pick.choice([" ", "\n", " \x0b"]).join(words)))
    return rows + [rows[-1]] * 2 + [(i, " ".join(shared[1])) for i in range(200, 230)]


@pytest.mark.parametrize("window, max_group, block_words", [(50, 20_000, 1_000_000), (50, 2, 300), (5, 20_000, 500), (1, 3, 100)])
def test_passages(spark, window, max_group, block_words):
    """Also with frequent anchors taken apart, and with many small indexes."""
    rows = made_up(window, window)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(3)
    found = without_earlier_passages(docs, window=window, max_group=max_group, block_words=block_words)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == plain(rows, window)


def test_no_documents(spark):
    assert without_earlier_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected = plain(rows)
    assert any(r[2] for r in expected)
    assert sorted((str(r[0]), *r[1:]) for r in without_earlier_passages(docs).collect()) == expected
