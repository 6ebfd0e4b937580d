"""Operators whose result is fixed, against plain versions over whole tables and odd rows."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loadlens.llm import contamination, exact_dedup, jobs, line_dedup, secret_scan, simhash
from tests.llm import plain

LONG = "This line is shared by very many documents of the corpus"
ODD = [
    (1, None), (2, ""), (3, " \t\x0b "), (4, "\n\n"), (5, "One two three"), (6, "one TWO three"), (7, "ÀÉ one two"),
    (8, f"{LONG}\nown text of eight\n  {LONG.upper()}\t"), (9, f"{LONG}\n{LONG}"), (10, LONG), (11, f"x\n{LONG}\ny"),
    (12, f"{LONG}\nlast"), (13, "word " * 30_000), (14, "word " * 30_000), (15, "secret = ab, token='abc_def'"),
    (16, "ü AKIA" + "Q7" * 10 + " 0123456789abcdef01234567 password:x=secret:abcdefgh"), (17, "𝒳 api_key=abcdefg"),
    (18, "a b c d e f g h i j k l m n o p"), (19, "q b c d e f g h i j k l m n z"), (20, "a-b c,d"),
]  # made-up credentials and texts
ITEMS = [(1, "a b c d e f g h i j k l m n"), (2, "c D"), (3, None), (4, "!!"), (5, "b c d e f g h i j k l m n"), (6, "zz")]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def texts(spark, folder, name="documents", columns="doc_id, text"):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").selectExpr(*columns.split(", ")).collect()]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_exact_duplicates(spark, folder):
    assert by_id(jobs.exact_duplicates(spark, folder)) == plain.exact_groups(texts(spark, folder))


def test_exact_duplicates_spill_in_pieces(spark):
    """A tiny budget sends rows through every level; equal texts still meet."""
    found = exact_dedup.duplicate_groups(table(spark, ODD * 2), budget_bytes=300).collect()
    expected = plain.exact_groups(ODD)
    assert len(found) == 2 * len(ODD) and sum(r["kept"] for r in found) == len({v[3] for v in expected.values()})
    assert {(r["id"], r["keep_id"], r["group_size"]) for r in found} == {(i, v[0], 2 * v[1]) for i, v in expected.items()}


def test_exact_duplicates_with_text_and_null_ids(spark):
    rows = [("b", "Same"), ("a", "same"), (None, "SAME"), (None, ""), (None, None), ("c", "other")]
    found = exact_dedup.duplicate_groups(table(spark, rows, "doc_id string, text string")).collect()
    kept = sorted((str(r["id"]), r["group_size"]) for r in found if r["kept"])
    assert len(found) == 6 and kept == [("None", 2), ("b", 3), ("c", 1)]


def test_contamination(spark, folder):
    items = texts(spark, folder, "benchmark", "item_id, text")
    assert by_id(jobs.benchmark_contamination(spark, folder)) == plain.contamination(texts(spark, folder), items)


@pytest.mark.parametrize("block_bytes", [20, 1_000_000])
def test_contamination_in_blocks(spark, block_bytes):
    items = table(spark, ITEMS, "item_id long, text string")
    found = contamination.contamination(table(spark, ODD), items, block_bytes=block_bytes)
    assert by_id(found) == plain.contamination(ODD, ITEMS)


def test_near_duplicates(spark, folder):
    assert by_id(jobs.near_duplicates(spark, folder)) == plain.near_groups(texts(spark, folder))


def test_near_duplicates_of_odd_rows(spark):
    assert by_id(simhash.near_duplicates(table(spark, ODD))) == plain.near_groups(ODD)


def test_links_cover_every_pair(spark):
    """Fingerprints at one to six bits from a few centres, each kind of flip included."""
    import random

    draw = random.Random(5)
    prints = set()
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long"), 4)
    got = by_id(simhash.connected_components(links).select("node", "component"))
    root = {p: p for p in prints}
    for n, a in enumerate(prints):
        for b in prints[n + 1 :]:
            if (a ^ b).bit_count() <= 4:
                old, new = root[b], root[a]
                root = {k: new if v == old else v for k, v in root.items()}
    groups = lambda of: {frozenset(k for k in of if of[k] == v) for v in set(of.values())}
    unsigned = {k % (1 << 64): v[0] for k, v in got.items()}
    assert groups(unsigned) == {g for g in groups(root) if len(g) > 1}


def test_repeated_lines(spark, folder):
    assert by_id(jobs.repeated_lines(spark, folder)) == plain.repeated_lines(texts(spark, folder))


def test_repeated_lines_of_odd_rows(spark):
    found = line_dedup.without_repeated_lines(table(spark, ODD)).collect()
    got = {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], plain.sha(r["kept_text"])) for r in found}
    assert got == plain.repeated_lines(ODD) and got[8][1] == 2


def test_secret_spans(spark, folder):
    found = jobs.secret_spans(spark, folder).collect()
    base = {i: ",".join(plain.base_spans(t)) for i, t in texts(spark, folder)}
    assert {r["doc_id"]: r["base_sha256"] for r in found} == {i: plain.sha(s) for i, s in base.items()}


def test_secret_spans_of_odd_rows(spark):
    found = by_id(secret_scan.secret_spans(table(spark, ODD)).select("id", secret_scan.span_text("spans")))
    assert {i: s for i, (s,) in found.items()} == {i: ",".join(plain.base_spans(t)) for i, t in ODD}


def test_secret_spans_of_long_texts(spark):
    """Thousands of hits in one text, tokens beside and inside other spans, and one very long token."""
    import hashlib

    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3000)]  # made up, as are the passwords
    mixed = "\n".join(f"password={d[:9]}.{d[9:]} x{d}" if i % 3 else d for i, d in enumerate(digests))
    rows = [(1, mixed), (2, "-" * 100_000), (3, "a1" * 40_000)]
    found = by_id(secret_scan.secret_spans(table(spark, rows)).select("id", secret_scan.span_text("spans")))
    assert {i: s for i, (s,) in found.items()} == {i: ",".join(plain.base_spans(t)) for i, t in rows}


def test_running_totals(spark):
    lists = [[], [3], list(range(200)), [5, 1, 7, 2] * 40]
    rows = spark.createDataFrame([(n, x) for n, x in enumerate(lists)], "n int, x array<int>")
    add, most = secret_scan.running(F.col("x"), lambda a, b: a + b), secret_scan.running(F.col("x"), F.greatest)
    expected = {n: (list(accumulate(x)), list(accumulate(x, max))) for n, x in enumerate(lists)}
    assert by_id(rows.select("n", add, most)) == expected


def test_random_tokens_are_reported(spark):
    """Made-up tokens: random base62 is found, patterned strings of the same letters are not.

    A tenth of the 60 rightful rejections may come on top as false ones, here doubled for chance.
    """
    import random

    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "see " + "".join(draw.choices(letters, k=48)) + " here") for i in range(60)]
    rows += [(i, "see " + "ggggxxxxkkkkzzzz1111" * 3 + " here") for i in range(60, 120)]
    found = by_id(secret_scan.secret_spans(table(spark, rows)))
    random_found = sum(bool(found[i][0]) for i in range(60))
    assert random_found >= 48 and not any(found[i][0] for i in range(60, 120))


def test_long_random_tokens_are_found_and_names_are_not(spark):
    """Made-up tokens: random ones of three lengths among CamelCase names and paths."""
    import random

    draw = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "user name test report sample request response parser handler builder controller thread group client".split()
    tokens = {n: ["".join(draw.choices(letters, k=n)) for _ in range(150)] for n in (24, 80, 160)}
    tokens["name"] = ["".join(w.capitalize() for w in draw.choices(words, k=5)) + str(i) for i in range(150)]
    tokens["path"] = ["/".join(draw.choices(words, k=6)) + str(i) for i in range(150)]
    rows = list(enumerate(f"see {token} here" for made in tokens.values() for token in made))
    found = by_id(secret_scan.secret_spans(table(spark, rows)))
    share = {kind: sum(bool(found[150 * at + i][0]) for i in range(150)) / 150 for at, kind in enumerate(tokens)}
    assert 0.9 <= share[24] <= share[80] + 0.02 <= share[160] + 0.04
    assert share["name"] <= 0.1 and share["path"] <= 0.02
