"""Very frequent error keys are spread over tasks and keep the variants of a single walk."""

from __future__ import annotations

import random

from loadlens.functions.similarity import keep_variants
from loadlens.operators.errors import error_variants

COLUMNS = "simulation string, env string, test_type string, build_id string, lg_id string, error_key string, file_name string, line_no long, response string, params string, error_message string"


def test_rounds_equal_the_sequential_walk(spark):
    pick = random.Random(8)
    text = lambda: "".join(pick.choices("abcdefgh", k=pick.choice((4, 6, 12))))  # made-up responses
    rows = [("s", "e", "t", "b", "lg", pick.choice(("busy", "busy", "quiet")), "f", n, text(), text(), text()) for n in range(400)]
    parsed = spark.createDataFrame(rows, COLUMNS).repartition(5)
    expected = {key: keep_variants([r[8:] for r in rows if r[5] == key]) for key in ("busy", "quiet")}
    assert len(expected["busy"][0]) > 60
    for settle in (7, 1000):
        found = {r["error_key"]: tuple(r[-3:]) for r in error_variants(parsed, max_walk=150, settle=settle).collect()}
        assert found == expected
