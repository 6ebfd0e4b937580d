"""Result-file durations: pieces of a file give the start that one pass over it gives."""

from __future__ import annotations

import random

from loadlens.operators import result_files
from loadlens.sources.result_files import parse_result_lines
from tests.helpers import lines_df


def one_pass(rows):
    start = None
    for ts, elapsed in rows:
        if start is None or start > ts:
            start = ts - elapsed
    return start


def test_pieces_fold_like_one_pass():
    pick = random.Random(4)
    for _ in range(500):
        rows = [(pick.randint(0, 30), pick.randint(-8, 8)) for _ in range(pick.randint(1, 25))]
        start, at = 10**9, 0
        while at < len(rows):
            size = pick.randint(1, 6)
            start, at = result_files.start_after(start, result_files.piece_steps(rows[at : at + size])[::-1]), at + size
        assert start == one_pass(rows)


def test_run_with_negative_elapsed_is_split(spark, monkeypatch):
    monkeypatch.setattr(result_files, "PIECE_LINES", 7)
    pick = random.Random(6)
    rows = [(pick.randint(0, 50_000), pick.randint(-9_000, 9_000)) for _ in range(100)]
    samples = parse_result_lines(lines_df(spark, [f"{t},{e},home,200,OK,t,text,true" for t, e in rows]))
    expected = (max(t for t, _ in rows) - one_pass(rows)) // 1000
    assert [r.duration for r in result_files.jtl_duration(samples).collect()] == [expected]
