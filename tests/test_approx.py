"""Approximate percentiles stay within their rank bound and leave every other
column exact."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from loadlens.operators import rollups, summary
from loadlens.sources.tables import read_table

PCTS = {"pct50": 0.5, "pct75": 0.75, "pct90": 0.9, "pct95": 0.95, "pct99": 0.99}


def _within(values, v, p, slack=0.01):
    """v occurs in values and its rank range lies within slack*n of the linear
    position p*(n-1); one extra rank is allowed because a position between
    two ranks cannot be met closer than half a rank by any single value."""
    n = len(values)
    if v not in values:
        return False
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
    target = p * (n - 1)
    return lo - slack * n - 1 <= target <= hi + slack * n + 1


def test_approx_summary(spark, tiny_dir):
    s, u = read_table(spark, tiny_dir, "samples"), read_table(spark, tiny_dir, "user_samples")
    exact = summary.summarise_runs(s, u)
    approx = summary.approx_summarise_runs(s, u)
    key = summary.SUMMARY_COLUMNS[:7]
    other = [c for c in summary.SUMMARY_COLUMNS if c not in PCTS]
    assert sorted(map(tuple, exact.select(*other).collect())) == sorted(map(tuple, approx.select(*other).collect()))
    lat = s.where(F.col("response_time").isNotNull())
    per_request = {tuple(r[:6]): sorted(r[6]) for r in lat.groupBy(*key[:6]).agg(F.collect_list("response_time")).collect()}
    per_run = {tuple(r[:4]): sorted(r[4]) for r in lat.groupBy(*key[:4]).agg(F.collect_list("response_time")).collect()}
    for row in approx.collect():
        values = per_run[tuple(row[:4])] if row.is_total else per_request[tuple(row[:6])]
        for name, p in PCTS.items():
            assert _within(values, row[name], p), (row, name)


def test_approx_rollup(spark, tiny_dir):
    s = read_table(spark, tiny_dir, "samples")
    exact = rollups.request_rollup(s, "30s")
    approx = rollups.approx_request_rollup(s, "30s")
    names = {"median": 0.5, "pct90": 0.9, "pct95": 0.95, "pct99": 0.99}
    other = [c for c in rollups.REQUEST_ROLLUP_COLUMNS if c not in names]
    assert sorted(map(tuple, exact.select(*other).collect())) == sorted(map(tuple, approx.select(*other).collect()))
    prepared = rollups.prepare_samples(s).withColumn("bucket_end", rollups.bucket_end(F.col("ts"), 30))
    keys = ["simulation", "env", "test_type", "build_id", "lg_id", "bucket_end", "request_name", "method", "status"]
    groups = {tuple(r[:9]): sorted(r[9]) for r in prepared.groupBy(*keys).agg(F.collect_list("latency")).collect()}
    for row in approx.collect():
        values = groups[tuple(row[k] for k in keys)]
        for name, p in names.items():
            assert _within(values, row[name], p), (row, name)
