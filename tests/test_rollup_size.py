"""Rollups of many samples: little to move, and tasks that do not grow with the input."""

from __future__ import annotations

from statistics import quantiles

from pyspark.sql import functions as F

from loadlens.operators import packed, rollups
from tests.helpers import samples_df


def test_samples_travel_packed_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rollups, "TASK_SAMPLES", 50)
    rows = [("b", f"lg{n % 3}", n % 900, "r", "GET", "OK", "200", n) for n in range(1000)]
    samples = samples_df(spark, rows).coalesce(1)
    assert rollups.pack_samples(samples).count() == 9  # three generators, three spans
    assert rollups.multi_grain_rollup(samples).rdd.getNumPartitions() == 21


def test_texts_of_a_sample_travel_as_one_value(spark):
    """Texts that look alike when joined, empty and missing ones stay apart."""
    pairs = [("a", "bc"), ("ab", "c"), ("", "abc"), (None, "abc"), ("abc", None), ("abc", ""), ("\u00ff\u00fe\0", "\U0001f600")]
    rows = spark.createDataFrame([(*p, 7, n, 10 * n, 2) for p in pairs for n in range(3)], "x string, y string, at long, second int, latency long, code_class int")
    found = packed.pack(rows.coalesce(1))
    assert {(r.x, r.y, r.at, *map(tuple, r[3:])) for r in found.collect()} == {(*p, 7, (0, 1, 2), (0, 10, 20), (2, 2, 2)) for p in pairs}
    sent = found._jdf.queryExecution().optimizedPlan().children().apply(0).output()
    assert sent.size() == 5  # the texts, the other key and three values


def test_broken_texts_stay_as_they_are(spark):
    rows = spark.sql("select cast(x'61ff62fe' as string) x, 'y' y, 1 second, 2L latency, 3 code_class")
    assert [bytes(r[0]) for r in packed.pack(rows).selectExpr("cast(x as binary)").collect()] == [b"a\xffb\xfe"]


def test_figures_of_odd_latencies_and_times(spark, monkeypatch):
    """Negative and huge latencies, before 1970, a span in several parts, more spans than one slice."""
    monkeypatch.setattr(packed, "PACK_ROWS", 3)
    monkeypatch.setattr(packed, "SLICE_SPANS", 2)
    start, values = -1_700_000_000, [-5, 2**40, 7, 7, 0, 3, 11]
    rows = [(f"b{b}", "lg", start + i * 0.1, "r", "GET", "OK", code, v + b) for b in range(5) for i, (v, code) in enumerate(zip(values, ["200", "404", None, "", "302", "503", "101"]))]
    found = rollups.multi_grain_rollup(samples_df(spark, rows).repartition(3), ["1s", "10m"]).collect()
    assert len(found) == 10 and {r.grain for r in found} == {"1s", "10m"}
    for r in found:
        shift = int(r.build_id[1:])
        cuts = quantiles([v + shift for v in values], n=100, method="inclusive")
        assert (r.total, r.min, r.max) == (7, -5 + shift, 2**40 + shift)
        assert (r.s1xx, r.s2xx, r.s3xx, r.s4xx, r.s5xx, r.s_other) == (1, 1, 1, 1, 1, 2)
        assert r.median == cuts[49] and abs(r.pct90 - cuts[89]) <= 1 and abs(r.pct99 - cuts[98]) <= 1


def test_samples_without_a_time_share_a_bucket(spark):
    samples = samples_df(spark, [("b", "lg", n, "r", "GET", "OK", "200", n) for n in range(3)]).withColumn("ts", F.lit(None).cast("timestamp"))
    (row,) = rollups.request_rollup(samples, "5s").collect()
    assert (row.bucket_end, row.total, row.median) == (None, 3, 1)


def test_live_rollups_store_samples_packed(spark, tmp_path):
    from loadlens.streaming import rollups as live
    from loadlens.streaming import sources

    samples_df(spark, [("b", "lg", n * 0.1, "r", "GET", "OK", "200", n) for n in range(500)]).coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = sources.stream_samples(spark, str(tmp_path / "in"), None)
    live.start_request_rollups(stream, str(tmp_path / "t"), str(tmp_path / "ck"), available_now=True).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "t/counts")).count() == 1
    assert [r.total for r in live.read_request_rollups(spark, str(tmp_path / "t"), ["10m"]).collect()] == [500]
