"""Streams against batch: once a stream has drained its input, the live tables
hold exactly the batch rollups, and a restart from the checkpoint changes
nothing."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

from pyspark.sql import functions as F

from loadlens.operators import rollups
from loadlens.sources.sinks import read_runs
from loadlens.sources.tables import read_table
from loadlens.streaming import rollups as live
from loadlens.streaming import sources
from tests.oracle import canon


def _same(a, b):
    cols = a.columns
    left = canon([tuple(r) for r in a.select(*cols).collect()], cols)
    right = canon([tuple(r) for r in b.select(*cols).collect()], cols)
    assert left == right


def test_live_request_rollup_equals_batch_and_survives_restart(spark, tiny_dir):
    area = tempfile.mkdtemp(prefix="live-")
    table, checkpoint = os.path.join(area, "table"), os.path.join(area, "ck")
    for _ in range(2):  # the second run restarts from the checkpoint with nothing new
        stream = sources.stream_samples(spark, tiny_dir, "samples.parquet")
        live.start_request_rollups(stream, table, checkpoint, available_now=True).awaitTermination()
        got = live.read_request_rollups(spark, table, ["1s", "5s", "10m"])
        _same(got, rollups.multi_grain_rollup(read_table(spark, tiny_dir, "samples"), ["1s", "5s", "10m"]))


def test_rows_count_however_late_they_arrive(spark, tiny_dir):
    """Runs that are days apart arrive newest first, then old rows of each again. The stored
    table is right after every poll, and versions that no span needs are removed."""
    area = tempfile.mkdtemp(prefix="late-")
    src, table, checkpoint = (os.path.join(area, name) for name in ("src", "table", "ck"))
    samples = read_table(spark, tiny_dir, "samples")
    days = [r[0] for r in samples.select(F.to_date("ts")).distinct().orderBy(F.to_date("ts").desc()).limit(3).collect()]
    parts = [samples.where(F.to_date("ts") == day) for day in days] + [samples.where(F.to_date("ts").isin(days)).orderBy("ts").limit(5)]
    for number, rows in enumerate(parts):
        rows.write.parquet(os.path.join(src, f"part={number}"))
        stream = sources.stream_samples(spark, src, None)
        live.start_request_rollups(stream, table, checkpoint, available_now=True, index_every=2).awaitTermination()
        expected = rollups.multi_grain_rollup(reduce(lambda a, b: a.unionByName(b), parts[: number + 1]))
        _same(live.read_request_rollups(spark, table), expected)


def test_superseded_versions_are_removed_and_repeated_batches_left_out(spark, tiny_dir):
    """One stream over several files: each adds rows to the same span."""
    area = tempfile.mkdtemp(prefix="versions-")
    src, table = (os.path.join(area, name) for name in ("src", "table"))
    samples = read_table(spark, tiny_dir, "samples")
    some = samples.orderBy("ts").limit(40).cache()
    for number in range(6):
        some.write.parquet(os.path.join(src, f"part={number}"))
    stream = sources.stream_samples(spark, src, None, max_files_per_trigger=1)
    live.start_request_rollups(stream, table, os.path.join(area, "ck"), available_now=True, index_every=2).awaitTermination()
    expected = rollups.multi_grain_rollup(reduce(lambda a, b: a.unionByName(b), [some] * 6))
    _same(live.read_request_rollups(spark, table), expected)
    assert len(os.listdir(os.path.join(table, "rows"))) < 6
    # The same batches again, as after a crash before the checkpoint noted them.
    live.start_request_rollups(stream, table, os.path.join(area, "ck2"), available_now=True, index_every=2).awaitTermination()
    _same(live.read_request_rollups(spark, table), expected)


def test_landing_keeps_every_row_once(spark, tiny_dir):
    area = tempfile.mkdtemp(prefix="land-")
    target, checkpoint = os.path.join(area, "raw"), os.path.join(area, "ck")
    for _ in range(2):
        q = sources.land_samples(sources.stream_samples(spark, tiny_dir, "samples.parquet"), target, checkpoint, available_now=True)
        q.awaitTermination()
    landed = spark.read.parquet(target)
    source = read_table(spark, tiny_dir, "samples")
    cols = source.columns
    assert landed.count() == source.count()
    assert landed.select(*cols).exceptAll(source).count() == 0
    assert source.exceptAll(landed.select(*cols)).count() == 0


def test_live_user_rollup_equals_batch(spark, tiny_dir):
    area = tempfile.mkdtemp(prefix="users-")
    stream = sources.stream_user_samples(spark, tiny_dir, "user_samples.parquet")
    live.start_user_rollups(stream, os.path.join(area, "t"), os.path.join(area, "ck"), available_now=True).awaitTermination()
    _same(live.read_user_rollups(spark, os.path.join(area, "t")),
          rollups.multi_grain_user_rollup(read_table(spark, tiny_dir, "user_samples")))


def test_final_rollups_replace_only_finished_runs(spark, tiny_dir):
    from loadlens.plans import jobs
    from loadlens.session import store_path

    key = ["simulation", "env", "test_type", "build_id"]
    runs = read_table(spark, tiny_dir, "samples").select(*key).distinct()
    first = runs.orderBy(*key).limit(1)
    rest = runs.join(first, key, "left_anti")
    once = jobs.final_rollups(spark, tiny_dir, first).count()
    again = jobs.final_rollups(spark, tiny_dir, first).count()
    assert once == again > 0
    jobs.final_rollups(spark, tiny_dir, rest)
    expected = rollups.multi_grain_rollup(read_table(spark, tiny_dir, "samples"))
    stored = read_runs(spark, store_path(spark, tiny_dir, "final_request_rollup"), expected.schema)
    _same(stored.select(*rollups.REQUEST_ROLLUP_COLUMNS), expected)


def test_silent_runs_are_closed_corrected_and_reopened(spark):
    """Run a ends when b goes on for ten minutes; late rows first correct a, then show that it went on."""
    from loadlens.streaming import endings
    from tests.helpers import samples_df

    area = tempfile.mkdtemp(prefix="ends-")
    src, path, checkpoint = (os.path.join(area, name) for name in ("src", "table", "ck"))
    row = lambda build, second, ms: (build, "lg1", second, "r", "GET", "KO", "200", ms)
    polls = [
        ([row("a", 0, 100), row("b", 0, 1)], {}), ([row("b", 600, 1)], {"a": (1, 100.0)}),
        ([row("a", -5, 200), row("c", 0, None)], {"a": (2, 150.0)}), ([row("a", 1, 300)], {}), ([row("b", 700, 1)], {"a": (3, 200.0)}),
    ]
    for number, (rows, expected) in enumerate(polls):
        samples_df(spark, rows).write.parquet(os.path.join(src, f"part={number}"))
        stream = sources.stream_samples(spark, src, None)
        endings.close_silent_runs(stream, path, checkpoint, available_now=True).awaitTermination()
        assert {r.build_id: (r.total, r["mean"]) for r in endings.read_ended_runs(spark, path).collect()} == expected
