"""Tasks that write or compare rows do not grow with the input."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow as pa

from loadlens import schemas
from loadlens.operators import errors
from loadlens.sources import error_logs, sinks
from tests.helpers import lines_df, samples_df


def test_a_task_writes_few_bytes_of_the_files_it_reads(spark, tmp_path, monkeypatch):
    """Four files of two runs: with splits smaller than a file, each is written on its own."""
    rows = samples_df(spark, [(f"b{n % 2}", "lg", n, "r", "GET", "OK", "200", n) for n in range(400)])
    rows.repartition(4).write.parquet(str(tmp_path / "in"))
    monkeypatch.setattr(sinks, "SPLIT_BYTES", 1_000_000)
    given, before = spark.read.schema(schemas.SAMPLES).parquet(str(tmp_path / "in")), spark.conf.get(sinks.SPLIT)
    stored = sinks.write_runs(given, given, str(tmp_path / "t"), ["simulation", "build_id"])
    assert stored.count() == 400 and spark.conf.get(sinks.SPLIT) == before
    assert len([f for _, _, names in os.walk(tmp_path / "t/rows") for f in names if f.endswith(".parquet")]) == 8


def test_rows_of_few_partitions_are_written_as_they_come(spark, tmp_path):
    """The last batch waits for a file with earlier rows: sorting would hold all rows back."""
    written = str(tmp_path / "t/rows")

    def batches(_):
        for _ in range(2):  # the end of a batch is sent with the next one
            yield batch(["1s", "5s"] * 50_000, False)
        for _ in range(100):
            if any(Path(written).rglob("*.parquet")):
                break
            time.sleep(0.1)
        yield batch(["10m", "1s"], any(Path(written).rglob("*.parquet")))

    def batch(grains, found):
        runs = {c: ["x"] * len(grains) for c in ("simulation", "env", "test_type", "build_id")}
        return pa.RecordBatch.from_pydict({**runs, "grain": grains, "found": [found] * len(grains)})

    rows = spark.range(1, numPartitions=1).mapInArrow(batches, f"{sinks.RUN_SCHEMA}, grain string, found boolean")
    runs = spark.createDataFrame([("x", "x", "x", "x")], sinks.RUN_SCHEMA)
    stored = sinks.write_runs(rows, runs, str(tmp_path / "t"), ["grain"])
    assert {(r.grain, r.found): r["count"] for r in stored.groupBy("grain", "found").count().collect()} == {
        ("1s", False): 100_000, ("5s", False): 100_000, ("10m", True): 1, ("1s", True): 1,
    }


def test_texts_are_compared_by_all_tasks(spark):
    """Few bytes, but much to compare. The log lines are made up for the test."""
    line = "Error key: k{0}\tRequest name: r\tMethod: GET\tResponse code: 500\tURL: u\tError message: m\tRequest params: p\tHeaders: h\tResponse body: b{0}"
    parsed = error_logs.parse_error_lines(lines_df(spark, [line.format(n) for n in range(40)]))
    assert errors.error_variants(parsed).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
