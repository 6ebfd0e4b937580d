"""Stored tables with one current set of rows per run.

Every write adds a version: its rows, then the runs that it covers. Readers take each
run's latest complete version, so storing a run again replaces its rows (or removes
them when nothing is left), other runs stay as they are, and an interrupted write is
never seen. Nothing is deleted; drop old versions when no reader needs them.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens import RUN

RUN_SCHEMA = ", ".join(f"{c} string" for c in RUN)
SPLIT = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 32 * 2**20
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 6  # one for each grain of the rollups


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a task write to ``OPEN_FILES`` partitions at a time and read at most ``SPLIT_BYTES`` of files.

    Only rows of further partitions are sorted before they are written, and sorted rows take
    over 40 times more memory than in Parquet files.
    """
    before = {name: spark.conf.get(name) for name in (SPLIT, WRITERS)}
    spark.conf.set(SPLIT, str(SPLIT_BYTES))
    spark.conf.set(WRITERS, str(OPEN_FILES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_runs(rows: DataFrame, runs: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Store ``rows`` as all that ``path`` holds of ``runs``; returns the stored rows of those runs."""
    spark, version = rows.sparkSession, time.time_ns()
    with small_tasks(spark):
        rows.write.partitionBy(*partition_by).parquet(f"{path}/rows/version={version}")
    runs.select(*RUN).distinct().write.parquet(f"{path}/runs/version={version}")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows/version={version}").select(*rows.columns)


def read_runs(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The current rows of every run at ``path``. The schema is declared, so a build named
    ``007`` stays text."""
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    covered = spark.read.schema(f"{RUN_SCHEMA}, version long").parquet(f"{path}/runs")
    latest = covered.groupBy(*RUN).agg(F.max("version").alias("version"))
    rows = spark.read.schema(StructType([*declared.fields]).add("version", "long")).parquet(f"{path}/rows")
    return rows.join(latest, [*RUN, "version"], "left_semi").select(*declared.names)
