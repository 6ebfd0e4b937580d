"""Copies of raw tables with a folder for each run, so that a run can go without a trace
and without touching the files of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.sources.files import remove_folders


def copy_by_run(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` under ``path``, each run in a folder of its own, and return the stored ones."""
    keyed = rows.withColumn("run", F.sha2(F.to_json(F.struct(*RUN)), 256))
    # A run's generators go to several tasks, so a large run is not written by one.
    keyed.repartition(*RUN, "lg_id").write.partitionBy("run").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def drop_runs(spark: SparkSession, path: str, runs: DataFrame) -> None:
    """Remove the folders of ``runs`` from a copy that the calling job made."""
    named = runs.select(F.sha2(F.to_json(F.struct(*RUN)), 256).alias("run")).distinct()
    remove_folders(spark, [f"{path}/run={row['run']}" for row in named.toLocalIterator()])
