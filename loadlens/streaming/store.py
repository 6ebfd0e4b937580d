"""Tables that a stream keeps up to date.

A store is made of units, such as ten minutes of one generator. For each unit it keeps
counts, which further rows are added to, and the result rows made from them. A
micro-batch reads the counts of the units that it touches, adds its own, and writes
counts and results of just these units as a new version. Last it writes the index: which
version each of these units now has. Readers go by the index, so they never see half a
batch; a repeated batch that is in the index already is left out. However late a row
arrives, it changes its own unit.

Every so often a batch writes the whole index anew, so that readers open few files, and
removes the versions that this stream wrote and nobody can need any more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens.sources.files import remove_folders
from loadlens.streaming.sources import POLL_INTERVAL, trigger_options

INDEX_EVERY = 60  # batches


def read_index(spark: SparkSession, path: str, unit: list[str], before: int | None = None) -> DataFrame:
    """The current ``version`` of each unit, or the one before a batch."""
    entries = spark.read.parquet(f"{path}/index")
    if before is not None:
        entries = entries.where(F.col("batch") < before)
    latest = entries.agg(F.max("whole")).first()[0]
    return entries.where(F.col("whole") == latest).groupBy(*unit).agg(F.max("version").alias("version"))


def read_store(spark: SparkSession, path: str, unit: list[str]) -> DataFrame:
    """The current result rows of all units.

    Rows are looked up in the index only where a version was superseded in part.
    """
    rows, index = spark.read.parquet(f"{path}/rows"), read_index(spark, path, unit)
    written = spark.read.parquet(f"{path}/index").where(F.col("batch") == F.col("version")).groupBy("version").count()
    current = index.groupBy("version").count()
    whole = [r["version"] for r in current.join(written, ["version", "count"], "left_semi").collect()]
    partly = rows.where(~F.col("version").isin(whole)).join(index, [*unit, "version"], "left_semi")
    return rows.where(F.col("version").isin(whole)).unionByName(partly.select(*rows.columns)).drop("version")


def keep_store(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    unit: list[str],
    count: Callable[[DataFrame], DataFrame],
    add: Callable[[DataFrame], DataFrame],
    results: Callable[[DataFrame], DataFrame],
    available_now: bool = False,
    index_every: int = INDEX_EVERY,
    land: Callable[[DataFrame, int], None] | None = None,
    after: Callable[[SparkSession], None] | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the store at ``path``.

    ``count`` turns stream rows into counts, ``add`` adds counts up, ``results`` makes result
    rows of them; counts and results both have the columns ``unit``. ``land`` stores whatever
    else a batch gives, under its number and replacing what a failed attempt left. ``after``
    runs whenever the store is up to date.
    """
    written: list[int] = []  # by this stream since it started

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        index, new = None, count(batch)
        if land:
            batch.persist()
            land(batch, number)
        if number:  # the first batch is stored even when empty: readers start from it
            if not spark.read.parquet(f"{path}/index").where((F.col("batch") == number) & (F.col("version") == number)).isEmpty():
                batch.unpersist()
                return  # by an earlier attempt
            new = new.persist()
            index = read_index(spark, path, unit, number).persist()
            touched = index.join(new.select(*unit).distinct(), unit, "left_semi")
            versions = [r["version"] for r in touched.select("version").distinct().collect()]
            old = spark.read.parquet(f"{path}/counts").where(F.col("version").isin(versions))
            rows = add(old.join(touched, [*unit, "version"], "left_semi").drop("version").unionByName(new))
        else:
            rows = new
        rows.write.mode("overwrite").parquet(f"{path}/counts/version={number}")
        stored = spark.read.schema(rows.schema).parquet(f"{path}/counts/version={number}")
        results(stored).write.mode("overwrite").parquet(f"{path}/rows/version={number}")
        written.append(number)

        entries = stored.select(*unit).distinct().withColumn("version", F.lit(number).cast("long"))
        whole = number - number % index_every
        if number and number == whole:
            entries = entries.unionByName(index.join(entries, unit, "left_anti"))
        entries.coalesce(1).write.mode("overwrite").parquet(f"{path}/index/whole={whole}/batch={number}")
        if number and number == whole:
            _expire(spark, path, unit, written, number - index_every)
        for cached in (batch, new, index):
            if cached is not None:
                cached.unpersist()
        if after:
            after(spark)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, POLL_INTERVAL))
        .foreachBatch(write)
        .start()
    )


def _expire(spark: SparkSession, path: str, unit: list[str], written: list[int], before: int) -> None:
    """Remove versions from before a batch that no unit has now; readers that started since
    then do not need them."""
    used = {r["version"] for r in read_index(spark, path, unit).select("version").distinct().collect()}
    gone = [n for n in written if n < before and n not in used]
    remove_folders(spark, [f"{path}/{part}/version={n}" for n in gone for part in ("counts", "rows")])
    written[:] = [n for n in written if n not in gone]
