"""Runs compared with their past, their load and their result files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import trunc_pct
from loadlens.operators.percentiles import percentiles_from_counts
from loadlens.operators.rollups import bucket_end, multi_grain_user_rollup, prepare_samples


def utc_text(ts: Column) -> Column:
    """``2026-03-01T10:05:00Z``, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def load_response(samples: DataFrame, user_samples: DataFrame) -> DataFrame:
    """Per run and minute with samples: requests, failures, 95th percentile and active users.

    All generators and requests are taken together. Users add up over generators, each at
    its highest reading of the minute; null when there is none.
    """
    key = [*RUN, "bucket_end"]
    counts = (
        prepare_samples(samples)
        .groupBy(*RUN, bucket_end(F.col("ts"), 60).alias("bucket_end"), "latency")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != "OK").alias("ko"))
    )
    minutes = percentiles_from_counts(counts, key, "latency", "n", [0.95], F.sum("n").alias("total"), F.sum("ko").alias("ko"))
    users = multi_grain_user_rollup(user_samples, ["1m"]).groupBy(*key).agg(F.sum("active").alias("active_users"))
    return minutes.join(users, key, "left").select(
        *RUN, utc_text(F.col("bucket_end")).alias("time"), "active_users", "total", "ko", trunc_pct(F.col("p")[0]).alias("pct95")
    )


def reconcile_result_files(samples: DataFrame, ingested: DataFrame) -> DataFrame:
    """Rows and failures of each request in a generator's result file and among its stored
    samples, for the generators that have a file. ``missing`` is negative when more are stored."""
    series = [*RUN, "lg_id", "request_name"]

    def counted(rows: DataFrame, name: Column, failed: Column, side: str, other: str) -> DataFrame:
        counts = rows.groupBy(*RUN, "lg_id", name.alias("request_name")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.count_if(failed).alias(f"{side}_failed")
        )
        zero = F.lit(0).cast("long")
        return counts.withColumns({f"{other}_rows": zero, f"{other}_failed": zero})

    files = counted(ingested, F.col("label"), ~F.col("success"), "file", "stored")
    stored = counted(samples, F.col("request_name"), ~F.col("status").eqNullSafe("OK"), "stored", "file")
    with_file = files.select(*RUN, "lg_id").distinct()
    both = files.unionByName(stored.join(with_file, [*RUN, "lg_id"], "left_semi"))
    figures = ["file_rows", "stored_rows", "file_failed", "stored_failed"]
    return both.groupBy(*series).agg(*[F.sum(c).alias(c) for c in figures]).withColumn(
        "missing", F.col("file_rows") - F.col("stored_rows")
    )


HISTORY_COLUMNS = [*RUN, "users", "request_name", "method", "run_time", "pct95"]


def imported_history(summaries: DataFrame) -> DataFrame:
    """Stored summary rows as rows of the run history; a run counts with its latest ones."""
    latest = Window.partitionBy(*RUN, "users")
    rows = summaries.withColumn("run_time", F.max("ts").over(latest)).where(F.col("ts") == F.col("run_time"))
    return rows.select(*HISTORY_COLUMNS)


def new_history(summary: DataFrame, run_times: DataFrame) -> DataFrame:
    """The summary of new runs as rows of the run history."""
    return summary.join(run_times, RUN).withColumn("users", F.col("users").cast("string")).select(*HISTORY_COLUMNS)


def latency_changes(history: DataFrame) -> DataFrame:
    """Each request's 95th percentile beside that of the previous run of the same simulation,
    test type and number of users that has it. Audit builds are left out."""
    audit = F.col("build_id").contains(F.concat(F.lit("audit_"), F.col("simulation"), F.lit("_")))
    rows = (
        history.where(~audit & F.col("pct95").isNotNull())
        .groupBy(*[c for c in HISTORY_COLUMNS if c != "pct95"])
        .agg(F.max("pct95").alias("pct95"))
    )
    runs = Window.partitionBy("simulation", "test_type", "users", "request_name", "method").orderBy("run_time", "build_id", "env")
    before = F.col("previous_pct95")
    change = F.when(before != 0, (F.col("pct95") - before) * 100 / before)
    return (
        rows.withColumn("previous_build_id", F.lag("build_id").over(runs))
        .withColumn("previous_pct95", F.lag("pct95").over(runs))
        .select(*HISTORY_COLUMNS, "previous_build_id", "previous_pct95", change.alias("change_pct"))
    )
