"""Stored summaries: lookup of given runs and the recent history of a test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.numeric import whole_number

STORED_COLUMNS = [
    "simulation", "env", "test_type", "build_id", "users", "duration", "ts", "request_name", "method",
    "throughput", "total", "ok", "ko", "s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "s_other",
    "min", "max", "mean", "pct50", "pct75", "pct90", "pct95", "pct99",
]


def typed_summaries(summaries: DataFrame) -> DataFrame:
    """Stored summary rows with ``users`` and ``duration`` as longs (null when
    the stored text is not an integer)."""
    return summaries.withColumn("users", whole_number(F.col("users"))).withColumn(
        "duration", whole_number(F.col("duration"))
    ).select(*STORED_COLUMNS)


def stored_summary(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Every stored row of the given ``(simulation, build_id)`` pairs, as
    stored: repeats and runs stored twice included."""
    wanted = runs.select("simulation", "build_id").distinct()
    return typed_summaries(summaries.join(wanted, ["simulation", "build_id"], "left_semi"))


def run_history(summaries: DataFrame, n: int = 5) -> DataFrame:
    """The newest ``n`` builds of every comparable group and all their rows.

    A group is ``(simulation, test_type, users)``, env ignored; audit builds
    (build id containing ``audit_<simulation>_``) are left out. A build's time
    is the latest ``ts`` of its rows; ranks go by time descending, then
    build id.
    """
    group = ["simulation", "test_type", "users"]
    rows = summaries.where(~F.col("build_id").contains(F.concat(F.lit("audit_"), F.col("simulation"), F.lit("_"))))
    builds = rows.groupBy(*group, "build_id").agg(F.max("ts").alias("build_ts"))
    ranked = builds.withColumn(
        "build_rank",
        F.row_number().over(Window.partitionBy(*group).orderBy(F.col("build_ts").desc(), F.col("build_id"))),
    ).where(F.col("build_rank") <= n)
    return rows.join(ranked.select(*group, "build_id", F.col("build_rank").cast("long")), group + ["build_id"]).select(
        *group, "build_id", "build_rank", "env", "ts", "request_name", "method", "total", "ko", "throughput", "pct95"
    )
