"""Comparison of each run's summary with the baseline chosen for its
simulation and environment. The baseline table is small (one run per
simulation and environment) and is taken as given, even when inconsistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import half_up, trunc_toward_zero, whole_number

LATENCY_METRICS = {"min", "max", "mean", "pct50", "pct75", "pct90", "pct95", "pct99"}


def metric_target(metric: str) -> str:
    """The target a metric belongs to, as issue bodies name it."""
    return "response_time" if metric in LATENCY_METRICS else metric


def baseline_lookup(summary: DataFrame, baselines: DataFrame) -> DataFrame:
    """Every summarised run paired with the baseline rows of its simulation
    and environment; runs without a baseline give no rows."""
    runs = summary.select(*RUN).distinct()
    b = baselines.select(
        "simulation", "env",
        F.col("build_id").alias("baseline_build_id"), "request_name", "method",
        whole_number(F.col("users")).alias("baseline_users"),
        whole_number(F.col("duration")).alias("baseline_duration"),
        "total", "ko", "throughput", "pct95",
    )
    return runs.join(b, ["simulation", "env"]).select(
        *RUN, "baseline_build_id", "request_name", "method", "baseline_users", "baseline_duration",
        "total", "ko", "throughput", "pct95",
    )


def baseline_regressions(
    summary: DataFrame, baselines: DataFrame, metric: str = "pct95", by_method: bool = False
) -> DataFrame:
    """Summary rows (the total row included) slower than a baseline row of the
    same simulation, environment and request name (and method when
    ``by_method``): both values present and the current whole number greater
    than the baseline's. Higher always counts as worse."""
    cur = summary.select(*RUN, "request_name", "method", "is_total", F.col(metric).cast("double").alias("metric"))
    base = baselines.select(
        "simulation", "env", "request_name",
        F.col("method").alias("baseline_method"),
        F.col(metric).cast("double").alias("baseline"),
    )
    cond: list[str | Column] = ["simulation", "env", "request_name"]
    joined = cur.join(base, cond)
    if by_method:
        joined = joined.where(F.col("method") == F.col("baseline_method"))
    slower = (
        F.col("metric").isNotNull()
        & F.col("baseline").isNotNull()
        & (trunc_toward_zero(F.col("metric")) > trunc_toward_zero(F.col("baseline")))
    )
    return joined.where(slower).select(
        *RUN, "request_name", "method", "is_total", "baseline_method",
        F.lit(metric_target(metric)).alias("target"), "metric", "baseline",
    )


def degradation_rate(summary: DataFrame, regressions: DataFrame) -> DataFrame:
    """Per run: regressions, summary rows, and ``100*regressions/rows`` rounded
    half-up to 2 places (it exceeds 100 when names pair several ways)."""
    rows = summary.groupBy(*RUN).agg(F.count(F.lit(1)).alias("rows"))
    found = regressions.groupBy(*RUN).agg(F.count(F.lit(1)).alias("regressions"))
    return (
        rows.join(found, RUN, "left")
        .withColumn("regressions", F.coalesce(F.col("regressions"), F.lit(0)).cast("long"))
        .select(
            *RUN, "regressions", F.col("rows").cast("long").alias("rows"),
            F.coalesce(half_up(F.col("regressions") * 100, F.col("rows"), 2), F.lit(0.0)).alias("degradation_rate"),
        )
    )
