"""The latest-run bundle of a test: history, newest run, its baseline and all
of its rule results, green ones included, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import half_up
from loadlens.operators import history, rules

GROUP = ["simulation", "test_type", "users"]
NEWEST = GROUP + ["env"]


def stored_as_summary(stored: DataFrame) -> DataFrame:
    """Stored rows of each run as summary rows: the latest stored copy of each
    request row, with the ``All``/``All`` row as the total row."""
    latest = Window.partitionBy(*RUN, "request_name", "method").orderBy(F.col("ts").desc())
    rows = history.typed_summaries(stored).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
    return rows.drop("_n").withColumn(
        "is_total", (F.col("request_name") == "All") & (F.col("method") == "All")
    )


def stored_run_aggregate(summary: DataFrame) -> DataFrame:
    """Whole-run figures available from stored rows: latencies of the total
    row, sums of the request rows."""
    total = summary.where(F.col("is_total")).select(
        *RUN, F.col("min").cast("long").alias("min"), F.col("max").cast("long").alias("max"),
        F.round(F.col("mean")).cast("long").alias("mean"), "pct50", "pct75", "pct90", "pct95", "pct99",
    )
    sums = summary.where(~F.col("is_total")).groupBy(*RUN).agg(
        F.sum("total").alias("total"), F.sum("ko").alias("ko"),
        F.sum(F.round(F.col("throughput") * 1000).cast("long")).alias("tp_milli"),
    )
    return total.join(sums, RUN, "left").select(
        *RUN, "min", "max", "mean", "pct50", "pct75", "pct90", "pct95", "pct99",
        F.col("total").cast("long").alias("total"), F.col("ko").cast("long").alias("ko"),
        half_up(F.col("tp_milli"), 1000, 2).alias("throughput"),
        half_up(F.col("ko") * 100, F.col("total"), 2).alias("error_rate"),
    )


def latest_run_report(summaries: DataFrame, baselines: DataFrame, sla_rules: DataFrame, n: int = 5) -> DataFrame:
    """One row per comparable group of stored runs and env in which its newest build ran:
    the newest build, the run history (newest ``n`` builds), the baseline rows of the newest run's
    simulation and env, and all rule results of the newest run."""
    hist = history.run_history(summaries, n)
    newest = hist.where(F.col("build_rank") == 1).select(*GROUP, "build_id", "env").distinct()
    newest_rows = summaries.join(newest, NEWEST + ["build_id"], "left_semi")
    as_summary = stored_as_summary(newest_rows)
    results = rules.rule_results(as_summary, stored_run_aggregate(as_summary), sla_rules)
    keyed_results = results.join(newest, RUN)

    history_items = hist.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("build_rank", "build_id", "env", "request_name", "method", "ts", "total", "ko", "throughput", "pct95"))).alias("history")
    )
    base = baselines.select(
        "simulation", "env", "request_name", "method", F.col("build_id").alias("baseline_build_id"),
        "total", "ko", "throughput", "pct95",
    )
    base_items = newest.join(base, ["simulation", "env"]).groupBy(*NEWEST).agg(
        F.sort_array(F.collect_list(F.struct(
            "request_name", "method", "baseline_build_id", "total", "ko", "throughput", "pct95",
        ))).alias("baseline")
    )
    result_items = keyed_results.groupBy(*NEWEST).agg(
        F.sort_array(F.collect_list(F.struct("request_name", "method", "rule_id", "target", "aggregation", "metric", "red", "yellow", "color"))).alias("rule_results")
    )
    return (
        newest.join(history_items, GROUP, "left")
        .join(base_items, NEWEST, "left")
        .join(result_items, NEWEST, "left")
        .select(*GROUP, F.col("build_id").alias("newest_build_id"), "env", "history", "baseline", "rule_results")
    )
