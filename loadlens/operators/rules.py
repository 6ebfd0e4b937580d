"""SLA rules: normalisation, evaluation against run summaries, and rates.

Rules come in two shapes: newer ones carry a single failing limit
(``value``), older ones a warning (``yellow``) and a failing (``red``) limit.
Both become ``red`` plus an optional ``yellow``.

A rule applies to runs of its simulation and environment:

* a named rule (scope is a request name) to each request row of that name;
* an ``every`` rule to each summary row, the total row included, unless a
  named rule of that request has the same target;
* an ``all`` rule once per run, against the whole-run aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import half_up

COMPARISONS = ["gte", "lte", "gt", "lt", "eq"]
AGGREGATION_COLUMNS = {
    "avg": "mean", "min": "min", "max": "max", "pct50": "pct50", "pct75": "pct75",
    "pct90": "pct90", "pct95": "pct95", "pct99": "pct99",
}
RESULT_COLUMNS = RUN + [
    "request_name", "method", "is_total", "rule_id", "scope", "target", "aggregation",
    "metric", "red", "yellow", "color",
]


def normalise_rules(sla_rules: DataFrame) -> DataFrame:
    """One form for both rule shapes: ``red`` is ``value`` when set, else the
    older ``red``; ``yellow`` is the older warning limit. Text is unchanged."""
    return sla_rules.select(
        "rule_id", "simulation", "env", "scope", "target", "aggregation", "comparison",
        F.coalesce(F.col("value"), F.col("red")).alias("red"),
        F.col("yellow").alias("yellow"),
    )


def _metric(target: Column, aggregation: Column, row_error_rate: Column) -> Column:
    latency = F.lit(None).cast("double")
    for name, column in AGGREGATION_COLUMNS.items():
        latency = F.when(aggregation == F.lit(name), F.col(column).cast("double")).otherwise(latency)
    return (
        F.when(target == F.lit("response_time"), latency)
        .when(target == F.lit("throughput"), F.col("throughput").cast("double"))
        .otherwise(row_error_rate)
    )


def _holds(metric: Column, comparison: Column, limit: Column) -> Column:
    return (
        F.when(comparison == "gte", metric >= limit)
        .when(comparison == "lte", metric <= limit)
        .when(comparison == "gt", metric > limit)
        .when(comparison == "lt", metric < limit)
        .when(comparison == "eq", metric == limit)
    )


def rule_color(metric: Column, comparison: Column, red: Column, yellow: Column) -> Column:
    """The comparison states the failure: ``red`` when it holds for the red
    limit, ``yellow`` when it holds for the warning limit, else ``green``;
    ``invalid`` when the metric or the limit is missing or the comparison is
    unknown."""
    return (
        F.when(metric.isNull() | red.isNull() | ~comparison.isin(*COMPARISONS), F.lit("invalid"))
        .when(_holds(metric, comparison, red), F.lit("red"))
        .when(yellow.isNotNull() & F.coalesce(_holds(metric, comparison, yellow), F.lit(False)), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def rule_results(summary: DataFrame, run_agg: DataFrame, sla_rules: DataFrame) -> DataFrame:
    """One row per (summary row or run, applicable rule) with the observed
    metric and a colour."""
    rules = normalise_rules(sla_rules)
    named = rules.where(~F.col("scope").isin("all", "every"))
    every = rules.where(F.col("scope") == "every")
    whole = rules.where(F.col("scope") == "all")
    row_error_rate = half_up(F.col("ko") * 100, F.col("total"), 2)

    requests = summary.where(~F.col("is_total"))
    named_rows = requests.join(
        named, (requests["simulation"] == named["simulation"]) & (requests["env"] == named["env"])
        & (requests["request_name"] == named["scope"])
    ).select(requests["*"], *[named[c] for c in ("rule_id", "scope", "target", "aggregation", "comparison", "red", "yellow")])

    overridden = named.select("simulation", "env", F.col("scope").alias("request_name"), "target").distinct()
    every_rows = summary.join(every, ["simulation", "env"])
    every_rows = every_rows.join(
        overridden.withColumn("_named", F.lit(True)), ["simulation", "env", "request_name", "target"], "left"
    ).where(F.col("_named").isNull()).drop("_named")

    per_row = named_rows.unionByName(every_rows.select(*named_rows.columns)).select(
        *RUN, "request_name", "method", "is_total", "rule_id", "scope", "target", "aggregation", "comparison",
        "red", "yellow", _metric(F.col("target"), F.col("aggregation"), row_error_rate).alias("metric"),
    )
    per_run = run_agg.join(whole, ["simulation", "env"]).select(
        *RUN,
        F.lit("all").alias("request_name"), F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("boolean").alias("is_total"),
        "rule_id", "scope", "target", "aggregation", "comparison", "red", "yellow",
        _metric(F.col("target"), F.col("aggregation"), F.col("error_rate")).alias("metric"),
    )
    results = per_row.unionByName(per_run)
    return results.withColumn(
        "color", rule_color(F.col("metric"), F.col("comparison"), F.col("red"), F.col("yellow"))
    ).select(*RESULT_COLUMNS)


def threshold_violations(results: DataFrame, add_green: bool = False) -> DataFrame:
    """Checks that did not pass (yellow, red and invalid), or all checks when
    ``add_green``."""
    kept = results if add_green else results.where(F.col("color") != "green")
    return kept.select(*RUN, "request_name", "method", "is_total", "rule_id", "target", "metric", "red", "color")


def missed_rate(summary: DataFrame, results: DataFrame) -> DataFrame:
    """Per run: number of checks, those not green, and the missed percentage
    (half-up, 2 places; 0 with no checks)."""
    runs = summary.select(*RUN).distinct()
    counts = results.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("color") != "green").alias("missed")
    )
    return (
        runs.join(counts, RUN, "left")
        .select(
            *RUN,
            F.coalesce(F.col("checks"), F.lit(0)).cast("long").alias("checks"),
            F.coalesce(F.col("missed"), F.lit(0)).cast("long").alias("missed"),
        )
        .withColumn("missed_rate", F.coalesce(half_up(F.col("missed") * 100, F.col("checks"), 2), F.lit(0.0)))
    )


def ordered_threshold_findings(violations: DataFrame) -> DataFrame:
    """Yellow and red findings of each run numbered 1..n, every yellow before
    every red; inside a colour by request, method and rule."""
    colored = violations.where(F.col("color").isin("yellow", "red"))
    order = Window.partitionBy(*RUN).orderBy(
        F.when(F.col("color") == "yellow", 0).otherwise(1),
        F.col("request_name"), F.col("method").asc_nulls_first(), F.col("rule_id"),
    )
    return colored.select(
        *RUN, "request_name", "method", "is_total", "rule_id", "color",
        F.row_number().over(order).cast("long").alias("position"),
    )
