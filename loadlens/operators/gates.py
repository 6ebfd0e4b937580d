"""Quality gates: normalisation of both gate forms, per-run checks and the
final run status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import half_up, trunc_toward_zero
from loadlens.functions.text import generator_type, latency_json, py_float_text

DEFAULT_GATE_LIMIT = 20.0
CHECK_TYPES = ["functional_errors", "performance_degradation", "missed_thresholds"]

GATE_COLUMNS = [
    "gate_id", "simulation", "env", "check_functional_errors", "check_performance_degradation",
    "check_missed_thresholds", "error_rate_limit", "degradation_limit", "missed_limit", "delete_raw",
]
STATUS_COLUMNS = RUN + [
    "status", "missed_rate", "degradation_rate", "checks", "users", "duration",
    "min", "max", "mean", "pct50", "pct95",
]


def normalise_gates(gates: DataFrame) -> DataFrame:
    """Three check flags and three limits from either gate form.

    The nested form has explicit flags (null means off) and one shared limit
    (20 when unset); in the flat form ``-1`` or null disables a check and the
    value is its limit. ``delete_raw`` null means keep the raw rows.
    """
    qg = F.col("quality_gate")
    nested = qg.isNotNull()

    def flat_on(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != -1)

    shared = F.coalesce(qg["failed_requests_pct"], F.lit(DEFAULT_GATE_LIMIT))

    def flag(nested_field: str, flat_col: str) -> Column:
        return F.when(nested, F.coalesce(qg[nested_field], F.lit(False))).otherwise(flat_on(flat_col))

    def limit(flat_col: str) -> Column:
        return F.when(nested, shared).otherwise(F.col(flat_col))

    return gates.select(
        "gate_id", "simulation", "env",
        flag("check_error_rate", "error_rate").alias("check_functional_errors"),
        flag("baseline_checked", "degradation_rate").alias("check_performance_degradation"),
        flag("sla_checked", "missed_thresholds").alias("check_missed_thresholds"),
        limit("error_rate").cast("double").alias("error_rate_limit"),
        limit("degradation_rate").cast("double").alias("degradation_limit"),
        limit("missed_thresholds").cast("double").alias("missed_limit"),
        F.coalesce(F.col("delete_raw"), F.lit(False)).alias("delete_raw"),
    )


def run_rates(summary: DataFrame, degradation: DataFrame, missed: DataFrame) -> DataFrame:
    """One row per run with its error, degradation and missed-threshold rates
    and the headline figures of its total row."""
    total = summary.where(F.col("is_total")).select(
        *RUN, "users", "duration", "min", "max", "mean", "pct50", "pct95",
        half_up(F.col("ko") * 100, F.col("total"), 2).alias("error_rate"),
    )
    return (
        total.join(degradation.select(*RUN, "degradation_rate"), RUN, "left")
        .join(missed.select(*RUN, "checks", "missed_rate"), RUN, "left")
        .withColumn("degradation_rate", F.coalesce(F.col("degradation_rate"), F.lit(0.0)))
        .withColumn("checks", F.coalesce(F.col("checks"), F.lit(0)).cast("long"))
        .withColumn("missed_rate", F.coalesce(F.col("missed_rate"), F.lit(0.0)))
    )


def gate_checks(rates: DataFrame, gates: DataFrame) -> DataFrame:
    """One row per run, gate and enabled check: the rate, its limit and
    ``Failed`` when the rate is greater than the limit (equal passes)."""
    g = normalise_gates(gates)
    joined = rates.join(g, ["simulation", "env"])
    checks = F.array(
        F.struct(F.lit("functional_errors").alias("type"), F.col("check_functional_errors").alias("on"),
                 F.col("error_rate").alias("rate"), F.col("error_rate_limit").alias("limit")),
        F.struct(F.lit("performance_degradation").alias("type"), F.col("check_performance_degradation").alias("on"),
                 F.col("degradation_rate").alias("rate"), F.col("degradation_limit").alias("limit")),
        F.struct(F.lit("missed_thresholds").alias("type"), F.col("check_missed_thresholds").alias("on"),
                 F.col("missed_rate").alias("rate"), F.col("missed_limit").alias("limit")),
    )
    rows = joined.select(*RUN, F.inline(checks)).where(F.col("on"))
    failed = F.coalesce(F.col("rate") > F.col("limit"), F.lit(False))
    label = F.regexp_replace(F.col("type"), "_", " ")
    message = F.concat(
        F.initcap(label), F.lit(" rate "), py_float_text(F.col("rate")), F.lit(" %"),
        F.when(failed, F.lit(" is higher than the limit of ")).otherwise(F.lit(" is within the limit of ")),
        py_float_text(F.col("limit")), F.lit(" %"),
    )
    return rows.select(
        *RUN, "type", "rate", "limit",
        F.when(failed, F.lit("Failed")).otherwise(F.lit("Success")).alias("status"),
        message.alias("message"),
    )


def run_status(rates: DataFrame, gates: DataFrame) -> DataFrame:
    """Final status per run: ``Finished`` with no SLA checks; ``Failed`` when the
    run's gate checks missed thresholds and the missed rate is greater than its
    limit; otherwise ``Success``."""
    g = normalise_gates(gates)
    fails = (
        rates.select(*RUN, "missed_rate")
        .join(g, ["simulation", "env"])
        .groupBy(*RUN)
        .agg(F.bool_or(F.col("check_missed_thresholds") & (F.col("missed_rate") > F.col("missed_limit"))).alias("gate_failed"))
    )
    out = rates.join(fails, RUN, "left")
    status = (
        F.when(F.col("checks") == 0, F.lit("Finished"))
        .when(F.coalesce(F.col("gate_failed"), F.lit(False)), F.lit("Failed"))
        .otherwise(F.lit("Success"))
    )
    return out.select(
        *RUN, status.alias("status"), trunc_toward_zero(F.col("missed_rate")).alias("missed_rate"),
        "degradation_rate", "checks", "users", "duration", "min", "max", "mean", "pct50", "pct95",
    )


def run_reports(status: DataFrame, summary: DataFrame, gates: DataFrame, database: str = "jmeter_1") -> DataFrame:
    """The record that updates each finished run's report on the platform."""
    limits = normalise_gates(gates).groupBy("simulation", "env").agg(F.max("missed_limit").alias("missed_limit"))
    latencies = summary.where(F.col("is_total")).select(*RUN, latency_json().alias("response_times"))
    why = (
        F.when(F.col("status") == "Failed", F.concat(
            F.lit("More than "), py_float_text(F.col("missed_limit")), F.lit(" % of the checks missed their thresholds")))
        .when(F.col("status") == "Success", F.concat(F.col("checks").cast("string"), F.lit(" checks within the quality gate")))
        .otherwise(F.lit("No checks are set for this test"))
    )
    return status.join(latencies, RUN).join(limits, ["simulation", "env"], "left").select(
        *RUN, generator_type(F.lit(database)).alias("lg_type"), "status", F.lit(100).cast("long").alias("percentage"),
        why.alias("description"), F.col("missed_rate").alias("missed"), F.col("users").alias("vusers"), "duration", "response_times",
    )
