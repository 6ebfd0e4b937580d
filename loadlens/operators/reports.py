"""CI reports: test cases from result files, quality gates and SLA rules, and
one JUnit XML document per run.

Figures print the way the reports always have: counts, percentiles and whole
limits as integers, other numbers with Python's float notation (``10.0``,
``0.62``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.text import py_number_text, unit_short

CASE_COLUMNS = RUN + ["suite", "name", "stdout", "stderr", "failure"]
FUNCTIONAL_SUITE = "Functional errors "
THRESHOLD_SUITE = "Thresholds "
GATE_SUITE = "Quality gate "
RULE_SUITE = "Additional info "
LATENCY_AGGREGATIONS = ["min", "max", "pct50", "pct75", "pct90", "pct95", "pct99"]


def _n(c: Column) -> Column:
    return c.cast("long").cast("string")


def functional_test_cases(summary: DataFrame, checks: DataFrame) -> DataFrame:
    """A case per label (failed when it had failures) and one per default check."""
    ok, ko = _n(F.col("ok")), _n(F.col("ko"))
    failed = F.col("ko") > 0
    labels = summary.select(
        *RUN, F.lit(FUNCTIONAL_SUITE).alias("suite"), F.col("label").alias("name"),
        F.when(failed, F.concat(F.lit("PASSED: "), ok, F.lit(". FAILED: "), ko)).otherwise(F.concat(F.lit("PASSED: "), ok)).alias("stdout"),
        F.concat(F.lit("FAILED: "), ko).alias("stderr"),
        F.when(failed, F.concat(F.lit("Request failed "), ko, F.lit(" times"))).alias("failure"),
    )
    value = py_number_text(F.col("value"), F.col("target") == "response_time")
    threshold = _n(F.col("threshold"))
    metric = F.col("metric")
    cases = checks.select(
        *RUN, F.lit(THRESHOLD_SUITE).alias("suite"),
        F.concat(F.lit("Threshold for "), F.col("scope"), F.lit(", target - "), F.col("target")).alias("name"),
        F.concat(F.lit("Value: "), value, F.lit(" "), metric, F.lit(". Threshold value: "), threshold, F.lit(" "), metric).alias("stdout"),
        F.lit(None).cast("string").alias("stderr"),
        F.when(
            F.col("status") == "FAILED",
            F.concat(F.col("target"), F.lit(" for "), F.col("scope"), F.lit(" exceeded threshold of "), threshold,
                     F.lit(" "), metric, F.lit(". Test result - "), value, F.lit(" "), metric),
        ).alias("failure"),
    )
    return labels.unionByName(cases).select(*CASE_COLUMNS)


def gate_test_cases(gate_checks: DataFrame, rule_results: DataFrame) -> DataFrame:
    """A case per enabled gate check (failed on ``Failed``) and one per SLA
    check (failed when not green)."""
    failed = F.col("status") == "Failed"
    gate = gate_checks.select(
        *RUN, F.lit(GATE_SUITE).alias("suite"), F.lit("Quality gate").alias("name"),
        F.when(failed, F.col("type")).otherwise(F.concat(F.col("type"), F.lit(": "), F.col("message"))).alias("stdout"),
        F.lit(None).cast("string").alias("stderr"),
        F.when(failed, F.col("message")).alias("failure"),
    )
    u = unit_short(F.col("target"))
    integral = (F.col("target") == "response_time") & (
        F.col("aggregation").isin(*LATENCY_AGGREGATIONS) | F.col("is_total").isNull()
    )
    metric = py_number_text(F.col("metric"), integral)
    red = py_number_text(F.col("red"), False)
    rules = rule_results.select(
        *RUN, F.lit(RULE_SUITE).alias("suite"),
        F.concat(F.lit("Threshold for "), F.col("request_name"), F.lit(", target - "), F.col("target")).alias("name"),
        F.concat(F.lit("Value: "), metric, F.lit(" "), u, F.lit(". Threshold value: "), red, F.lit(" "), u).alias("stdout"),
        F.lit(None).cast("string").alias("stderr"),
        F.when(
            F.col("color") != "green",
            F.concat(F.col("target"), F.lit(" for "), F.col("request_name"), F.lit(" exceeded "), F.col("color"),
                     F.lit(" threshold of "), red, F.lit(" "), u, F.lit(". Test result - "), metric, F.lit(" "), u),
        ).alias("failure"),
    )
    return gate.unionByName(rules).select(*CASE_COLUMNS)


def junit_documents(cases: DataFrame) -> DataFrame:
    """One JUnit XML document per run: a ``testsuite`` per suite holding its
    ``testcase`` elements, with test and failure counts."""
    case = F.struct(
        F.col("name").alias("_name"),
        F.trim(F.col("suite")).alias("_classname"),
        F.col("stdout").alias("system-out"),
        F.col("stderr").alias("system-err"),
        F.when(F.col("failure").isNotNull(), F.struct(F.col("failure").alias("_message"), F.col("failure").alias("_VALUE"))).alias("failure"),
    )
    suites = cases.groupBy(*RUN, "suite").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count(F.col("failure")).alias("failures"),
        F.sort_array(F.collect_list(F.struct(F.col("name").alias("_sort"), case.alias("c")))).alias("cases"),
    )
    suite = F.struct(
        F.trim(F.col("suite")).alias("_name"),
        F.col("tests").alias("_tests"),
        F.col("failures").alias("_failures"),
        F.transform(F.col("cases"), lambda s: s["c"]).alias("testcase"),
    )
    docs = suites.groupBy(*RUN).agg(F.sort_array(F.collect_list(F.struct(F.col("suite").alias("_sort"), suite.alias("s")))).alias("suites"))
    xml = F.to_xml(F.struct(F.transform(F.col("suites"), lambda s: s["s"]).alias("testsuite")), {"rowTag": "testsuites"})
    return docs.select(*RUN, xml.alias("document"))
