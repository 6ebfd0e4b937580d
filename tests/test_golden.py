"""Small worked cases with known answers: one summarised run, one result file,
one error log, a baseline comparison and a rule set."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from loadlens import schemas
from loadlens.operators import baseline, errors, findings, reports, result_files, rules, summary
from loadlens.sources import error_logs
from loadlens.sources import result_files as jtl
from tests.helpers import lines_df, samples_df, summary_rows_df, users_df

# One run of seven requests, twenty samples; times are seconds after the run's minute.
GOLDEN = {
    "Home_Page": [(-1.314, 1121), (9.983, 207), (19.500, 209)],
    "Step1": [(0.111, 427), (11.404, 421), (20.921, 420)],
    "Step2": [(3.233, 424), (12.854, 420), (22.373, 419)],
    "Step3": [(4.653, 417), (14.273, 416), (23.790, 420)],
    "Step4": [(6.075, 416), (15.657, 417), (25.207, 415)],
    "Step5": [(8.774, 416), (18.286, 415)],
    "Step5_Get_Code": [(7.355, 207), (16.869, 207), (26.414, 206)],
}


def golden_samples(spark):
    rows = [("b1", "lg1", t, name, "GET", "OK", "200", rt) for name, pts in GOLDEN.items() for t, rt in pts]
    return samples_df(spark, rows)


def test_total_row_of_golden_run(spark):
    users = users_df(spark, [("b1", "lg1", 0.0, 1, 1)])
    df = summary.summarise_runs(golden_samples(spark), users)
    total = df.where("is_total").collect()
    assert len(total) == 1
    t = total[0]
    assert (t.users, t.duration, t.total, t.min, t.max, t.mean) == (1, 29, 20, 206, 1121, 401.0)
    assert (t.pct50, t.pct75, t.pct90, t.pct95, t.pct99) == (416, 420, 424, 461, 989)
    assert t.request_name == "All" and t.method == "All"
    per_request = {r.request_name: r for r in df.where(~F.col("is_total")).collect()}
    assert set(per_request) == set(GOLDEN)
    assert per_request["Step5"].total == 2 and per_request["Step5"].throughput == 0.069


# A result file: header, twenty top-level samples and redirect sub-samples.
JTL_ELAPSED = {
    "Home_Page": [1238, 212, 209], "Step1": [423, 417, 417], "Step2": [426, 423, 435],
    "Step3": [423, 424, 420], "Step4": [420, 423, 424], "Step5_Get_Code": [218, 208, 209], "Step5": [416, 438],
}
HEADER = ("timeStamp,elapsed,label,responseCode,responseMessage,threadName,dataType,success,failureMessage,"
          "bytes,sentBytes,grpThreads,allThreads,URL,Latency,IdleTime,Connect")


def jtl_line(ts, elapsed, label, success="true", code="200"):
    return f"{ts},{elapsed},{label},{code},OK,Thread Group 1-1,text,{success},,100,10,1,1,https://shop.test/{label},1,0,1"


def golden_jtl_lines():
    lines = [HEADER]
    ts = 1621352571253
    order = [(label, e) for label, es in JTL_ELAPSED.items() for e in es]
    for i, (label, e) in enumerate(order):
        stamp = 1621352599379 if i == len(order) - 1 else ts + i * 1000
        ok = "false" if label == "Step5" else "true"
        lines.append(jtl_line(stamp, e, label, ok))
        if label.startswith("Step1") or label.startswith("Step2"):
            lines.append(jtl_line(stamp, 10, f"{label}-0"))
            lines.append(jtl_line(stamp, 10, f"{label}-1"))
    return lines


def test_result_file_figures(spark):
    parsed = jtl.parse_result_lines(lines_df(spark, golden_jtl_lines()))
    assert parsed.count() == 20
    summ = {r.label: (r.ok, r.ko, r.p95) for r in result_files.jtl_summary(parsed).collect()}
    assert summ == {
        "Home_Page": (3, 0, 1135), "Step1": (3, 0, 422), "Step2": (3, 0, 434), "Step3": (3, 0, 423),
        "Step4": (3, 0, 423), "Step5_Get_Code": (3, 0, 217), "Step5": (0, 2, 436),
    }
    duration = result_files.jtl_duration(parsed)
    totals = result_files.jtl_totals(result_files.jtl_summary(parsed), duration).collect()[0]
    assert (totals.duration, totals.throughput, totals.error_rate) == (29, 0.62, 10.0)
    checks = result_files.default_checks(result_files.jtl_totals(result_files.jtl_summary(parsed), duration),
                                         result_files.jtl_summary(parsed)).collect()
    assert len(checks) == 9
    failed = {(c.target, c.scope) for c in checks if c.status == "FAILED"}
    assert failed == {("throughput", "all"), ("error_rate", "all"), ("response_time", "Home_Page")}


def test_functional_cases_print_like_reports(spark):
    parsed = jtl.parse_result_lines(lines_df(spark, golden_jtl_lines()))
    s = result_files.jtl_summary(parsed)
    checks = result_files.default_checks(result_files.jtl_totals(s, result_files.jtl_duration(parsed)), s)
    cases = {(c.suite, c.name): c for c in reports.functional_test_cases(s, checks).collect()}
    step5 = cases[("Functional errors ", "Step5")]
    assert (step5.stdout, step5.stderr, step5.failure) == ("PASSED: 0. FAILED: 2", "FAILED: 2", "Request failed 2 times")
    tp = cases[("Thresholds ", "Threshold for all, target - throughput")]
    assert tp.stdout == "Value: 0.62 req/s. Threshold value: 10 req/s"
    assert tp.failure == "throughput for all exceeded threshold of 10 req/s. Test result - 0.62 req/s"
    home = cases[("Thresholds ", "Threshold for Home_Page, target - response_time")]
    assert home.stdout == "Value: 1135 ms. Threshold value: 500 ms"


# Five identical error-log lines (made up for the test), each ending in a tab.
ERROR_LINE = (
    "Error key: Step5_GET_200\tRequest name: Step5\tMethod: GET\tResponse code: 200\t"
    "URL: https://shop.test/step5\tError message: [\"Assertion failed: 'code' expected\"]\t"
    "Request params: []\tHeaders: Content-Type: text/html Accept: */*\t"
    "Response body: <html><body>failed</body></html>\t"
)


def test_error_log_groups_and_merge(spark):
    lines = spark.createDataFrame(
        [(i, "web", "demo", "load", "b1", "lg1", "errors.log", i, ERROR_LINE) for i in range(1, 6)],
        schemas.ERROR_LINES,
    )
    parsed = error_logs.parse_error_lines(lines)
    groups = errors.error_groups(parsed)
    g = groups.collect()
    assert len(g) == 1 and g[0].error_count == 5 and g[0].request_name == "Step5" and g[0].method == "GET"
    variants = errors.error_variants(parsed).collect()[0]
    assert len(variants.responses) == len(variants.params) == len(variants.messages) == 1
    doubled = groups.unionByName(groups.withColumn("lg_id", F.lit("lg2")))
    merged = errors.merge_generator_errors(doubled, errors.error_variants(parsed)).collect()
    assert len(merged) == 1 and merged[0].error_count == 10


def baseline_and_current(spark):
    current = summary_rows_df(spark, [
        ("All", "All", True, 19, 1, 0.655, 502, None),
        ("Home_Page", "GET", False, 3, 0, 0.103, 1049, None),
        ("Step1", "GET", False, 3, 0, 0.103, 428, None),
        ("Step2", "GET", False, 3, 0, 0.103, 431, None),
        ("Step3", "GET", False, 3, 0, 0.103, 425, None),
        ("Step4", "GET", False, 3, 0, 0.103, 420, None),
        ("Step5", "GET", False, 2, 1, 0.069, 417, None),
        ("Step5_Get_Code", "GET", False, 2, 0, 0.069, 208, None),
    ])
    base = [("All", 514), ("Home_Page", 1220), ("Step1", 423), ("Step2", 423), ("Step3", 300), ("Step4", 415),
            ("Step5", 418), ("Step5_Get_Code", 199)]
    fields = schemas.BASELINES.fieldNames()
    rows = []
    for name, p95 in base:
        rec = dict.fromkeys(fields)
        rec.update(simulation="web", env="demo", test_type="load", build_id="b1", users="1", duration="29",
                   request_name=name, method="All" if name == "All" else "GET", pct95=p95)
        rows.append(tuple(rec[f] for f in fields))
    return current, spark.createDataFrame(rows, schemas.BASELINES)


def test_degradation_rate(spark):
    current, base = baseline_and_current(spark)
    regs = baseline.baseline_regressions(current, base)
    assert sorted(r.request_name for r in regs.collect()) == ["Step1", "Step2", "Step3", "Step4", "Step5_Get_Code"]
    rate = baseline.degradation_rate(current, regs).collect()[0]
    assert (rate.regressions, rate.rows, rate.degradation_rate) == (5, 8, 62.5)


def golden_rules(spark, with_yellow=True):
    rows = [
        (1, "web", "demo", "all", "throughput", "max", "lte", None, 5.0 if with_yellow else None, 10.0),
        (2, "web", "demo", "Step1", "response_time", "pct95", "gte", None, 150.0 if with_yellow else None, 200.0),
        (3, "web", "demo", "every", "error_rate", "max", "gte", None, 5.0 if with_yellow else None, 10.0),
    ]
    return spark.createDataFrame(rows, schemas.SLA_RULES)


def golden_run_aggregate(spark):
    return spark.createDataFrame(
        [("web", "demo", "load", "b2", 206, 1121, 401, 416, 420, 424, 432, 989, 19, 1, 0.65, 5.26)],
        "simulation string, env string, test_type string, build_id string, min long, max long, mean long, "
        "pct50 long, pct75 long, pct90 long, pct95 long, pct99 long, total long, ko long, throughput double, "
        "error_rate double",
    )


def test_missed_thresholds(spark):
    current, _ = baseline_and_current(spark)
    results = rules.rule_results(current, golden_run_aggregate(spark), golden_rules(spark))
    rate = rules.missed_rate(current, results).collect()[0]
    assert (rate.checks, rate.missed, rate.missed_rate) == (10, 4, 40.0)
    colors = {(r.request_name, r.target): (r.metric, r.color) for r in results.where("color != 'green'").collect()}
    assert colors == {
        ("All", "error_rate"): (5.26, "yellow"),
        ("Step5", "error_rate"): (50.0, "red"),
        ("Step1", "response_time"): (428.0, "red"),
        ("all", "throughput"): (0.65, "red"),
    }
    red_only = rules.rule_results(current, golden_run_aggregate(spark), golden_rules(spark, with_yellow=False))
    assert rules.missed_rate(current, red_only).collect()[0].missed_rate == 30.0


def test_violation_line(spark):
    current, _ = baseline_and_current(spark)
    results = rules.rule_results(current, golden_run_aggregate(spark), golden_rules(spark))
    lines = {r.request_name: r.line for r in findings.threshold_lines(results).collect()}
    assert lines["Step1"] == "Step1: response_time 428 ms, limit 200.0 ms"


def test_fingerprint_of_quoted_message(spark):
    message = "JSON path '$.status' expected 'ok'"
    df = spark.createDataFrame([("web", "https://shop.test/a", [message], "Home_Page")],
                               "simulation string, url string, messages array<string>, request_name string")
    got = df.select(errors.error_fingerprint(F.col("simulation"), F.col("url"), F.col("messages"), F.col("request_name"))).first()[0]
    text = f"web_https://shop.test/a_{str([message])}_Home_Page".strip()
    assert str([message]) == '["JSON path \'$.status\' expected \'ok\'"]'
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_whole_run_sums_count_requests_once(spark):
    current, _ = baseline_and_current(spark)
    hist = spark.createDataFrame(
        [("web", "demo", "load", "b2", 100, 19)],
        "simulation string, env string, test_type string, build_id string, response_time long, cnt long",
    )
    once = summary.run_aggregate(hist, current).first()
    twice = summary.run_aggregate(hist, current, double_count=True).first()
    assert (once.total, once.ko, once.throughput, once.error_rate) == (19, 1, 0.65, 5.26)
    assert (twice.total, twice.ko, twice.throughput, twice.error_rate) == (38, 2, 1.31, 5.26)
