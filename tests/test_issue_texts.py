"""Issues, report items and CI documents of one run, word for word."""

from __future__ import annotations

import hashlib

from loadlens import RUN, schemas
from loadlens.operators import errors, findings, reports

KEY = ("web", "demo", "load", "7")
RUN_DDL = ", ".join(f"{c} string" for c in RUN)


def rows(spark, schema, *values):
    return spark.createDataFrame([(*KEY, *v) for v in values], f"{RUN_DDL}, {schema}")


def regressions(spark):
    schema = "request_name string, method string, baseline_method string, target string, metric double, baseline double"
    return rows(spark, schema, ("pay", "GET", "GET", "response_time", 300.0, 200.0), ("home", "GET", "GET", "response_time", 120.0, 100.0))


def gate(spark):
    return rows(spark, "type string, status string, message string", ("error_rate", "Failed", "too many errors"), ("degradation_rate", "Success", "fine"))


def results(spark):
    schema = "request_name string, method string, rule_id long, target string, aggregation string, is_total boolean, metric double, yellow double, red double, color string"
    return rows(
        spark, schema,
        ("home", "GET", 1, "response_time", "pct95", False, 120.0, 100.0, 200.0, "yellow"),
        ("pay", "GET", 2, "error_rate", "max", False, 7.5, None, 5.0, "red"),
        ("pay", "GET", 3, "throughput", "max", False, 9.0, None, 5.0, "green"),
    )


def channels(spark):
    table = schemas.TABLES["channels"]
    base = dict.fromkeys(table.fieldNames()) | {"simulation": "web", "env": "demo"}
    given = [
        {"channel_id": 1, "kind": "issue_tracker", "dialect": "plain", "policy": "label_title", "priority": "High", "extra_labels": "a, b"},
        {"channel_id": 2, "kind": "report_portal"},
    ]
    return spark.createDataFrame([tuple((base | g).values()) for g in given], table)


def merged(spark):
    schema = "error_key string, request_name string, method string, headers string, response_code string, url string, error_count long, responses array<string>, params array<string>, messages array<string>"
    return rows(
        spark, schema,
        ("k1", "pay", "GET", "h", "500", "http://x", 3, ["first", "second"], ["p"], ["down"]),
        ("k2", "home", "undefined", "h", "undefined", "http://y", 1, ["undefined"], ["q"], ["lost"]),
    )


def rates(spark):
    return rows(spark, "degradation_rate double, missed_rate double", (40.0, 10.0))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_degradation_issue(spark):
    (issue,) = findings.degradation_issues(regressions(spark), gate(spark), channels(spark)).collect()
    found = digest("web performance degradation")
    assert (issue.channel_id, issue.title, issue.issue_hash) == (1, "Performance degradation in test: web", found)
    assert issue.labels == [found, "demo", "load", "a", "b"]
    assert issue.description == (
        "Quality gate\n- too many errors\nSlower than the baseline\n"
        "- home: pct95 120 ms, baseline 100 ms\n- pay: pct95 300 ms, baseline 200 ms\n"
    )


def test_threshold_issue(spark):
    (issue,) = findings.threshold_issues(results(spark), gate(spark), channels(spark)).collect()
    assert (issue.title, issue.issue_hash) == ("Missed thresholds in test: web", digest("web missed thresholds"))
    assert issue.description == (
        "Quality gate\n- too many errors\nWarnings\n- home: response_time 120 ms, limit 100.0 ms\n"
        "Failures\n- pay: error_rate 7.5 %, limit 5.0 %\n"
    )


def test_error_names(spark):
    names = {r.error_key: tuple(r)[-3:] for r in errors.error_item_names(merged(spark)).collect()}
    assert names == {
        "k1": ("pay GET 500", "GET_pay_500", "Response 1: first;;\nResponse 2: second;;\n"),
        "k2": ("home", "home", None),
    }


def test_report_items(spark):
    """Errors fail their section, as do 40 % of regressed requests; 10 % of missed checks do not."""
    items = findings.report_items(
        rates(spark), merged(spark), errors.error_item_names(merged(spark)), regressions(spark), results(spark), channels(spark)
    ).collect()
    suites = {r.section: (r.item_type, r.status, r.description) for r in items if r.parent is None}
    assert suites == {
        "Functional errors": ("SUITE", "FAILED", "2 kinds of errors"),
        "Baseline": ("SUITE", "FAILED", "Regressed requests in percent: 40.0"),
        "Thresholds": ("STEP", "PASSED", "Missed checks in percent: at most 50.0"),
    }
    steps = {r["name"]: (r.parent, r.description, r.logs) for r in items if r.parent}
    slow = ["home: pct95 120 ms, baseline 100 ms", "pay: pct95 300 ms, baseline 200 ms"]
    assert set(steps) == {"home", "pay GET 500", *slow} and all(steps[line] == ("Baseline", None, [line]) for line in slow)
    assert steps["pay GET 500"] == ("Functional errors", "Failures: 3", [
        "request = pay", "method = GET", "address = http://x", "parameters = ['p']", "headers = h", "messages = ['down']",
        "status code = 500", "Response 1: first;;\nResponse 2: second;;\n", "id = GET_pay_500",
    ])


def test_ci_document(spark):
    from xml.etree import ElementTree

    (row,) = reports.junit_documents(reports.gate_test_cases(gate(spark), results(spark))).collect()
    root = ElementTree.fromstring(row.document)
    suites = {s.get("name"): (s.get("tests"), s.get("failures"), [c.get("name") for c in s]) for s in root}
    assert suites == {
        "Additional info": ("3", "2", [f"Threshold for {x}" for x in ("home, target - response_time", "pay, target - error_rate", "pay, target - throughput")]),
        "Quality gate": ("2", "1", ["Quality gate"] * 2),
    }
    failures = [f.text for f in root.iter("failure")]
    assert failures == [
        "response_time for home exceeded yellow threshold of 200.0 ms. Test result - 120 ms",
        "error_rate for pay exceeded red threshold of 5.0 %. Test result - 7.5 %", "too many errors",
    ]
