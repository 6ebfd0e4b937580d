"""Edge cases of the run analyses, each against a hand-computed answer or a
brute-force Python model."""

from __future__ import annotations

import csv
import difflib
import random

from pyspark.sql import functions as F

from loadlens import schemas
from loadlens.operators import baseline, errors, findings, gates, result_files, rollups, rules, summary
from loadlens.sources import error_logs
from loadlens.sources import result_files as jtl
from tests.helpers import lines_df, samples_df, summary_rows_df, ts, users_df


RUN_AGGREGATE_SCHEMA = (
    "simulation string, env string, test_type string, build_id string, min long, max long, mean long, "
    "pct50 long, pct75 long, pct90 long, pct95 long, pct99 long, total long, ko long, throughput double, error_rate double"
)


def test_bucket_edges_and_outcomes(spark):
    rows = [
        ("b1", "lg1", 5.0, "a", "GET", "OK", "200", 100),    # exactly on a 5 s edge
        ("b1", "lg1", 4.999, "a", "GET", "OK", "603", 300),
        ("b1", "lg1", 5.5, "a", "GET", "KO ", "", None),      # not exactly KO, empty code, no latency
        ("b1", "lg1", 6.0, "a", "GET", None, None, 50),
    ]
    r = rollups.request_rollup(samples_df(spark, rows), "5s")
    got = {(x.bucket_end, x.status): (x.total, x.min, x.max, x.s2xx, x.s_other) for x in r.collect()}
    end5, end10 = ts(5).replace(tzinfo=None), ts(10).replace(tzinfo=None)
    assert got == {
        (end5, "OK"): (1, 300, 300, 0, 1),
        (end10, "OK"): (1, 100, 100, 1, 0),
        (end10, "KO"): (2, 0, 50, 0, 2),
    }


def test_summary_status_families(spark):
    rows = [
        ("b1", "lg1", 0.0, "a", "GET", "OK", "603", 100),
        ("b1", "lg1", 1.0, "a", "GET", "ok", "", 200),
        ("b1", "lg1", 2.0, "a", "GET", "KO", "timeout", 300),
        ("b1", "lg1", 3.0, "a", "GET", "KO", None, None),
    ]
    s = summary.summarise_runs(samples_df(spark, rows), users_df(spark, []))
    row = s.where(~F.col("is_total")).collect()[0]
    # 603 lands in no class; empty and non-numeric codes are "other"; the null latency row is not counted.
    assert (row.total, row.ok, row.ko, row.s5xx, row.s_other, row.users) == (3, 1, 1, 0, 2, 0)


def test_zero_length_run_and_all_named_request(spark):
    rows = [("b1", "lg1", 1.2, "All", "GET", "OK", "200", 500), ("b1", "lg1", 1.2, "All", "POST", "OK", "200", 400)]
    s = summary.summarise_runs(samples_df(spark, rows), users_df(spark, []))
    got = sorted((r.request_name, r.method, r.is_total, r.duration, r.throughput) for r in s.collect())
    assert got == [("All", "All", True, 0, None), ("All", "GET", False, 0, None), ("All", "POST", False, 0, None)]


def test_names_pair_across_methods(spark):
    current = summary_rows_df(spark, [("login", "GET", False, 1, 0, 1.0, 500, None), ("login", "POST", False, 1, 0, 1.0, 500, None)])
    base = current.withColumn("pct95", F.lit(100)).withColumn("users", F.lit("1")).withColumn("duration", F.lit("x"))
    base = base.withColumn("ts", F.current_timestamp()).select(*schemas.BASELINES.fieldNames())
    assert baseline.baseline_regressions(current, base).count() == 4
    assert baseline.baseline_regressions(current, base, by_method=True).count() == 2
    assert baseline.degradation_rate(current, baseline.baseline_regressions(current, base)).first().degradation_rate == 200.0
    looked = baseline.baseline_lookup(current, base).first()
    assert looked.baseline_users == 1 and looked.baseline_duration is None


def test_named_rule_overrides_every_by_target(spark):
    current = summary_rows_df(spark, [
        ("All", "All", True, 4, 0, 1.0, 900, {"max": 950}),
        ("Step1", "GET", False, 2, 0, 0.5, 900, {"max": 950}),
        ("Step2", "GET", False, 2, 0, 0.5, 100, {"max": 150}),
    ])
    rule_rows = [
        (1, "web", "demo", "every", "response_time", "pct95", "gte", 800.0, None, None),
        (2, "web", "demo", "Step1", "response_time", "max", "gte", 1000.0, None, None),
        (3, "web", "demo", "every", "error_rate", "max", "gte", 5.0, None, None),
        (4, "web", "demo", "Step2", "response_time", "pct95", "xx", 5.0, None, None),
    ]
    no_run_rules = spark.createDataFrame([], RUN_AGGREGATE_SCHEMA)
    res = rules.rule_results(current, no_run_rules, spark.createDataFrame(rule_rows, schemas.SLA_RULES))
    got = sorted((r.request_name, r.rule_id, r.color) for r in res.collect())
    assert got == [
        ("All", 1, "red"), ("All", 3, "green"),
        ("Step1", 2, "green"), ("Step1", 3, "green"),
        ("Step2", 3, "green"), ("Step2", 4, "invalid"),
    ]


def test_gate_rate_equal_to_limit_passes(spark):
    rates = spark.createDataFrame(
        [("web", "demo", "load", "b1", 10.0, 20.0, 2, 30.0, 1, 29, 1, 2, 1.5, 1, 2)],
        "simulation string, env string, test_type string, build_id string, error_rate double, degradation_rate double, "
        "checks long, missed_rate double, users long, duration long, min long, max long, mean double, pct50 long, pct95 long",
    )
    gate_rows = spark.createDataFrame([(1, "web", "demo", 10.0, 20.0, 30.0, None, None)], schemas.GATES)
    checks = gates.gate_checks(rates, gate_rows).collect()
    assert {c.type: c.status for c in checks} == dict.fromkeys(gates.CHECK_TYPES, "Success")
    assert gates.run_status(rates, gate_rows).first().status == "Success"
    failing = rates.withColumn("missed_rate", F.lit(30.01))
    assert gates.run_status(failing, gate_rows).first().status == "Failed"
    assert gates.run_status(rates.withColumn("checks", F.lit(0)), gate_rows).first().status == "Finished"


def _fold(rows):
    start = float("inf")
    for t, e in rows:
        if start > t:
            start = t - e
    return start


def test_duration_fold_matches_sequential_model(spark):
    rng = random.Random(7)
    lines, expected, line_id = [], {}, 1
    for run in range(12):
        n = rng.randint(1, 40)
        rows = [(1_700_000_000_000 + rng.randint(0, 60_000), rng.randint(-50 if run % 5 == 0 else 0, 3000)) for _ in range(n)]
        expected[f"b{run}"] = (max(t for t, _ in rows) - _fold(rows)) // 1000
        for i, (t, e) in enumerate(rows):
            lines.append((line_id, "web", "demo", "load", f"b{run}", "lg1", f"r{run}.jtl", i + 1, f"{t},{e},x,200"))
            line_id += 1
    df = spark.createDataFrame(lines, schemas.JTL_LINES)
    got = {r.build_id: r.duration for r in result_files.jtl_duration(jtl.parse_result_lines(df)).collect()}
    assert got == expected


def test_csv_split_matches_python_csv(spark):
    rng = random.Random(3)
    pieces = ["a", "", "b,c", 'say ""hi""', "x y", "1", "-0-", "label", "true"]
    lines = []
    for _ in range(300):
        fields = []
        for _ in range(rng.randint(1, 20)):
            p = rng.choice(pieces)
            fields.append(f'"{p}"' if ("," in p or '""' in p) else p)
        line = ",".join(fields)
        if line:  # empty lines are skipped before splitting
            lines.append(line)
    df = lines_df(spark, lines)
    got = [r[0] for r in df.orderBy("line_id").select(jtl.split_csv_line(F.col("line"))).collect()]
    assert got == [next(csv.reader([line])) for line in lines]


def test_rejects_and_headers(spark):
    lines = ["timeStamp,elapsed,label", "", "17728", "1772895539765,1341,upload_chun", "1,NaN,x", "5,6,step-12", "x,1,y"]
    df = lines_df(spark, lines)
    rejects = {r.line: r.reason for r in jtl.rejected_lines(df).collect()}
    assert rejects == {"17728": "elapsed", "1,NaN,x": "elapsed", "x,1,y": "timeStamp"}
    kept = jtl.ingest_result_files(df).collect()
    assert [(r.label, r.success, r.url) for r in kept] == [("upload_chun", False, None)]


def _sequential_variants(rows, t=0.7):
    kept = [[], [], []]
    for i, values in enumerate(rows):
        for k, v in zip(kept, values):
            if i == 0:
                k.append(v)
                continue
            if any(difflib.SequenceMatcher(None, v, old).ratio() > t for old in k):
                break
            k.append(v)
    return kept


def test_variants_match_sequential_model(spark):
    # Random error logs made up for the test.
    rng = random.Random(11)
    words = ["alpha", "beta", "gamma", "delta", "trace", "error", "timeout"]
    data, expected, line_id = [], {}, 1
    for key in range(15):
        rows = []
        for i in range(rng.randint(1, 25)):
            body = " ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) * rng.randint(1, 3)
            rows.append((body, f"[{rng.choice(words)}]", f"['{rng.choice(words)} {rng.randint(0, 3)}']"))
        expected[f"k{key}"] = _sequential_variants(rows)
        for i, (resp, params, msg) in enumerate(rows):
            line = "\t".join([f"Error key: k{key}", "Request name: r", "Method: GET", "Response code: 500", "URL: u",
                              f"Error message: {msg}", f"Request params: {params}", "Headers: h", f"Response body: {resp}"])
            data.append((line_id, "web", "demo", "load", "b1", "lg1", "e.log", i + 1, line))
            line_id += 1
    parsed = error_logs.parse_error_lines(spark.createDataFrame(data, schemas.ERROR_LINES))
    got = {r.error_key: [list(r.responses), list(r.params), list(r.messages)] for r in errors.error_variants(parsed).collect()}
    assert got == expected


def test_new_message_behind_similar_response_is_dropped(spark):
    # Error-log lines made up for the test.
    lines = [
        "Error key: k\tRequest name: r\tMethod: GET\tResponse code: 500\tURL: u\tError message: ['first']\tRequest params: []\tHeaders: h\tResponse body: <p>server error 1</p>",
        "Error key: k\tRequest name: r\tMethod: GET\tResponse code: 500\tURL: u\tError message: ['other']\tRequest params: []\tHeaders: h\tResponse body: <p>server error 2</p>",
    ]
    df = spark.createDataFrame([(i + 1, "web", "demo", "load", "b1", "lg1", "e.log", i + 1, l) for i, l in enumerate(lines)], schemas.ERROR_LINES)
    v = errors.error_variants(error_logs.parse_error_lines(df)).first()
    assert list(v.responses) == ["<p>server error 1</p>"] and list(v.messages) == ["['first']"]


def test_long_responses_become_attachments(spark):
    merged = spark.createDataFrame(
        [("web", "demo", "load", "b1", f"k{n}", "r", "GET", "h", "500", "u", 1, ["x" * n], ["[]"], ["['m']"]) for n in (54995, 54996)],
        "simulation string, env string, test_type string, build_id string, error_key string, request_name string, "
        "method string, headers string, response_code string, url string, error_count long, responses array<string>, "
        "params array<string>, messages array<string>",
    )
    ch = spark.createDataFrame([(1, "web", "demo", "issue_tracker", "wiki", "label_title", "Major", True, True, True, None, None, " a, b ,", None)], schemas.CHANNELS)
    got = {r.error_key: (r.attachment is not None, list(r.labels)[3:]) for r in findings.error_issues(merged, ch).collect()}
    assert got == {"k54995": (False, ["a", "b"]), "k54996": (True, ["a", "b"])}


def test_filed_issue_policies(spark):
    # Hashes, titles and filed issues made up for the test.
    h = "ab" * 32
    cands = spark.createDataFrame(
        [(1, "issue_tracker", "label_title", h, "T"), (2, "work_items", "body_contains", h, "T"),
         (3, "engagement", "open_only", h, "T"), (4, "engagement", "open_only", "cd" * 32, "T")],
        "channel_id long, kind string, policy string, issue_hash string, title string",
    )
    filed = spark.createDataFrame(
        [(1, "issue_tracker", h, "T", "", "Closed", None, ts(0)), (2, "issue_tracker", h, "T", "", "Open", None, ts(0)),
         (3, "work_items", None, "T", f"hash: ff{h}0 end", "Open", None, ts(0)),
         (4, "engagement", "cd" * 32, "T", "", "open", None, ts(0))],
        schemas.FILED_ISSUES,
    )
    left = sorted(r.channel_id for r in findings.not_yet_filed(cands, filed).collect())
    # Two matching issues still suppress; a hash inside a longer hex run is found; 'open' is not 'Open'.
    assert left == [3, 4]
