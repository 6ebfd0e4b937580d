"""Findings: which channel gets what, issue fingerprints, titles and bodies in
each tracker dialect, suppression of issues already filed, and email digests.

Channels are a small per-(simulation, env) table; all joins here are between
run-sized results and that table. Suppression against filed issues is an
anti join on exact keys; "description contains the hash" becomes an equi
join by cutting every 64-character window out of the hex runs of each
description, so no row is compared with every filed issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import half_up
from loadlens.functions.text import py_float_text, py_list_text, py_number_text, sha256_hex, unit_suffix
from loadlens.operators.errors import error_fingerprint

TRACKERS = ["issue_tracker", "work_items"]
ISSUE_KINDS = TRACKERS + ["engagement"]
DEFAULT_DEGRADATION_LIMIT = 20.0
DEFAULT_MISSED_LIMIT = 50.0
ATTACHMENT_LENGTH = 55000
TITLE_MESSAGE_CHARS = 100
HASH_LENGTH = 64


def alert_routing(rates: DataFrame, channels: DataFrame, error_runs: DataFrame) -> DataFrame:
    """One row per run, issue channel of its simulation and env, and finding
    sent. Trackers need the channel's flag on (null is off) and, for rates, a
    rate above the limit (degradation 20, missed thresholds 50 by default);
    the engagement channel takes any rate above 0 and any errors. ``error_runs``
    has rows for the runs with errors."""
    with_errors = error_runs.select(*RUN).distinct().withColumn("has_errors", F.lit(True))
    ch = channels.where(F.col("kind").isin(*ISSUE_KINDS))
    j = (
        rates.select(*RUN, "degradation_rate", "missed_rate")
        .join(ch, ["simulation", "env"])
        .join(with_errors, RUN, "left")
        .withColumn("has_errors", F.coalesce(F.col("has_errors"), F.lit(False)))
    )
    tracker = F.col("kind").isin(*TRACKERS)

    def on(flag: str) -> Column:
        return F.coalesce(F.col(flag), F.lit(False))

    deg_limit = F.coalesce(F.col("degradation_limit"), F.lit(DEFAULT_DEGRADATION_LIMIT))
    missed_limit = F.coalesce(F.col("missed_limit"), F.lit(DEFAULT_MISSED_LIMIT))
    sends = F.array(
        F.struct(F.lit("errors").alias("finding"),
                 F.when(tracker, on("check_functional_errors") & F.col("has_errors"))
                 .otherwise(F.col("has_errors")).alias("sent")),
        F.struct(F.lit("performance_degradation").alias("finding"),
                 F.when(tracker, on("check_performance_degradation") & (F.col("degradation_rate") > deg_limit))
                 .otherwise(F.col("degradation_rate") > 0).alias("sent")),
        F.struct(F.lit("missed_thresholds").alias("finding"),
                 F.when(tracker, on("check_missed_thresholds") & (F.col("missed_rate") > missed_limit))
                 .otherwise(F.col("missed_rate") > 0).alias("sent")),
    )
    return (
        j.select(*RUN, "channel_id", "kind", F.inline(sends))
        .where(F.coalesce(F.col("sent"), F.lit(False)))
        .select(*RUN, "channel_id", "kind", "finding")
    )


def run_issue_hash(simulation: Column, finding: Column) -> Column:
    """Hash of a run-level finding: the same for every build of a test."""
    words = F.when(finding == "performance_degradation", F.lit(" performance degradation")).otherwise(
        F.lit(" missed thresholds")
    )
    return sha256_hex(F.concat(simulation, words))


def run_issue_title(simulation: Column, finding: Column) -> Column:
    return F.concat(
        F.when(finding == "performance_degradation", F.lit("Performance degradation in test: ")).otherwise(
            F.lit("Missed thresholds in test: ")
        ),
        simulation,
    )


def error_issue_title(simulation: Column, request_name: Column, messages: Column, kind: Column) -> Column:
    head = F.concat(F.lit("Functional error in test: "), simulation, F.lit('. Request "'), request_name, F.lit('"'))
    tail = F.concat(
        F.lit(" failed with error message: "), F.substring(py_list_text(messages), 1, TITLE_MESSAGE_CHARS)
    )
    return F.concat(head, F.when(kind == "work_items", F.lit(".")).otherwise(tail))


def _hash_windows(filed: DataFrame) -> DataFrame:
    """Every 64-character window of the lower-case hex runs of each filed
    description, with the issue's channel."""
    runs = filed.select("channel", F.explode(F.regexp_extract_all("description", F.lit(f"[0-9a-f]{{{HASH_LENGTH},}}"), 0)).alias("run"))
    windows = runs.select(
        "channel",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("run") - (HASH_LENGTH - 1)), lambda i: F.substring("run", i, HASH_LENGTH))
        ).alias("issue_hash"),
    )
    return windows.distinct()


def not_yet_filed(candidates: DataFrame, filed: DataFrame) -> DataFrame:
    """Candidates (with ``kind``, ``policy``, ``issue_hash``, ``title``) that no
    filed issue of the same channel kind matches under the channel's policy:
    ``label_title`` same hash and title, ``body_contains`` a description
    containing the hash, ``open_only`` same hash in state exactly ``Open``.
    Any number of matches suppresses."""
    f = filed.withColumnRenamed("channel", "kind")
    by_title = f.select("kind", "issue_hash", "title").where(F.col("issue_hash").isNotNull()).distinct()
    by_open = f.where(F.col("state") == "Open").select("kind", "issue_hash").where(F.col("issue_hash").isNotNull()).distinct()
    by_body = _hash_windows(filed).withColumnRenamed("channel", "kind")
    policy = F.col("policy")
    keep_title = candidates.where(policy == "label_title").join(by_title, ["kind", "issue_hash", "title"], "left_anti")
    keep_body = candidates.where(policy == "body_contains").join(by_body, ["kind", "issue_hash"], "left_anti")
    keep_open = candidates.where(policy == "open_only").join(by_open, ["kind", "issue_hash"], "left_anti")
    others = candidates.where(policy.isNull() | ~policy.isin("label_title", "body_contains", "open_only"))
    return keep_title.unionByName(keep_body).unionByName(keep_open).unionByName(others)


def first_per_hash(df: DataFrame, *order: Column) -> DataFrame:
    """Issues are filed one at a time, so within a batch the first candidate of
    each (channel, hash) wins."""
    w = Window.partitionBy("channel_id", "issue_hash").orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def new_run_issues(routing: DataFrame, channels: DataFrame, filed: DataFrame, run_start: DataFrame) -> DataFrame:
    """Degradation and missed-threshold issues not yet filed, once per channel
    and hash: earliest run start first, then build id."""
    cand = (
        routing.where(F.col("finding").isin("performance_degradation", "missed_thresholds"))
        .join(channels.select("channel_id", "policy"), "channel_id")
        .withColumn("issue_hash", run_issue_hash(F.col("simulation"), F.col("finding")))
        .withColumn("title", run_issue_title(F.col("simulation"), F.col("finding")))
    )
    fresh = not_yet_filed(cand, filed).join(run_start, RUN, "left")
    return first_per_hash(fresh, F.col("run_start").asc_nulls_last(), F.col("build_id")).select(
        *RUN, "channel_id", "kind", "issue_hash", "title"
    )


def error_candidates(routing: DataFrame, channels: DataFrame, merged: DataFrame) -> DataFrame:
    return (
        routing.where(F.col("finding") == "errors")
        .join(channels.select("channel_id", "policy"), "channel_id")
        .join(merged, RUN)
        .withColumn("issue_hash", error_fingerprint(F.col("simulation"), F.col("url"), F.col("messages"), F.col("request_name")))
        .withColumn("title", error_issue_title(F.col("simulation"), F.col("request_name"), F.col("messages"), F.col("kind")))
    )


def new_error_issues(routing: DataFrame, channels: DataFrame, merged: DataFrame, filed: DataFrame, run_start: DataFrame) -> DataFrame:
    """Functional-error issues not yet filed, once per channel and hash:
    earliest run start, then build id, then error key."""
    fresh = not_yet_filed(error_candidates(routing, channels, merged), filed).join(run_start, RUN, "left")
    return first_per_hash(fresh, F.col("run_start").asc_nulls_last(), F.col("build_id"), F.col("error_key")).select(
        *RUN, "channel_id", "kind", "error_key", "issue_hash", "title"
    )


# Issue bodies: fields, lists and preformatted text in three dialects.
def _labels(issue_hash: Column) -> Column:
    """Trackers find issues again by hash; work items carry fixed words instead."""
    extra = F.filter(F.transform(F.split(F.coalesce(F.col("extra_labels"), F.lit("")), ","), lambda x: F.trim(x)), lambda x: x != "")
    words = F.array(F.lit("Performance"), F.lit("Error"), F.col("env"), F.col("test_type"))
    return (
        F.when(F.col("kind") == "issue_tracker", F.concat(F.array(issue_hash, F.col("env"), F.col("test_type")), extra))
        .when(F.col("kind") == "work_items", words)
        .otherwise(F.array().cast("array<string>"))
    )


def _by_dialect(dialect: Column, wiki: Column, html: Column, plain: Column) -> Column:
    return F.when(dialect == "wiki", wiki).when(dialect == "html", html).otherwise(plain)


def _escaped(text: Column, dialect: Column) -> Column:
    html = F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
    return F.when(dialect == "html", html).otherwise(text)


def _field(label: str, value: Column, dialect: Column) -> Column:
    """One labelled value on its own line, null when the value is null or empty."""
    text = _escaped(value, dialect)
    return F.when(
        F.length(value) > 0,
        _by_dialect(
            dialect, F.concat(F.lit(f"* _{label}_ "), text, F.lit("\n")),
            F.concat(F.lit(f"<div><i>{label}</i> "), text, F.lit("</div>")), F.concat(F.lit(f"- {label} = "), text, F.lit("\n")),
        ),
    )


def _bullets(title: str, lines: Column, dialect: Column) -> Column:
    """A titled list, null when it has no lines."""
    each = F.transform(lines, lambda x: _escaped(x, dialect))
    return F.when(
        F.size(lines) > 0,
        _by_dialect(
            dialect, F.concat(F.lit(f"h4. {title}\n* "), F.array_join(each, "\n* "), F.lit("\n")),
            F.concat(F.lit(f"<h4>{title}</h4><ul><li>"), F.array_join(each, "</li><li>"), F.lit("</li></ul>")),
            F.concat(F.lit(f"{title}\n- "), F.array_join(each, "\n- "), F.lit("\n")),
        ),
    )


def _with_hash(parts: list[Column], issue_hash: Column, dialect: Column) -> Column:
    """HTML bodies end with the hash, by which trackers without labels find an issue again."""
    return F.concat_ws("", *parts, F.when(dialect == "html", issue_hash))


def error_description(dialect: Column, issue_hash: Column) -> Column:
    """Body of a functional-error issue: what was sent, what came back, then the
    responses, unless the wiki dialect attaches them (55,000 characters or more).
    Empty fields are left out."""
    responses = py_list_text(F.col("responses"))
    shown = _by_dialect(
        dialect, F.concat(F.lit("{noformat}"), responses, F.lit("{noformat}\n")),
        F.concat(F.lit("<pre>"), _escaped(responses, dialect), F.lit("</pre>")), F.concat(responses, F.lit("\n")),
    )
    return _with_hash([
        _field("request", F.col("request_name"), dialect),
        _field("method", F.col("method"), dialect),
        _field("address", F.col("url"), dialect),
        _field("parameters", F.array_join("params", ", "), dialect),
        _field("headers", F.col("headers"), dialect),
        _field("occurrences", F.col("error_count").cast("string"), dialect),
        _field("status code", F.col("response_code"), dialect),
        _field("messages", py_list_text(F.col("messages")), dialect),
        F.when((dialect == "wiki") & (F.length(responses) >= ATTACHMENT_LENGTH), F.lit("The responses are in the attachment.\n"))
        .otherwise(shown),
    ], issue_hash, dialect)


def error_issues(merged: DataFrame, channels: DataFrame) -> DataFrame:
    """One issue per merged error group and issue channel of its simulation
    and env: hash, title, body in the channel's dialect, labels, priority, and
    the response text as an attachment when the wiki body would be too long."""
    j = merged.join(channels.where(F.col("kind").isin(*ISSUE_KINDS)), ["simulation", "env"])
    h = error_fingerprint(F.col("simulation"), F.col("url"), F.col("messages"), F.col("request_name"))
    dialect = F.coalesce(F.col("dialect"), F.lit("plain"))
    response = py_list_text(F.col("responses"))
    return j.select(
        *RUN, "channel_id", "kind", F.col("policy"), dialect.alias("dialect"), "error_key",
        h.alias("issue_hash"),
        error_issue_title(F.col("simulation"), F.col("request_name"), F.col("messages"), F.col("kind")).alias("title"),
        error_description(dialect, h).alias("description"),
        F.col("priority"),
        _labels(h).alias("labels"),
        F.when((dialect == "wiki") & (F.length(response) >= ATTACHMENT_LENGTH), response).alias("attachment"),
    )


def _gate_lines(gate_checks: DataFrame) -> DataFrame:
    """Messages of failed gate checks per run, in check-type order."""
    return gate_checks.where(F.col("status") == "Failed").groupBy(*RUN).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("type", "message"))), lambda s: s["message"]).alias("gate_messages")
    )


def _run_issues(per_run: DataFrame, gate_checks: DataFrame, channels: DataFrame, finding: str, lists: dict[str, Column]) -> DataFrame:
    """One issue per run and issue channel: failed gate checks, then the titled ``lists``."""
    j = per_run.join(_gate_lines(gate_checks), RUN, "left").join(channels.where(F.col("kind").isin(*ISSUE_KINDS)), ["simulation", "env"])
    dialect = F.coalesce(F.col("dialect"), F.lit("plain"))
    h = run_issue_hash(F.col("simulation"), F.lit(finding))
    parts = [_bullets(title, lines, dialect) for title, lines in {"Quality gate": F.col("gate_messages"), **lists}.items()]
    return j.select(
        *RUN, "channel_id", "kind", "policy", dialect.alias("dialect"),
        h.alias("issue_hash"), run_issue_title(F.col("simulation"), F.lit(finding)).alias("title"),
        _with_hash(parts, h, dialect).alias("description"),
        "priority", _labels(h).alias("labels"),
    )


def regression_line(metric: str) -> Column:
    unit = unit_suffix(F.col("target"))
    integral = F.lit(metric.startswith("pct") or metric in ("min", "max"))
    figure = lambda c: F.concat(py_number_text(F.col(c), integral), unit)
    return F.concat(F.col("request_name"), F.lit(f": {metric} "), figure("metric"), F.lit(", baseline "), figure("baseline"))


def degradation_issues(regressions: DataFrame, gate_checks: DataFrame, channels: DataFrame, metric: str = "pct95") -> DataFrame:
    """One performance-degradation issue per run with regressions and issue
    channel: failed gate messages, then one line per regression."""
    item = F.struct("request_name", "method", "baseline_method", regression_line(metric).alias("line"))
    per_run = regressions.groupBy(*RUN).agg(F.sort_array(F.collect_list(item)).getField("line").alias("lines"))
    return _run_issues(per_run, gate_checks, channels, "performance_degradation", {"Slower than the baseline": F.col("lines")})


def threshold_lines(violations: DataFrame) -> DataFrame:
    """One report line per yellow or red finding, with its colour rank. Latencies print as
    whole numbers but for averages of single requests."""
    unit = unit_suffix(F.col("target"))
    limit = F.when(F.col("color") == "yellow", F.col("yellow")).otherwise(F.col("red"))
    integral = (F.col("target") == "response_time") & ((F.col("aggregation") != "avg") | F.col("is_total").isNull())
    line = F.concat(
        F.col("request_name"), F.lit(": "), F.col("target"), F.lit(" "), py_number_text(F.col("metric"), integral), unit,
        F.lit(", limit "), py_number_text(limit, False), unit,
    )
    return violations.where(F.col("color").isin("yellow", "red")).select(
        *RUN, "request_name", "method", "rule_id", "color",
        F.when(F.col("color") == "yellow", 0).otherwise(1).alias("color_rank"), line.alias("line"),
    )


def threshold_issues(rule_results: DataFrame, gate_checks: DataFrame, channels: DataFrame) -> DataFrame:
    """One missed-thresholds issue per run with yellow or red findings and
    issue channel: failed gate messages, then the yellow findings under one
    heading and the red ones under another."""
    item = F.struct("color_rank", "request_name", "method", "rule_id", "color", "line")
    per_run = threshold_lines(rule_results).groupBy(*RUN).agg(F.sort_array(F.collect_list(item)).alias("items"))
    of = lambda color: F.filter("items", lambda s: s["color"] == color).getField("line")
    return _run_issues(per_run, gate_checks, channels, "missed_thresholds", {"Warnings": of("yellow"), "Failures": of("red")})


def notification_digests(status: DataFrame, rates: DataFrame, gate_checks: DataFrame, channels: DataFrame) -> DataFrame:
    """One digest per run and email channel with at least one recipient:
    status, rates and the messages of failed gate checks (no credentials)."""
    email = channels.where((F.col("kind") == "email") & (F.coalesce(F.size("recipients"), F.lit(0)) > 0))
    reasons = gate_checks.where(F.col("status") == "Failed").groupBy(*RUN).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("type", "message"))), lambda s: s["message"]).alias("reasons")
    )
    return (
        status.select(*RUN, "status", "degradation_rate")
        .join(rates.select(*RUN, F.col("missed_rate").alias("missed_rate"), "error_rate"), RUN)
        .join(email.select("simulation", "env", "channel_id", "recipients"), ["simulation", "env"])
        .join(reasons, RUN, "left")
        .select(
            *RUN, "channel_id", "recipients", "status", "degradation_rate", "missed_rate", "error_rate",
            F.coalesce(F.col("reasons"), F.array().cast("array<string>")).alias("reasons"),
        )
    )


def error_rate_of(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("is_total")).select(*RUN, half_up(F.col("ko") * 100, F.col("total"), 2).alias("error_rate"))


def report_items(
    rates: DataFrame,
    merged: DataFrame,
    item_names: DataFrame,
    regressions: DataFrame,
    rule_results: DataFrame,
    channels: DataFrame,
    metric: str = "pct95",
) -> DataFrame:
    """Report-portal items per run and ``report_portal`` channel: three
    sections (functional errors, baseline comparison, thresholds), each either
    one passed step or a failed suite with a failed step per finding. A
    section fails when the run has error groups, or when its rate is above the
    channel's limit (degradation 20, missed thresholds 50 by default); the
    channel's check flags are not consulted."""
    ch = channels.where(F.col("kind") == "report_portal").select(
        "simulation", "env", "channel_id",
        F.coalesce(F.col("degradation_limit"), F.lit(DEFAULT_DEGRADATION_LIMIT)).alias("deg_limit"),
        F.coalesce(F.col("missed_limit"), F.lit(DEFAULT_MISSED_LIMIT)).alias("miss_limit"),
    )
    error_counts = merged.groupBy(*RUN).agg(F.count(F.lit(1)).alias("error_groups"))
    runs = (
        rates.select(*RUN, "degradation_rate", "missed_rate")
        .join(ch, ["simulation", "env"])
        .join(error_counts, RUN, "left")
        .withColumn("error_groups", F.coalesce(F.col("error_groups"), F.lit(0)))
    )
    item_cols = ["channel_id", "section", "item_type", "parent", "name", "status", "description", "logs"]
    no_logs = F.array().cast("array<string>")

    def item(section: str, item_type: str, parent, name, status: str, description, logs=None) -> list[Column]:
        return [
            F.col("channel_id"), F.lit(section).alias("section"), F.lit(item_type).alias("item_type"),
            (F.lit(parent) if isinstance(parent, str) or parent is None else parent).cast("string").alias("parent"),
            (F.lit(name) if isinstance(name, str) else name).alias("name"), F.lit(status).alias("status"),
            description.alias("description"), (logs if logs is not None else no_logs).alias("logs"),
        ]

    sim = F.col("simulation")
    # Functional errors.
    err_pass = runs.where(F.col("error_groups") == 0).select(
        *RUN, *item("Functional errors", "STEP", None, "Functional errors", "PASSED", F.lit("No request failed")))
    err_suite = runs.where(F.col("error_groups") > 0).select(
        *RUN, *item("Functional errors", "SUITE", None, "Functional errors", "FAILED", F.concat(F.col("error_groups").cast("string"), F.lit(" kinds of errors"))))
    named = merged.join(item_names, RUN + ["error_key"])
    err_steps = runs.where(F.col("error_groups") > 0).select(*RUN, "channel_id").join(named, RUN).select(
        *RUN,
        *item("Functional errors", "STEP", "Functional errors", F.col("item_name"), "FAILED",
              F.concat(F.lit("Failures: "), F.col("error_count").cast("string")),
              F.filter(F.array(
                  F.concat(F.lit("request = "), F.col("request_name")), F.concat(F.lit("method = "), F.col("method")),
                  F.concat(F.lit("address = "), F.col("url")), F.concat(F.lit("parameters = "), py_list_text(F.col("params"))),
                  F.concat(F.lit("headers = "), F.col("headers")),
                  F.concat(F.lit("messages = "), py_list_text(F.col("messages"))),
                  F.concat(F.lit("status code = "), F.col("response_code")),
                  F.col("response_log"), F.concat(F.lit("id = "), F.col("error_id")),
              ), lambda x: x.isNotNull())),
    )
    # Baseline comparison.
    deg_failed = F.col("degradation_rate") > F.col("deg_limit")
    deg_pass = runs.where(~deg_failed).select(
        *RUN, *item("Baseline", "STEP", None, "Baseline", "PASSED",
                    F.concat(F.lit("Regressed requests in percent: at most "), py_float_text(F.col("deg_limit")))))
    deg_suite = runs.where(deg_failed).select(
        *RUN, *item("Baseline", "SUITE", None, "Baseline", "FAILED",
                    F.concat(F.lit("Regressed requests in percent: "), py_float_text(F.col("degradation_rate"))),
                    F.array(run_issue_hash(sim, F.lit("performance_degradation")))))
    reg_line = regression_line(metric)
    deg_steps = runs.where(deg_failed).select(*RUN, "channel_id").join(regressions, RUN).select(
        *RUN, *item("Baseline", "STEP", "Baseline", reg_line, "FAILED", F.lit(None).cast("string"),
                    F.array(reg_line)))
    # Thresholds.
    miss_failed = F.col("missed_rate") > F.col("miss_limit")
    miss_pass = runs.where(~miss_failed).select(
        *RUN, *item("Thresholds", "STEP", None, "Thresholds", "PASSED",
                    F.concat(F.lit("Missed checks in percent: at most "), py_float_text(F.col("miss_limit")))))
    miss_suite = runs.where(miss_failed).select(
        *RUN, *item("Thresholds", "SUITE", None, "Thresholds", "FAILED",
                    F.concat(F.lit("Missed checks in percent: "), py_float_text(F.col("missed_rate"))),
                    F.array(run_issue_hash(sim, F.lit("missed_thresholds")))))
    lines = threshold_lines(rule_results)
    miss_steps = runs.where(miss_failed).select(*RUN, "channel_id").join(lines, RUN).select(
        *RUN, *item("Thresholds", "STEP", "Thresholds",
                    F.concat_ws(" ", "request_name", F.lit("is"), "color"), "FAILED",
                    F.lit(None).cast("string"), F.array(F.col("line"))))
    parts = [err_pass, err_suite, err_steps, deg_pass, deg_suite, deg_steps, miss_pass, miss_suite, miss_steps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RUN, *item_cols)
