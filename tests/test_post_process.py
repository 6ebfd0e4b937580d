"""End-to-end post-processing stores every stage and agrees with the
standalone jobs."""

from __future__ import annotations

import json

from loadlens import RUN
from loadlens.plans import jobs
from loadlens.session import store_path
from loadlens.sources.sinks import read_runs
from loadlens.sources.tables import read_table
from tests.oracle import canon


def _rows(df, cols):
    return canon([tuple(r) for r in df.select(*cols).collect()], cols)


def test_post_process_stores_every_stage(spark, tiny_dir):
    status = jobs.post_process_runs(spark, tiny_dir)
    cols = status.columns
    assert _rows(status, cols) == _rows(jobs.run_status(spark, tiny_dir), cols)

    def stored(name, schema):
        return read_runs(spark, store_path(spark, tiny_dir, name), schema)

    regressions = jobs.baseline_regressions(spark, tiny_dir)
    assert _rows(stored("regressions", regressions.schema), regressions.columns) == _rows(regressions, regressions.columns)
    results = jobs.rule_results(spark, tiny_dir)
    assert _rows(stored("rule_results", results.schema), results.columns) == _rows(results, results.columns)
    summary = jobs.run_summary(spark, tiny_dir)
    assert _rows(stored("run_summary", summary.schema), summary.columns) == _rows(summary, summary.columns)
    run_issues, error_issues = jobs.new_run_issues(spark, tiny_dir), jobs.new_error_issues(spark, tiny_dir)
    assert stored("new_issues", run_issues.schema).count() == run_issues.count() + error_issues.count()
    gates = {(r.simulation, r.env) for r in jobs.normalised_gates(spark, tiny_dir).where("delete_raw").collect()}
    for table in ("samples", "user_samples"):
        raw = read_table(spark, tiny_dir, table)
        kept = {tuple(r) for r in stored(f"{table}_retained", raw.schema).select("simulation", "env").distinct().collect()}
        assert kept == {tuple(r) for r in raw.select("simulation", "env").distinct().collect()} - gates


def test_counted_errors_keep_the_last_row(spark, tiny_dir):
    last = {}
    for r in read_table(spark, tiny_dir, "counted_errors").orderBy("entry_id").collect():
        last[r.simulation, r.env, r.test_type, r.build_id, r.error_key] = (r.error_count, [r.response_body], [r.error_message])
    got = {tuple(r)[:5]: (r.error_count, r.responses, r.messages) for r in jobs.import_counted_errors(spark, tiny_dir).collect()}
    assert got == last


def test_run_reports(spark, tiny_dir):
    """The headline latencies read as JSON, spaced and ordered as the platform expects."""
    summary = {tuple(r[c] for c in RUN): r for r in jobs.run_summary(spark, tiny_dir).where("is_total").collect()}
    status = {tuple(r)[:4]: r for r in jobs.run_status(spark, tiny_dir).collect()}
    rows = jobs.publish_run_reports(spark, tiny_dir, "gatling_2_x").collect()
    assert len(rows) == len(status)
    for r in rows:
        run, s = tuple(r)[:4], status[tuple(r)[:4]]
        figures = {c: float(summary[run][c]) for c in ("min", "max", "mean")}
        figures |= {c: summary[run][c] for c in ("pct50", "pct75", "pct90", "pct95", "pct99")}
        assert r.response_times == json.dumps(figures)
        assert (r.lg_type, r.status, r.percentage, r.missed, r.vusers, r.duration) == ("gatling", s.status, 100, s.missed_rate, s.users, s.duration)
