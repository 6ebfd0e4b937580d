"""Stored tables: current rows per run, text keys, reruns and later sessions."""

from __future__ import annotations

import datetime as dt

from loadlens import RUN, schemas
from loadlens.operators import latest, rules
from loadlens.plans import jobs
from loadlens.session import store_path
from loadlens.sources.sinks import read_runs, write_runs
from tests.helpers import lines_df, samples_df, summary_rows_df, users_df
from tests.test_edges import RUN_AGGREGATE_SCHEMA

FIGURES = "simulation string, env string, test_type string, build_id string, n long"


def figures(spark, *rows):
    return spark.createDataFrame([("web", env, "load", build, n) for env, build, n in rows], FIGURES)


def stored(spark, path):
    return sorted((r.env, r.build_id, r.n) for r in read_runs(spark, path, FIGURES).collect())


def test_runs_are_replaced_one_by_one(spark, tmp_path):
    """Builds keep their zeros, one build in two environments is two runs, and a run without
    rows loses those it had."""
    path = str(tmp_path / "t")
    first = figures(spark, ("demo", "007", 1), ("prod", "007", 2), ("demo", "012", 3), ("demo", "012", 3))
    assert write_runs(first, first, path, ["simulation", "build_id"]).count() == 4
    write_runs(figures(spark, ("demo", "007", 5)), figures(spark, ("demo", "007", 0)), path, ["simulation", "build_id"])
    assert stored(spark, path) == [("demo", "007", 5), ("demo", "012", 3), ("demo", "012", 3), ("prod", "007", 2)]
    write_runs(first.limit(0), figures(spark, ("demo", "012", 0)), path, ["simulation", "build_id"])
    assert stored(spark, path) == [("demo", "007", 5), ("prod", "007", 2)]


def test_store_folder_outlasts_a_change_of_work_folder(spark, tiny_dir):
    """Each session gets a new work folder below the same parent."""
    sc = spark.sparkContext
    before, work = store_path(spark, tiny_dir, "t"), sc.getCheckpointDir()
    sc.setCheckpointDir(work.rpartition("/")[0])
    assert sc.getCheckpointDir() != work and store_path(spark, tiny_dir, "t") == before


def write_inputs(spark, folder, **tables):
    """A folder of tables; those not given are empty."""
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name)
        (rows if rows is not None else spark.createDataFrame([], schema)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_post_processing_follows_its_rules_and_gates(spark, tmp_path):
    """Without rules a run is finished; with one it is judged; once rules are gone it is
    finished again. A gate that opts in purges samples and gauges."""
    folder = str(tmp_path)
    inputs = {
        "samples": samples_df(spark, [("007", "lg1", t, "a", "GET", "OK", "200", 300) for t in range(20)]),
        "user_samples": users_df(spark, [("007", "lg1", 1, 2, 2)]),
    }
    rule = spark.createDataFrame([(1, "web", "demo", "every", "response_time", "max", "gte", 100.0, None, None)], schemas.TABLES["sla_rules"])
    gate = dict.fromkeys(schemas.TABLES["gates"].fieldNames()) | {"gate_id": 1, "simulation": "web", "env": "demo", "delete_raw": True}
    gates = spark.createDataFrame([tuple(gate.values())], schemas.TABLES["gates"])
    kept = lambda table: read_runs(spark, store_path(spark, folder, f"{table}_retained"), schemas.TABLES[table]).count()
    for extra, expected, n in (({}, ("007", "Finished", 0), 20), ({"sla_rules": rule}, ("007", "Success", 2), 20), ({"gates": gates}, ("007", "Finished", 0), 0)):
        write_inputs(spark, folder, **inputs, **extra)
        row = jobs.post_process_runs(spark, folder, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).collect()
        assert [(r.build_id, r.status, r.checks) for r in row] == [expected]
        assert [tuple(r) for r in jobs.run_status(spark, folder).collect()] == [tuple(r) for r in row]
        assert (kept("samples"), kept("user_samples")) == (n, min(n, 1))


def test_result_files_without_rejects_and_with_wild_fields(spark, tmp_path):
    """Very long quoted fields, an open quote and numbers out of range (all made up)."""
    long = "x" * 200_000
    good = [f'1000,5,"{long}, ""y""",200', '2000,6,"open, to the end']
    write_inputs(spark, str(tmp_path), jtl_lines=lines_df(spark, good))
    rows = jobs.ingest_result_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.label, r.response_code) for r in rows] == [(f'{long}, "y"', "200"), ("open, to the end", None)]
    write_inputs(spark, str(tmp_path), jtl_lines=lines_df(spark, [*good, "9" * 19 + ",1,a", "1," + "9" * 25 + ",a"]))
    assert jobs.ingest_result_files(spark, str(tmp_path)).count() == 2
    assert [r.reason for r in jobs.jtl_rejects(spark, str(tmp_path)).orderBy("line_id").collect()] == ["timeStamp", "elapsed"]


def test_rule_named_all_displaces_every_on_the_total_row(spark):
    rows = [("All", "All", True, 10, 0, 1.0, 50, {}), ("a", "GET", False, 10, 0, 1.0, 50, {})]
    given = [(n, "web", "demo", scope, "response_time", "pct95", "gte", 10.0, None, None) for n, scope in ((1, "every"), (2, "All"))]
    run = spark.createDataFrame([], RUN_AGGREGATE_SCHEMA)
    found = rules.rule_results(summary_rows_df(spark, rows), run, spark.createDataFrame(given, schemas.TABLES["sla_rules"]))
    assert [(r.request_name, r.rule_id) for r in found.collect()] == [("a", 1)]


def test_latest_report_keeps_environments_apart(spark):
    """A build that ran in two environments has a row for each, with its own baseline."""
    names = schemas.TABLES["summaries"].fieldNames()

    def row(env, build, pct95):
        values = dict.fromkeys(names) | dict(zip(RUN, ("web", env, "load", build))) | {
            "users": "5", "duration": "60", "ts": dt.datetime(2026, 2, 1), "request_name": "a", "method": "GET",
            "total": 10, "ok": 10, "ko": 0, "throughput": 1.0, "pct95": pct95,
        }
        return tuple(values[n] for n in names)

    table = lambda *rows: spark.createDataFrame(list(rows), schemas.TABLES["summaries"])
    found = latest.latest_run_report(
        table(row("demo", "9", 100), row("prod", "9", 200)), table(row("demo", "1", 10), row("prod", "2", 20)),
        spark.createDataFrame([(1, "web", "demo", "every", "response_time", "pct95", "gte", 50.0, None, None)], schemas.TABLES["sla_rules"]),
    ).collect()
    got = {r.env: ([(b.baseline_build_id, b.pct95) for b in r.baseline], [(x.metric, x.color) for x in r.rule_results or []]) for r in found}
    assert got == {"demo": ([("1", 10)], [(100.0, "red")]), "prod": ([("2", 20)], [])}


def test_expired_runs_leave_no_file(spark, tiny_dir):
    """Only folders of kept runs remain, with their rows unchanged."""
    import os

    raw = store_path(spark, tiny_dir, "raw")
    before = set(os.listdir(raw)) if os.path.isdir(raw) else set()
    runs = {tuple(r[c] for c in RUN): r for r in jobs.expire_old_runs(spark, tiny_dir).collect()}
    (copy,) = set(os.listdir(raw)) - before
    assert {r["kept"] for r in runs.values()} == {True, False}
    for name in ("samples", "user_samples", "jtl_lines", "error_lines"):
        rows = spark.read.schema(schemas.TABLES[name]).parquet(f"{raw}/{copy}/{name}").select(*schemas.TABLES[name].names)
        given = spark.read.schema(schemas.TABLES[name]).parquet(f"{tiny_dir}/{name}.parquet")
        held = {tuple(r) for r in rows.select(*RUN).distinct().collect()}
        assert held == {tuple(r) for r in given.select(*RUN).distinct().collect() if runs[tuple(r)]["kept"]}
        kept = given.join(rows.select(*RUN).distinct(), RUN, "left_semi").select(*rows.columns)
        assert kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty()


def test_history_keeps_the_runs_of_earlier_days(spark, tmp_path):
    """A run added yesterday is compared today, though its samples are gone; retained runs are written once."""
    import os

    folder = str(tmp_path)
    run = lambda build, day, ms: samples_df(spark, [(build, "lg1", day * 86400 + t, "a", "GET", "OK", "200", ms) for t in range(20)])
    write_inputs(spark, folder, samples=run("1", 0, 100))
    assert [r.previous_build_id for r in jobs.extend_run_history(spark, folder).collect()] == [None, None]
    write_inputs(spark, folder, samples=run("2", 1, 150))
    changes = {(r.build_id, r.request_name): r.change_pct for r in jobs.extend_run_history(spark, folder).collect()}
    assert changes == {("1", "a"): None, ("1", "All"): None, ("2", "a"): 50.0, ("2", "All"): 50.0}
    for _ in range(2):
        assert jobs.purge_raw_samples(spark, folder).count() == 20
    assert len([v for v in os.listdir(store_path(spark, folder, "samples_retained/rows")) if "version" in v]) == 1
