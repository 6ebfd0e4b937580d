"""Jobs over a folder of input tables.

Every function here takes ``(spark, folder)``, reads the tables it needs
from ``<folder>/<table>.parquet`` with declared schemas, and returns the
result DataFrame. Jobs that must store their output (summaries, rollups,
quarantined lines, JUnit documents) write under the shared checkpoint folder
and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.operators import baseline, comparisons, errors, findings, gates, history, latest, maintenance, reports, rollups, rules, summary, trends
from loadlens import schemas
from loadlens.plans.analysis import RunAnalysis
from loadlens.streaming import endings
from loadlens.streaming import rollups as stream_rollups
from loadlens.streaming import sources as stream_sources
from loadlens.session import materialize, store_path
from loadlens.sources import error_logs, result_files
from loadlens.sources.files import folder_exists
from loadlens.sources.raw_copy import copy_by_run, drop_runs
from loadlens.sources.sinks import read_runs, write_runs
from loadlens.sources.tables import read_table, stream_location


BY_BUILD = ["simulation", "build_id"]


def _runs(rows: DataFrame) -> DataFrame:
    return rows.select(*RUN).distinct()


def _store_summary(a: RunAnalysis, stamped_at: dt.datetime | None) -> DataFrame:
    """Store the summary of every run with samples, stamped with ``stamped_at`` (now if omitted)."""
    stamp = stamped_at or dt.datetime.now(dt.timezone.utc)
    rows = a.fresh_summary.select(*summary.SUMMARY_COLUMNS, F.lit(stamp).cast("timestamp").alias("ts"))
    path = store_path(a.spark, a.folder, "run_summary")
    return write_runs(rows, _runs(a.samples), path, BY_BUILD).select(*summary.SUMMARY_COLUMNS)


# Run summaries.
def summarise_runs(spark: SparkSession, folder: str, stamped_at: dt.datetime | None = None) -> DataFrame:
    """Summarise every run and store the rows partitioned by simulation and
    build (replacing only the runs present), stamped with ``stamped_at``."""
    return _store_summary(RunAnalysis(spark, folder), stamped_at)


def request_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return summary.request_catalog(read_table(spark, folder, "samples"))


def run_duration(spark: SparkSession, folder: str) -> DataFrame:
    return summary.run_duration(read_table(spark, folder, "samples"))


def concurrent_users(spark: SparkSession, folder: str) -> DataFrame:
    return summary.concurrent_users(read_table(spark, folder, "user_samples"))


def run_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).run_aggregate


def approx_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return summary.approx_summarise_runs(a.samples, a.user_samples)


# Stored summaries.
def stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of every (simulation, build) pair present in the store."""
    stored = read_table(spark, folder, "summaries")
    return history.stored_summary(stored, stored.select("simulation", "build_id"))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.run_history(read_table(spark, folder, "summaries"), 5)


# Baseline.
def baseline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return baseline.baseline_lookup(a.summary, a.table("baselines"))


def baseline_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).regressions


def baseline_regressions_by_method(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return baseline.baseline_regressions(a.summary, a.table("baselines"), "pct95", by_method=True)


def degradation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).degradation


# Rules and gates.
def normalised_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.normalise_rules(read_table(spark, folder, "sla_rules"))


def rule_results(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).rule_results


def threshold_violations(spark: SparkSession, folder: str) -> DataFrame:
    return rules.threshold_violations(RunAnalysis(spark, folder).rule_results)


def missed_rate(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).missed


def ordered_threshold_findings(spark: SparkSession, folder: str) -> DataFrame:
    return rules.ordered_threshold_findings(rules.threshold_violations(RunAnalysis(spark, folder).rule_results))


def normalised_gates(spark: SparkSession, folder: str) -> DataFrame:
    return gates.normalise_gates(read_table(spark, folder, "gates"))


def gate_checks(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).gate_checks


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).run_status


# Rollups.
def request_rollup(spark: SparkSession, folder: str, grain: str = "1s") -> DataFrame:
    return rollups.request_rollup(read_table(spark, folder, "samples"), grain)


def approx_request_rollup(spark: SparkSession, folder: str, grain: str = "1s") -> DataFrame:
    return rollups.approx_request_rollup(read_table(spark, folder, "samples"), grain)


def user_rollup(spark: SparkSession, folder: str, grain: str = "1s") -> DataFrame:
    return rollups.user_rollup(read_table(spark, folder, "user_samples"), grain)


def _store_rollups(samples: DataFrame, users: DataFrame, runs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store request and user rollups of ``runs`` at all grains, partitioned by grain."""
    return (
        write_runs(rollups.multi_grain_rollup(samples), runs, f"{path}_request_rollup", ["grain"]),
        write_runs(rollups.multi_grain_user_rollup(users), runs, f"{path}_user_rollup", ["grain"]),
    )


def multi_grain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Request and user rollups at all six grains over all runs, both stored
    partitioned by grain; returns the stored request rollups."""
    samples, users = read_table(spark, folder, "samples"), read_table(spark, folder, "user_samples")
    runs = _runs(samples).union(_runs(users))
    return _store_rollups(samples, users, runs, store_path(spark, folder, "all"))[0]


def _final(spark: SparkSession, folder: str, finished_runs: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    samples, users = read_table(spark, folder, "samples"), read_table(spark, folder, "user_samples")
    if finished_runs is None:
        return _store_rollups(samples, users, _runs(samples).union(_runs(users)), store_path(spark, folder, "final"))
    runs = _runs(finished_runs)
    return _store_rollups(
        samples.join(runs, RUN, "left_semi"), users.join(runs, RUN, "left_semi"), runs, store_path(spark, folder, "final")
    )


def final_rollups(spark: SparkSession, folder: str, finished_runs: DataFrame | None = None) -> DataFrame:
    """Recompute the rollups of finished runs (default: every run) from all their
    raw rows into the final tables, replacing what these held of those runs and
    leaving other runs untouched. Returns the request rollups."""
    return _final(spark, folder, finished_runs)[0]


def final_user_rollups(spark: SparkSession, folder: str, finished_runs: DataFrame | None = None) -> DataFrame:
    """The user rollups of finished runs (default: every run with gauges), recomputed
    from all readings into the final table."""
    users = read_table(spark, folder, "user_samples")
    runs = _runs(users if finished_runs is None else finished_runs)
    if finished_runs is not None:
        users = users.join(runs, RUN, "left_semi")
    path = store_path(spark, folder, "final_user_rollup")
    return write_runs(rollups.multi_grain_user_rollup(users), runs, path, ["grain"])


# Result files.
def _quarantine(spark: SparkSession, folder: str, lines: DataFrame) -> None:
    """Store rejected result-file lines with their reason, and the number of
    rejects per file."""
    runs = _runs(lines)
    rejects = write_runs(result_files.rejected_lines(lines), runs, store_path(spark, folder, "jtl_quarantine"), BY_BUILD)
    write_runs(result_files.reject_counts(rejects), runs, store_path(spark, folder, "jtl_reject_counts"), BY_BUILD)


def ingest_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed top-level samples; rejected lines go to the quarantine table."""
    lines = read_table(spark, folder, "jtl_lines")
    _quarantine(spark, folder, lines)
    return result_files.ingest_result_files(lines)


def jtl_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return result_files.rejected_lines(read_table(spark, folder, "jtl_lines"))


def jtl_summary(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).jtl_summary


def jtl_duration(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).jtl_duration


def jtl_totals(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).jtl_totals


def default_checks(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).default_checks


# Error logs.
def ingest_error_logs(spark: SparkSession, folder: str) -> DataFrame:
    return error_logs.ingest_error_logs(read_table(spark, folder, "error_lines"))


def error_groups(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).error_groups


def error_variants(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).error_variants


def merge_generator_errors(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).merged_errors


def error_item_names(spark: SparkSession, folder: str) -> DataFrame:
    return errors.error_item_names(RunAnalysis(spark, folder).merged_errors)


def error_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return errors.error_fingerprints(RunAnalysis(spark, folder).merged_errors)


def decoded_error_text(spark: SparkSession, folder: str) -> DataFrame:
    return errors.decoded_error_text(RunAnalysis(spark, folder).error_rows)


# Findings and reports.
def alert_routing(spark: SparkSession, folder: str) -> DataFrame:
    return RunAnalysis(spark, folder).routing


def new_run_issues(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return findings.new_run_issues(a.routing, a.channels, a.filed, a.run_start)


def new_error_issues(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder).prepare("rates", "merged_errors")
    return findings.new_error_issues(a.routing, a.channels, a.merged_errors, a.filed, a.run_start)


def error_issues(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return findings.error_issues(a.merged_errors, a.channels)


def error_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw error logs to issues per channel dialect: group per generator, merge
    generators, build issues for channels that check functional errors (the
    engagement channel takes every error), drop those already filed and keep
    the first candidate of each channel and hash."""
    a = RunAnalysis(spark, folder)
    issues = findings.error_issues(a.merged_errors, a.channels)
    wanted = a.channels.where(
        F.coalesce(F.col("check_functional_errors"), F.lit(False)) | (F.col("kind") == "engagement")
    ).select("channel_id")
    fresh = findings.not_yet_filed(issues.join(wanted, "channel_id", "left_semi"), a.filed)
    return findings.first_per_hash(fresh, F.col("build_id"), F.col("error_key"))


def degradation_issues(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return findings.degradation_issues(a.regressions, a.gate_checks, a.channels, a.metric)


def threshold_issues(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return findings.threshold_issues(a.rule_results, a.gate_checks, a.channels)


def notification_digests(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return findings.notification_digests(a.run_status, a.rates, a.gate_checks, a.channels)


def functional_test_cases(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return reports.functional_test_cases(a.jtl_summary, a.default_checks)


def gate_test_cases(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return reports.gate_test_cases(a.gate_checks, a.rule_results)


def junit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JUnit document per run holding its result-file cases and its
    quality-gate and SLA cases."""
    a = RunAnalysis(spark, folder)
    cases = reports.functional_test_cases(a.jtl_summary, a.default_checks).unionByName(
        reports.gate_test_cases(a.gate_checks, a.rule_results)
    )
    return reports.junit_documents(cases)


def result_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Result files to test cases: quarantine unparsable lines, build the
    functional and threshold cases with the default limits, and store one
    JUnit document per run. Returns the test cases."""
    a = RunAnalysis(spark, folder)
    _quarantine(spark, folder, a.table("jtl_lines"))
    cases = reports.functional_test_cases(a.jtl_summary, a.default_checks)
    runs = _runs(a.table("jtl_lines"))
    write_runs(reports.junit_documents(cases), runs, store_path(spark, folder, "junit_documents"), BY_BUILD)
    return cases


def latest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    a = RunAnalysis(spark, folder)
    return latest.latest_run_report(a.table("summaries"), a.table("baselines"), a.table("sla_rules"))


# Retention and end-to-end post-processing.
def _purge(a: RunAnalysis, stored_summary: DataFrame) -> DataFrame:
    """Keep the raw rows of all runs but those that may be purged in the retained tables, and
    return the samples there. Runs that are retained already are not written again; input
    tables are never changed in place."""
    purged = materialize(maintenance.runs_to_purge(stored_summary, a.table("gates")))
    for name, raw in (("samples", a.samples), ("user_samples", a.user_samples)):
        path, kept = store_path(a.spark, a.folder, f"{name}_retained"), maintenance.purge_raw(raw, purged)
        changed = _runs(raw)
        if folder_exists(a.spark, f"{path}/runs"):
            stored = read_runs(a.spark, path, raw.schema)
            changed = materialize(maintenance.changed_runs(kept, stored).join(changed, RUN, "left_semi"))
            kept = kept.join(changed, RUN, "left_semi")
        if not changed.isEmpty():
            write_runs(kept, changed, path, BY_BUILD)
    return read_runs(a.spark, store_path(a.spark, a.folder, "samples_retained"), a.samples.schema)


def purge_raw_samples(spark: SparkSession, folder: str, stamped_at: dt.datetime | None = None) -> DataFrame:
    """Store the summaries first, then drop the raw samples and user gauges of runs whose
    gate opts in to purging and whose summary is stored. Returns the remaining samples."""
    a = RunAnalysis(spark, folder)
    return _purge(a, _store_summary(a, stamped_at))


def post_process_runs(spark: SparkSession, folder: str, stamped_at: dt.datetime | None = None) -> DataFrame:
    """Post-process every finished run.

    Stores the summaries, then works from the stored rows: regressions against
    the baseline, rule results and the final status are stored per run, issues
    not yet filed are stored per channel, and the raw rows of runs that opted in
    are purged. A failing stage fails the job. Returns the run status rows.
    """
    a = RunAnalysis(spark, folder).prepare("histogram", "merged_errors")
    stored = _store_summary(a, stamped_at)
    runs = materialize(_runs(a.samples))

    def store(rows: DataFrame, table: str) -> DataFrame:
        return write_runs(rows, runs, store_path(spark, folder, table), BY_BUILD)

    regressions = store(baseline.baseline_regressions(stored, a.table("baselines"), a.metric), "regressions")
    run_figures = summary.run_aggregate(a.histogram, stored)
    results = store(rules.rule_results(stored, run_figures, a.table("sla_rules")), "rule_results")
    degradation, missed = baseline.degradation_rate(stored, regressions), rules.missed_rate(stored, results)
    rates = materialize(gates.run_rates(stored, degradation, missed))
    status = store(gates.run_status(rates, a.table("gates")), "run_status")

    routing = findings.alert_routing(rates, a.channels, a.error_runs)
    issues = findings.new_run_issues(routing, a.channels, a.filed, a.run_start).unionByName(
        findings.new_error_issues(routing, a.channels, a.merged_errors, a.filed, a.run_start), allowMissingColumns=True
    )
    store(issues, "new_issues")
    _purge(a, stored)
    return status.select(*gates.STATUS_COLUMNS)


def expire_old_runs(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Delete the raw data of runs more than ``days`` days older than the newest sample.

    Works on a stored copy of the four raw tables, partitioned by run. The summary of an
    expired run is stored first; then its files go, and those of other runs stay as they
    are. Returns what every run held and whether it stays.
    """
    raw = {name: read_table(spark, folder, name) for name in ("samples", "user_samples", "jtl_lines", "error_lines")}
    path = store_path(spark, folder, f"raw/{uuid.uuid4().hex}")
    copies = {name: copy_by_run(rows, f"{path}/{name}") for name, rows in raw.items()}
    held = materialize(maintenance.run_contents(copies, days))
    expired = held.where(~F.col("kept")).select(*RUN)
    old = [copies[name].join(expired, RUN, "left_semi") for name in ("samples", "user_samples")]
    rows = summary.summarise_runs(*old)
    write_runs(rows, expired, store_path(spark, folder, "expired_run_summary"), BY_BUILD)
    for name in copies:
        drop_runs(spark, f"{path}/{name}", expired)
    return held


# Runs compared with their past, their load and their result files.
def load_response(spark: SparkSession, folder: str) -> DataFrame:
    """Minute by minute: users, request rate, failures and latency of each run."""
    return comparisons.load_response(read_table(spark, folder, "samples"), read_table(spark, folder, "user_samples"))


def reconcile_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose samples were lost or doubled between result file and store."""
    ingested = result_files.ingest_result_files(read_table(spark, folder, "jtl_lines"))
    return comparisons.reconcile_result_files(read_table(spark, folder, "samples"), ingested)


def extend_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the new runs' summaries to the stored history, replacing only those runs, and
    give each request's latency change since the previous comparable run.

    The history is what this job stored so far, and ``summaries`` for all other runs.
    """
    a = RunAnalysis(spark, folder)
    with_latency = a.histogram.where(F.col("response_time").isNotNull())
    new_runs = with_latency.groupBy(*RUN).agg(F.max("last_ts").alias("run_time"))
    new = comparisons.new_history(a.summary, new_runs)
    path = store_path(spark, folder, "run_history")
    write_runs(new, new, path, BY_BUILD)
    added = read_runs(spark, path, new.schema)
    imported = comparisons.imported_history(a.table("summaries")).join(_runs(added), RUN, "left_anti")
    return comparisons.latency_changes(added.unionByName(imported.select(*added.columns)))


def confirm_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Slowdowns of requests since the previous run that all their latencies confirm."""
    return trends.confirm_regressions(RunAnalysis(spark, folder).histogram)


def error_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Errors that are new, back, still there or gone in each run."""
    a = RunAnalysis(spark, folder)
    starts = a.samples.groupBy(*RUN).agg(F.min("ts").alias("run_start"))
    return trends.error_changes(materialize(starts), materialize(a.error_groups))


def publish_run_reports(spark: SparkSession, folder: str, database: str = "jmeter_1") -> DataFrame:
    """The record that updates each finished run's report: status and headline latencies."""
    a = RunAnalysis(spark, folder)
    return gates.run_reports(a.run_status, a.summary, a.table("gates"), database)


def import_counted_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The platform's own table of counted errors as error groups."""
    return errors.import_counted_errors(read_table(spark, folder, "counted_errors"))


# Streams. Each job drains what is in the folder and stops; in production the
# same queries run with ``available_now=False`` and poll every 60 seconds.
def _stream_area(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    return store_path(spark, folder, f"streams/{name}/table"), store_path(spark, folder, f"streams/{name}/checkpoint")


def stream_ingest_samples(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Land every sample exactly once in a raw table partitioned by run."""
    target, checkpoint = _stream_area(spark, folder, "raw_samples")
    query = stream_sources.land_samples(
        stream_sources.stream_samples(spark, *stream_location(folder, "samples")), target, checkpoint, available_now
    )
    if not available_now:
        return query
    query.awaitTermination()
    return spark.read.schema(schemas.SAMPLES).parquet(target).select(*schemas.SAMPLES.fieldNames())


def _live_requests(spark: SparkSession, folder: str, name: str, grains: list[str], available_now: bool):
    target, checkpoint = _stream_area(spark, folder, name)
    stream = stream_sources.stream_samples(spark, *stream_location(folder, "samples"))
    query = stream_rollups.start_request_rollups(stream, target, checkpoint, available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return stream_rollups.read_request_rollups(spark, target, grains)


def stream_request_rollup(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Live request rollups at 1s, 5s and 30s, updated every poll."""
    return _live_requests(spark, folder, "request_counts", rollups.LIVE_GRAINS, available_now)


def stream_multi_grain_rollup(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Live request rollups at all six grains, updated every poll."""
    return _live_requests(spark, folder, "request_counts_all", list(rollups.GRAINS), available_now)


def stream_user_rollup(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """Live user-gauge rollups at all six grains, independent of requests."""
    target, checkpoint = _stream_area(spark, folder, "user_readings")
    stream = stream_sources.stream_user_samples(spark, *stream_location(folder, "user_samples"))
    query = stream_rollups.start_user_rollups(stream, target, checkpoint, available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return stream_rollups.read_user_rollups(spark, target)


def close_silent_runs(spark: SparkSession, folder: str, available_now: bool = True) -> DataFrame:
    """The figures of runs that fell silent for ten minutes while others went on."""
    target, checkpoint = _stream_area(spark, folder, "run_endings")
    stream = stream_sources.stream_samples(spark, *stream_location(folder, "samples"))
    query = endings.close_silent_runs(stream, target, checkpoint, available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return endings.read_ended_runs(spark, target)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The run summary of every run, computed without storing it."""
    return RunAnalysis(spark, folder).summary


def report_items(spark: SparkSession, folder: str) -> DataFrame:
    """Report-portal sections per run and report channel."""
    a = RunAnalysis(spark, folder).prepare("rates", "merged_errors")
    names = errors.error_item_names(a.merged_errors)
    return findings.report_items(a.rates, a.merged_errors, names, a.regressions, a.rule_results, a.channels, a.metric)
