"""The chain of run analyses over one folder of input tables.

``RunAnalysis`` builds each derived DataFrame once and hands the same object
to every consumer, so a job that needs the summary, the whole-run aggregate
and the rule results plans the sample scan and its latency-histogram shuffle
once (Spark reuses the identical exchange) rather than once per consumer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadlens import RUN
from loadlens.operators import baseline, errors, findings, gates, result_files, rules, summary
from loadlens.sources import error_logs
from loadlens.sources import result_files as result_file_source
from loadlens.session import materialize
from loadlens.sources.tables import read_table


class RunAnalysis:
    def __init__(self, spark: SparkSession, folder: str, metric: str = "pct95") -> None:
        self.spark = spark
        self.folder = folder
        self.metric = metric

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def prepare(self, *names: str) -> "RunAnalysis":
        """Build independent stages (for example the sample chain and the
        error-log chain) as concurrent Spark jobs, one thread per stage."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda n: getattr(self, n), names))
        return self

    @cached_property
    def fresh_summary(self) -> DataFrame:
        """The summary straight from the histogram, for jobs that store it
        themselves (no separate checkpoint)."""
        return summary.summarise_histogram(self.histogram, self.users)

    # Samples and summaries.
    @cached_property
    def samples(self) -> DataFrame:
        return self.table("samples")

    @cached_property
    def user_samples(self) -> DataFrame:
        return self.table("user_samples")

    @cached_property
    def histogram(self) -> DataFrame:
        return materialize(summary.latency_histogram(self.samples))

    @cached_property
    def users(self) -> DataFrame:
        return summary.concurrent_users(self.user_samples)

    @cached_property
    def summary(self) -> DataFrame:
        return materialize(summary.summarise_histogram(self.histogram, self.users))

    @cached_property
    def run_aggregate(self) -> DataFrame:
        return materialize(summary.run_aggregate(self.histogram, self.summary))

    @cached_property
    def run_start(self) -> DataFrame:
        """Earliest sample time of each run."""
        return summary.run_start(self.histogram)

    # Baseline.
    @cached_property
    def regressions(self) -> DataFrame:
        return baseline.baseline_regressions(self.summary, self.table("baselines"), self.metric)

    @cached_property
    def degradation(self) -> DataFrame:
        return baseline.degradation_rate(self.summary, self.regressions)

    # Rules and gates.
    @cached_property
    def rule_results(self) -> DataFrame:
        return materialize(rules.rule_results(self.summary, self.run_aggregate, self.table("sla_rules")))

    @cached_property
    def missed(self) -> DataFrame:
        return rules.missed_rate(self.summary, self.rule_results)

    @cached_property
    def rates(self) -> DataFrame:
        return materialize(gates.run_rates(self.summary, self.degradation, self.missed))

    @cached_property
    def gate_checks(self) -> DataFrame:
        return gates.gate_checks(self.rates, self.table("gates"))

    @cached_property
    def run_status(self) -> DataFrame:
        return gates.run_status(self.rates, self.table("gates"))

    # Result files.
    @cached_property
    def jtl_samples(self) -> DataFrame:
        """The few fields that result-file figures need, parsed once."""
        rows = result_file_source.parse_result_lines(self.table("jtl_lines"))
        return materialize(rows.select(*RUN, "file_name", "line_no", "ts_ms", "elapsed", "label", "success"))

    @cached_property
    def jtl_summary(self) -> DataFrame:
        return materialize(result_files.jtl_summary(self.jtl_samples))

    @cached_property
    def jtl_duration(self) -> DataFrame:
        return materialize(result_files.jtl_duration(self.jtl_samples))

    @cached_property
    def jtl_totals(self) -> DataFrame:
        return result_files.jtl_totals(self.jtl_summary, self.jtl_duration)

    @cached_property
    def default_checks(self) -> DataFrame:
        return result_files.default_checks(self.jtl_totals, self.jtl_summary)

    # Error logs.
    @cached_property
    def error_rows(self) -> DataFrame:
        return error_logs.parse_error_lines(self.table("error_lines"))

    @cached_property
    def error_groups(self) -> DataFrame:
        return errors.error_groups(self.error_rows)

    @cached_property
    def error_variants(self) -> DataFrame:
        return errors.error_variants(self.error_rows)

    @cached_property
    def merged_errors(self) -> DataFrame:
        variants = errors.error_variants(errors.first_generator_rows(self.error_rows))
        return materialize(errors.merge_generator_errors(self.error_groups, variants))

    @cached_property
    def error_runs(self) -> DataFrame:
        """Runs with any logged error."""
        return self.error_rows.select(*RUN).distinct()

    # Findings.
    @cached_property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @cached_property
    def filed(self) -> DataFrame:
        return self.table("filed_issues")

    @cached_property
    def routing(self) -> DataFrame:
        return findings.alert_routing(self.rates, self.channels, self.error_runs)
