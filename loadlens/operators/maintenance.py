"""Raw-data retention: which runs may drop their raw rows, and what runs hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.operators.gates import normalise_gates
from loadlens.session import materialize


def runs_to_purge(stored_summary: DataFrame, gates: DataFrame) -> DataFrame:
    """Runs whose gate opts in to purging (``delete_raw`` true; null keeps)
    and whose summary is already stored."""
    opted = normalise_gates(gates).where(F.col("delete_raw")).select("simulation", "env").distinct()
    return stored_summary.select(*RUN).distinct().join(opted, ["simulation", "env"], "left_semi")


def purge_raw(raw: DataFrame, purged_runs: DataFrame) -> DataFrame:
    """The raw rows that remain once the purged runs are dropped; every other
    row, repeats included, is unchanged."""
    return raw.join(purged_runs.select(*RUN), RUN, "left_anti")


def changed_runs(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Runs of which ``raw`` and ``stored`` hold different numbers of rows."""
    counts = raw.groupBy(*RUN).agg(F.count("*").alias("n")).unionByName(stored.groupBy(*RUN).agg((-F.count("*")).alias("n")))
    return counts.groupBy(*RUN).agg(F.sum("n").alias("n")).where("n <> 0").select(*RUN)


COUNTS = {"samples": "sample_rows", "user_samples": "gauge_rows", "jtl_lines": "result_lines", "error_lines": "error_lines"}


def run_contents(tables: dict[str, DataFrame], days: int) -> DataFrame:
    """Per run in any of the raw tables: its rows in each, its latest sample (``run_time``)
    and whether it is ``kept``: not more than ``days`` days older than the latest of all.
    A run without samples is kept."""
    parts = [
        rows.groupBy(*RUN).agg(F.max("ts" if name == "samples" else F.lit(None).cast("timestamp")).alias("run_time"), F.count("*").alias(COUNTS[name]))
        for name, rows in tables.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    runs = rows.groupBy(*RUN).agg(
        F.max("run_time").alias("run_time"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS.values()]
    )
    runs = materialize(runs)
    newest = runs.agg(F.max(F.unix_micros("run_time"))).first()[0]
    kept = F.coalesce(F.lit(newest) - F.unix_micros("run_time") <= days * 86_400_000_000, F.lit(True))
    return runs.select(*RUN, "run_time", kept.alias("kept"), *COUNTS.values())
