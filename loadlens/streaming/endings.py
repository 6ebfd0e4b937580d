"""Runs that end without saying so.

A stream of samples keeps each run's latency counts and figures. A run has ended once all
others have moved on: its latest sample is older than the newest one of all by some
silence. Its figures are stored then, corrected when late samples arrive, and withdrawn
when these show that it goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens import RUN
from loadlens.functions.numeric import half_up, trunc_pct
from loadlens.operators.percentiles import percentiles_from_counts
from loadlens.sources.files import folder_exists
from loadlens.sources.sinks import read_runs, write_runs
from loadlens.streaming.store import keep_store, read_store

FIGURES = "simulation string, env string, test_type string, build_id string, started timestamp, ended timestamp, total long, ko long, mean double, pct95 long"


def count_latencies(samples: DataFrame) -> DataFrame:
    """Samples and failures of each run per latency, null included, with their first and last time."""
    return samples.groupBy(*RUN, "response_time").agg(
        F.count("*").alias("cnt"), F.count_if(F.col("status") == "KO").alias("ko"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def _add(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*RUN, "response_time").agg(
        F.sum("cnt").alias("cnt"), F.sum("ko").alias("ko"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def run_figures(counts: DataFrame) -> DataFrame:
    """Each run's first and last sample, and the figures of those with a latency; without any, these are null."""
    times = counts.groupBy(*RUN).agg(F.min("first_ts").alias("started"), F.max("last_ts").alias("ended"))
    latencies = F.sum(F.col("response_time") * F.col("cnt")).alias("latencies")
    figures = percentiles_from_counts(
        counts.where(F.col("response_time").isNotNull()), RUN, "response_time", "cnt", [0.95],
        F.sum("cnt").alias("total"), F.sum("ko").alias("ko"), latencies,
    )
    return times.join(figures, RUN, "left").select(
        *RUN, "started", "ended", "total", "ko", half_up(F.col("latencies"), F.col("total"), 2).alias("mean"), trunc_pct(F.col("p")[0]).alias("pct95")
    )


def _store_endings(spark: SparkSession, path: str, silence_seconds: int) -> None:
    """Bring the stored figures of ended runs up to date, writing only runs that changed."""
    runs = read_store(spark, f"{path}/live", RUN)
    newest = runs.agg(F.max(F.unix_micros("ended"))).first()[0]
    silent = F.unix_micros("ended") <= F.lit(newest) - silence_seconds * 1_000_000
    ended = runs.where(silent & F.col("total").isNotNull()).select(*[c.split()[0] for c in FIGURES.split(", ")])
    if folder_exists(spark, f"{path}/ended"):
        stored = read_runs(spark, f"{path}/ended", FIGURES)
        changed = ended.exceptAll(stored).select(*RUN).union(stored.exceptAll(ended).select(*RUN)).distinct().persist()
        if not changed.isEmpty():
            write_runs(ended.join(changed, RUN, "left_semi"), changed, f"{path}/ended", ["simulation"])
        changed.unpersist()
    else:
        write_runs(ended, ended, f"{path}/ended", ["simulation"])


def close_silent_runs(
    stream: DataFrame, path: str, checkpoint: str, silence_seconds: int = 600, available_now: bool = False, **kw
) -> StreamingQuery:
    """Keep the figures of ended runs at ``path``; read them with ``read_ended_runs``."""
    store = lambda spark: _store_endings(spark, path, silence_seconds)
    return keep_store(stream, f"{path}/live", checkpoint, RUN, count_latencies, _add, run_figures, available_now, after=store, **kw)


def read_ended_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_runs(spark, f"{path}/ended", FIGURES)
