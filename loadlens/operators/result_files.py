"""Result-file figures: per-label counts and p95, run duration in file order,
throughput of successful samples, error rate and default checks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.session import materialize, ship_python_steps
from loadlens.functions.numeric import floor_div, half_up, trunc_pct
from loadlens.operators.percentiles import percentiles_from_counts

DEFAULT_THROUGHPUT = 10
DEFAULT_RESPONSE_TIME = 500
DEFAULT_ERROR_RATE = 5
PIECE = [*RUN, "file_name", "piece"]
PIECE_LINES = 100_000


def jtl_summary(samples: DataFrame) -> DataFrame:
    """Per run and label, all of a run's files together: successful and
    failed samples and the truncated linear 95th percentile of elapsed.

    Samples are first counted per distinct elapsed value (keyed by it, so one
    very large label spreads over many tasks); the percentile then reads
    those counts."""
    per_value = samples.groupBy(*RUN, "label", "elapsed").agg(
        F.count_if(F.col("success")).alias("ok"), F.count_if(~F.col("success")).alias("ko")
    )
    out = percentiles_from_counts(
        per_value.withColumn("cnt", F.col("ok") + F.col("ko")), RUN + ["label"], "elapsed", "cnt", [0.95],
        F.sum("ok").cast("long").alias("ok"),
        F.sum("ko").cast("long").alias("ko"),
    )
    return out.select(*RUN, "label", "ok", "ko", trunc_pct(F.col("p")[0]).alias("p95"))


def piece_steps(rows: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """What a piece of a file does to any start that comes in.

    ``rows`` are the piece's ``(ts, elapsed)``. A start above a row's ``ts`` moves to
    ``ts - elapsed``. So the first row below the start decides, and only rows below all
    earlier ones can be that: they are returned as ``(ts, start that leaves the piece)``,
    highest first.
    """
    steps: list[tuple[int, int]] = []  # lowest first: those of the rows from here on
    for ts, elapsed in reversed(list(rows)):
        leaves = start_after(ts - elapsed, steps)
        while steps and steps[-1][0] >= ts:
            steps.pop()
        steps.append((ts, leaves))
    return steps[::-1]


def start_after(start: int, steps: list[tuple[int, int]]) -> int:
    """The start that leaves a piece with ``steps`` (lowest first)."""
    below = bisect_left(steps, (start,))
    return steps[below - 1][1] if below else start


def _summarise_pieces(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The steps of each piece; rows arrive sorted by run, piece and position."""
    last, held = None, []

    def steps() -> pd.DataFrame:
        found = piece_steps(held)
        return pd.DataFrame([(*last, [t for t, _ in found], [s for _, s in found])], columns=[*PIECE, "ts", "leaves"])

    for rows in pieces:
        for *piece, ts, elapsed in rows[[*PIECE, "ts_ms", "elapsed"]].itertuples(index=False, name=None):
            if piece != last:
                if held:
                    yield steps()
                last, held = piece, []
            held.append((ts, elapsed))
    if held:
        yield steps()


def _fold_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The start of each run after all its pieces, which arrive in order."""
    last, start = None, None
    for rows in batches:
        done = []
        for *run, start0, times, leaves in rows[[*RUN, "start0", "ts", "leaves"]].itertuples(index=False, name=None):
            if run != last:
                if last:
                    done.append((*last, start))
                last, start = run, start0
            start = start_after(start, list(zip(times, leaves))[::-1])
        yield pd.DataFrame(done, columns=[*RUN, "start"])
    if last:
        yield pd.DataFrame([(*last, start)], columns=[*RUN, "start"])


def jtl_duration(samples: DataFrame) -> DataFrame:
    """Result-file duration per run in whole seconds: ``(end - start) div 1000``
    with ``end`` the largest ``ts`` and ``start`` found by a fold in file order
    (file name, then line number): for each row, when ``start > ts`` then
    ``start = ts - elapsed``.

    The first row sets ``start0 = ts - elapsed``. With non-negative elapsed
    times the start never rises, so only rows with ``ts < start0`` can move it;
    just those rows (usually none) are folded. A run with a negative elapsed time folds all
    of its rows. Files are folded in pieces of ``PIECE_LINES`` lines, each summarised by a
    task of its own; only the summaries meet.
    """
    per_run = samples.groupBy(*RUN).agg(
        F.min(F.struct("file_name", "line_no", "ts_ms", "elapsed")).alias("first"),
        F.max("ts_ms").alias("end_ms"),
        F.min("elapsed").alias("min_elapsed"),
    ).select(*RUN, (F.col("first.ts_ms") - F.col("first.elapsed")).alias("start0"), "end_ms", "min_elapsed")

    per_run = materialize(per_run)
    candidates = samples.join(per_run.select(*RUN, "start0", "min_elapsed"), RUN).where(
        (F.col("ts_ms") < F.col("start0")) | (F.col("min_elapsed") < 0)
    )
    duration = floor_div(F.col("end_ms") - F.col("start"), 1000).alias("duration")
    if candidates.isEmpty():
        return per_run.withColumn("start", F.col("start0")).select(*RUN, duration)
    ship_python_steps()
    run_fields = ", ".join(f"{c} string" for c in RUN)
    pieces = (
        candidates.select(*RUN, "file_name", F.expr(f"line_no div {PIECE_LINES}").alias("piece"), "line_no", "ts_ms", "elapsed")
        .repartition(*PIECE)
        .sortWithinPartitions(*PIECE, "line_no")
        .mapInPandas(_summarise_pieces, f"{run_fields}, file_name string, piece long, ts array<long>, leaves array<long>")
    )
    folded = (
        pieces.join(per_run.select(*RUN, "start0"), RUN)
        .repartition(*RUN)
        .sortWithinPartitions(*PIECE)
        .mapInPandas(_fold_pieces, f"{run_fields}, start long")
    )
    return (
        per_run.join(folded, RUN, "left")
        .withColumn("start", F.coalesce(F.col("start"), F.col("start0")))
        .select(*RUN, duration)
    )


def jtl_totals(summary: DataFrame, duration: DataFrame) -> DataFrame:
    """Per run: ok and ko over its labels, throughput of successful samples per
    second (2 places, null for a zero duration) and error rate in percent."""
    sums = summary.groupBy(*RUN).agg(F.sum("ok").alias("ok"), F.sum("ko").alias("ko"))
    return sums.join(duration, RUN, "left").select(
        *RUN,
        F.col("ok").cast("long").alias("ok"), F.col("ko").cast("long").alias("ko"), "duration",
        half_up(F.col("ok"), F.col("duration"), 2).alias("throughput"),
        half_up(F.col("ko") * 100, F.col("ok") + F.col("ko"), 2).alias("error_rate"),
    )


def default_checks(
    totals: DataFrame,
    summary: DataFrame,
    tp: int = DEFAULT_THROUGHPUT,
    rt: int = DEFAULT_RESPONSE_TIME,
    er: int = DEFAULT_ERROR_RATE,
) -> DataFrame:
    """Default limits per run: throughput below ``tp`` fails (a missing
    throughput fails too), an error rate above ``er`` fails, and each label's
    p95 above ``rt`` fails. A run gives 2 + labels rows."""
    run_checks = totals.select(
        *RUN,
        F.inline(F.array(
            F.struct(F.lit("throughput").alias("target"), F.lit("all").alias("scope"),
                     F.col("throughput").alias("value"), F.lit(tp).cast("long").alias("threshold"),
                     F.lit("req/s").alias("metric"),
                     F.coalesce(F.col("throughput") < tp, F.lit(True)).alias("failed")),
            F.struct(F.lit("error_rate").alias("target"), F.lit("all").alias("scope"),
                     F.col("error_rate").alias("value"), F.lit(er).cast("long").alias("threshold"),
                     F.lit("%").alias("metric"),
                     F.coalesce(F.col("error_rate") > er, F.lit(False)).alias("failed")),
        )),
    )
    label_checks = summary.select(
        *RUN, F.lit("response_time").alias("target"), F.col("label").alias("scope"),
        F.col("p95").cast("double").alias("value"), F.lit(rt).cast("long").alias("threshold"),
        F.lit("ms").alias("metric"), F.coalesce(F.col("p95") > rt, F.lit(False)).alias("failed"),
    )
    return run_checks.unionByName(label_checks).select(
        *RUN, "target", "scope", "value", "threshold", "metric",
        F.when(F.col("failed"), F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("status"),
    )
