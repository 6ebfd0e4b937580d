"""Time rollups of request samples and user gauges.

A bucket of grain ``g`` seconds is ``[k*g, (k+1)*g)`` of epoch time and is
labelled by its right edge, so a sample at exactly :05 belongs to the 5 s
bucket ending :10. Only buckets that hold rows appear.

All grains come from the raw samples in one job, and no percentile is ever
derived from a finer grain's percentiles. Every grain's buckets lie within one
ten-minute span, so the samples are packed and shuffled once, by series and span, and
all figures of a span are made together (``loadlens.operators.packed``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import floor_div
from loadlens.functions.status import class_counts, rollup_code_class, rollup_outcome, sampler_type
from loadlens.operators.packed import bucket_figures, pack

# Rollup resolutions: label and length in seconds.
GRAINS = {"1s": 1, "5s": 5, "30s": 30, "1m": 60, "5m": 300, "10m": 600}
LIVE_GRAINS = ["1s", "5s", "30s"]

ROLLUP_KEY = RUN + ["lg_id", "grain", "bucket_end", "request_name", "method", "status"]
REQUEST_ROLLUP_COLUMNS = RUN + [
    "lg_id", "grain", "bucket_end", "request_name", "method", "sampler_type", "status", "total",
    "s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "s_other", "min", "max", "median", "pct90", "pct95", "pct99",
]
USER_ROLLUP_COLUMNS = RUN + ["lg_id", "grain", "bucket_end", "active"]
SERIES = RUN + ["lg_id", "request_name", "method", "status"]
SPAN_SECONDS = 600  # a multiple of every grain
TASK_SAMPLES = 2_000_000  # whose rollups one task makes, about
ROLLUP_PERCENTILES = {"median": 0.5, "pct90": 0.9, "pct95": 0.95, "pct99": 0.99}


def bucket_end(ts: Column, seconds: Column | int) -> Column:
    """Right edge of the left-closed bucket of ``seconds`` holding ``ts``."""
    span = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("long") * 1_000_000
    return F.timestamp_micros((floor_div(F.unix_micros(ts), span) + 1) * span)


def _lengths(grains: list[str]) -> dict[str, int]:
    unknown = [g for g in grains if g not in GRAINS]
    if unknown:
        raise ValueError(f"unknown grains {unknown}; expected some of {list(GRAINS)}")
    return {g: GRAINS[g] for g in grains}


def _with_grains(df: DataFrame, grains: list[str]) -> DataFrame:
    choices = F.array(*[F.struct(F.lit(g).alias("grain"), F.lit(n).alias("seconds")) for g, n in _lengths(grains).items()])
    return (
        df.withColumn("_grain", F.explode(choices))
        .withColumn("grain", F.col("_grain.grain"))
        .withColumn("bucket_end", bucket_end(F.col("ts"), F.col("_grain.seconds")))
        .drop("_grain")
    )


def prepare_samples(samples: DataFrame) -> DataFrame:
    """Rollup view of a sample: outcome, latency with null as 0, code class."""
    return samples.select(
        *RUN, "lg_id", "ts", "request_name", "method",
        rollup_outcome(F.col("status")).alias("status"),
        F.coalesce(F.col("response_time"), F.lit(0)).alias("latency"),
        rollup_code_class(F.col("status_code")).alias("code_class"),
    )


def rollup_aggregates(percentiles: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"),
        *class_counts(F.col("code_class")),
        F.min("latency").alias("min"),
        F.max("latency").alias("max"),
        percentiles.alias("p"),
    ]


def finish_request_rollup(agg: DataFrame) -> DataFrame:
    return agg.select(
        *[c for c in REQUEST_ROLLUP_COLUMNS if c not in ROLLUP_PERCENTILES and c != "sampler_type"],
        sampler_type(F.col("method")).alias("sampler_type"),
        *[F.col("p")[i].cast("long").alias(n) for i, n in enumerate(ROLLUP_PERCENTILES)],
    ).select(*REQUEST_ROLLUP_COLUMNS)


def pack_samples(samples: DataFrame) -> DataFrame:
    """Samples packed per series and ten-minute ``span``, labelled like a bucket.

    Packed rows of several batches add up, and give the same rollups as their samples.
    """
    second = F.pmod(floor_div(F.unix_micros("ts"), 1_000_000), F.lit(SPAN_SECONDS))
    return pack(prepare_samples(samples).select(
        *SERIES, bucket_end(F.col("ts"), SPAN_SECONDS).alias("span"),
        F.coalesce(second, F.lit(0)).cast("int").alias("second"), "latency", F.col("code_class").cast("int").alias("code_class"),
    ))


def rollup_packed(packed: DataFrame, n_samples: int, grains: list[str] | None = None) -> DataFrame:
    """Request rollups at ``grains`` (default all six) from rows like those of ``pack_samples``
    that hold ``n_samples`` in all.

    Their number sets the number of tasks, so that no task grows with the input.
    """
    keys = [*SERIES, "span"]
    tasks = max(packed.sparkSession.sparkContext.defaultParallelism, n_samples // TASK_SAMPLES + 1)
    figures = bucket_figures(packed.repartition(tasks, *keys), keys, _lengths(grains or list(GRAINS)), SPAN_SECONDS, ROLLUP_PERCENTILES)
    end = F.timestamp_micros(F.unix_micros("span") + (F.col("end") - SPAN_SECONDS) * 1_000_000)
    return figures.withColumns({"bucket_end": end, "sampler_type": sampler_type(F.col("method"))}).select(*REQUEST_ROLLUP_COLUMNS)


def multi_grain_rollup(samples: DataFrame, grains: list[str] | None = None) -> DataFrame:
    """Request rollups at every grain in ``grains`` (default all six), each
    bucket computed from raw samples: count, status-class counts, min, max and
    truncated linear median/p90/p95/p99 per run, generator, request, method
    and outcome. A null latency counts as 0."""
    return rollup_packed(pack_samples(samples), samples.count(), grains)


def request_rollup(samples: DataFrame, grain: str = "1s") -> DataFrame:
    """Request rollup at one grain."""
    return multi_grain_rollup(samples, [grain])


def approx_request_rollup(samples: DataFrame, grain: str = "1s", accuracy: int = 10000) -> DataFrame:
    """``request_rollup`` with mergeable quantile sketches: each percentile is a
    latency of the bucket whose rank is within ``n / accuracy`` of the exact
    position; counts, min and max stay exact."""
    grained = _with_grains(prepare_samples(samples), [grain])
    agg = grained.groupBy(*ROLLUP_KEY).agg(
        *rollup_aggregates(F.percentile_approx("latency", list(ROLLUP_PERCENTILES.values()), accuracy))
    )
    return finish_request_rollup(agg)


def multi_grain_user_rollup(user_samples: DataFrame, grains: list[str] | None = None) -> DataFrame:
    """Highest ``active`` count per run, generator and bucket; null readings
    are ignored and a bucket of only nulls has no row."""
    readings = user_samples.where(F.col("active").isNotNull()).select(*RUN, "lg_id", "ts", "active")
    grained = _with_grains(readings, grains or list(GRAINS))
    return (
        grained.groupBy(*RUN, "lg_id", "grain", "bucket_end")
        .agg(F.max("active").alias("active"))
        .select(*USER_ROLLUP_COLUMNS)
    )


def readings_by_second(user_samples: DataFrame) -> DataFrame:
    """The highest reading of each generator and whole second; rolls up like the readings."""
    readings = user_samples.where(F.col("active").isNotNull())
    return readings.groupBy(*RUN, "lg_id", F.date_trunc("second", "ts").alias("ts")).agg(F.max("active").alias("active"))


def user_rollup(user_samples: DataFrame, grain: str = "1s") -> DataFrame:
    return multi_grain_user_rollup(user_samples, [grain])
