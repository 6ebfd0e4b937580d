"""Run summaries: latency, outcome and throughput per request and per run.

The raw samples are the only large input. They are first reduced to a
latency histogram (one row per run, request, method, latency, outcome and
code class, with a count), with map-side partial aggregation. Keying that
shuffle by the latency as well spreads a single huge run over many tasks,
and every later figure (counts, mean, exact percentiles, the run's first and
last sample) is computed from the histogram, which holds at most one row
per distinct millisecond value per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import floor_div, half_up, trunc_pct
from loadlens.functions.status import class_counts, summary_code_class

REQUEST_KEY = RUN + ["request_name", "method"]
PERCENTILES = [50, 75, 90, 95, 99]
PCT_COLS = [f"pct{p}" for p in PERCENTILES]

SUMMARY_COLUMNS = RUN + [
    "request_name", "method", "is_total", "users", "duration", "total", "ok", "ko",
    "s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "s_other", "min", "max", "mean", "throughput",
] + PCT_COLS

# Status kinds in the histogram: exact "OK", exact "KO", anything else.
_OK, _KO, _OTHER = 1, 2, 0


def _status_kind(status: Column) -> Column:
    return F.when(status == F.lit("OK"), F.lit(_OK)).when(status == F.lit("KO"), F.lit(_KO)).otherwise(F.lit(_OTHER))


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return floor_div(F.unix_micros(ts), 1_000_000)


def request_catalog(samples: DataFrame) -> DataFrame:
    """Distinct (run, request, method) among all samples, compared exactly."""
    return samples.select(*REQUEST_KEY).distinct()


def latency_histogram(samples: DataFrame) -> DataFrame:
    """Samples counted per run, request, method, latency, status kind and code
    class, with the earliest and latest ``ts``. Samples without a latency form
    their own groups (latency null): summaries leave them out, but they still
    count for the run's earliest sample time."""
    return (
        samples.select(
            *REQUEST_KEY, "response_time", "ts",
            _status_kind(F.col("status")).alias("kind"),
            summary_code_class(F.col("status_code")).alias("code_class"),
        )
        .groupBy(*REQUEST_KEY, "response_time", "kind", "code_class")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def with_latency(hist: DataFrame) -> DataFrame:
    return hist.where(F.col("response_time").isNotNull())


def run_start(hist: DataFrame) -> DataFrame:
    """Earliest sample time of each run, samples without a latency included."""
    return hist.groupBy(*RUN).agg(F.min("first_ts").alias("run_start"))


def _duration(first: Column, last_ts: Column) -> Column:
    """Seconds from the start of the first request to the last sample:
    ``s(last) - (s(first.ts) - first.response_time div 1000)``."""
    first_rt = -first["neg_rt"]
    return epoch_second(last_ts) - (epoch_second(first["ts"]) - floor_div(first_rt, 1000))


def run_duration(samples: DataFrame) -> DataFrame:
    """Duration in whole seconds per run, over samples with a latency. The first
    sample is the earliest; on a tie, the one with the largest latency."""
    return (
        samples.where(F.col("response_time").isNotNull())
        .groupBy(*RUN)
        .agg(
            F.min(F.struct(F.col("ts").alias("ts"), (-F.col("response_time")).alias("neg_rt"))).alias("first"),
            F.max("ts").alias("last_ts"),
        )
        .select(*RUN, _duration(F.col("first"), F.col("last_ts")).alias("duration"))
    )


def concurrent_users(user_samples: DataFrame) -> DataFrame:
    """Configured concurrency per run: the sum over generators of each one's
    highest ``user_count`` (a generator with only nulls adds 0)."""
    per_generator = user_samples.groupBy(*RUN, "lg_id").agg(F.max("user_count").alias("peak"))
    return per_generator.groupBy(*RUN).agg(F.coalesce(F.sum("peak"), F.lit(0)).cast("long").alias("users"))


def _finish(agg: DataFrame, users: DataFrame, pcts: list[Column]) -> DataFrame:
    """Turn grouping-set rows into summary rows: total-row labels, the run's
    duration spread to its request rows, users, mean and throughput."""
    run_window = Window.partitionBy(*RUN)
    is_total = F.col("gid") > 0
    out = (
        agg.withColumn("is_total", is_total)
        .withColumn("request_name", F.when(is_total, F.lit("All")).otherwise(F.col("request_name")))
        .withColumn("method", F.when(is_total, F.lit("All")).otherwise(F.col("method")))
        .withColumn(
            "duration",
            F.max(F.when(is_total, _duration(F.col("first"), F.col("last_ts")))).over(run_window),
        )
        .join(users, RUN, "left")
        .withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("long"))
        .withColumn("mean", half_up(F.col("lat_sum"), F.col("total"), 2))
        .withColumn("throughput", half_up(F.col("total"), F.col("duration"), 3))
    )
    for name, expr in zip(PCT_COLS, pcts):
        out = out.withColumn(name, expr)
    return out.select(*SUMMARY_COLUMNS)


def _grouping_sets(df: DataFrame, *aggs: Column) -> DataFrame:
    return df.groupingSets([REQUEST_KEY, RUN], *REQUEST_KEY).agg(F.grouping_id().alias("gid"), *aggs)


def summarise_histogram(hist: DataFrame, users: DataFrame) -> DataFrame:
    """Summary rows from a latency histogram: one per request and method plus
    one total row per run (``All``/``All``, ``is_total`` true) whose
    percentiles come from all of the run's latencies."""
    cnt, kind = F.col("cnt"), F.col("kind")
    agg = _grouping_sets(
        with_latency(hist),
        F.sum(cnt).alias("total"),
        F.coalesce(F.sum(F.when(kind == _OK, cnt)), F.lit(0)).alias("ok"),
        F.coalesce(F.sum(F.when(kind == _KO, cnt)), F.lit(0)).alias("ko"),
        *class_counts(F.col("code_class"), cnt),
        F.min("response_time").alias("min"),
        F.max("response_time").alias("max"),
        F.sum(F.col("response_time") * cnt).alias("lat_sum"),
        F.percentile("response_time", [p / 100 for p in PERCENTILES], cnt).alias("p"),
        F.min(F.struct(F.col("first_ts").alias("ts"), (-F.col("response_time")).alias("neg_rt"))).alias("first"),
        F.max("last_ts").alias("last_ts"),
    )
    return _finish(agg, users, [trunc_pct(F.col("p")[i]) for i in range(len(PERCENTILES))])


def summarise_runs(samples: DataFrame, user_samples: DataFrame) -> DataFrame:
    """Latency, outcome and throughput figures per run, request and method,
    plus one total row per run.

    ``total`` counts samples with a latency; ``ok``/``ko`` count the exact
    statuses ``OK``/``KO``; percentiles interpolate linearly and truncate;
    throughput divides by the whole run's duration.
    """
    return summarise_histogram(latency_histogram(samples), concurrent_users(user_samples))


def approx_summarise_runs(samples: DataFrame, user_samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``summarise_runs`` with mergeable quantile sketches in place of exact
    percentiles: rank error at most ``n / accuracy``, every other column exact.
    One pass over the raw samples with partial aggregation of the sketches."""
    rt, kind = F.col("response_time"), _status_kind(F.col("status"))
    base = samples.where(rt.isNotNull()).withColumn("code_class", summary_code_class(F.col("status_code")))
    agg = _grouping_sets(
        base,
        F.count(F.lit(1)).alias("total"),
        F.count_if(kind == _OK).alias("ok"),
        F.count_if(kind == _KO).alias("ko"),
        *class_counts(F.col("code_class")),
        F.min(rt).alias("min"),
        F.max(rt).alias("max"),
        F.sum(rt).alias("lat_sum"),
        F.percentile_approx(rt, [p / 100 for p in PERCENTILES], accuracy).alias("p"),
        F.min(F.struct(F.col("ts").alias("ts"), (-rt).alias("neg_rt"))).alias("first"),
        F.max("ts").alias("last_ts"),
    )
    return _finish(agg, concurrent_users(user_samples), [F.col("p")[i].cast("long") for i in range(len(PERCENTILES))])


def run_aggregate(hist: DataFrame, summary: DataFrame, double_count: bool = False) -> DataFrame:
    """Whole-run figures for run-scope SLA rules.

    Latency figures use every latency of the run with nearest-rank
    percentiles (1-based position ``max(1, floor(n*P/100 + 0.5))``), found by a
    running count over the run's latency histogram. ``total``, ``ko`` and
    ``throughput`` add up the request rows of the summary (never its total
    row, which would count everything twice). ``double_count=True`` adds the
    total row as well, reproducing figures of tools that summed every stored
    row.
    """
    per_value = with_latency(hist).groupBy(*RUN, "response_time").agg(F.sum("cnt").alias("cnt"))
    ordered = Window.partitionBy(*RUN).orderBy("response_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("cum", F.sum("cnt").over(ordered)).withColumn(
        "n", F.sum("cnt").over(Window.partitionBy(*RUN))
    )

    def rank_of(p: int) -> Column:
        return F.greatest(F.lit(1), floor_div(F.col("n") * (2 * p) + 100, 200))

    latency = ranked.groupBy(*RUN).agg(
        F.min("response_time").alias("min"),
        F.max("response_time").alias("max"),
        half_up(F.sum(F.col("response_time") * F.col("cnt")), F.first("n"), 0).cast("long").alias("mean"),
        *[F.min(F.when(F.col("cum") >= rank_of(p), F.col("response_time"))).alias(f"pct{p}") for p in PERCENTILES],
    )
    totals = (
        (summary if double_count else summary.where(~F.col("is_total")))
        .groupBy(*RUN)
        .agg(
            F.sum("total").alias("total"),
            F.sum("ko").alias("ko"),
            F.sum(F.round(F.col("throughput") * 1000).cast("long")).alias("tp_milli"),
        )
    )
    return latency.join(totals, RUN, "left").select(
        *RUN, "min", "max", "mean", *PCT_COLS,
        F.col("total").cast("long").alias("total"),
        F.col("ko").cast("long").alias("ko"),
        half_up(F.col("tp_milli"), 1000, 2).alias("throughput"),
        half_up(F.col("ko") * 100, F.col("total"), 2).alias("error_rate"),
    )
