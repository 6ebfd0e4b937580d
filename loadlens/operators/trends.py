"""Runs compared with the ones before them: real slowdowns, and errors that come and go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens import RUN
from loadlens.functions.numeric import trunc_pct
from loadlens.operators.percentiles import percentiles_from_counts

REQUEST = ["request_name", "method"]


def not_audit() -> Column:
    return ~F.col("build_id").contains(F.concat(F.lit("audit_"), F.col("simulation"), F.lit("_")))


def confirm_regressions(histogram: DataFrame, least_z: float = 3.0) -> DataFrame:
    """Rank-sum test (Mann-Whitney) of each request's latencies against the previous run's.

    ``histogram`` counts samples (``cnt``) per run, request, method and ``response_time``.
    ``slower_share`` is how often a latency of this run exceeds one of the previous run, ties
    counting half; ``z`` how far that is from chance, null when all latencies are equal. Both
    runs are merged latency by latency, so the work follows the distinct latencies, not the
    pairs of samples. Audit builds are left out.
    """
    timed = (
        histogram.where(F.col("response_time").isNotNull() & not_audit())
        .groupBy(*RUN, *REQUEST, "response_time")
        .agg(F.sum("cnt").alias("cnt"), F.min("first_ts").alias("first_ts"))
    )
    order = Window.partitionBy("simulation", "env", "test_type").orderBy("started", "build_id")
    runs = timed.groupBy(*RUN).agg(F.min("first_ts").alias("started")).select(
        *RUN, F.lag("build_id").over(order).alias("previous_build_id"), F.lead("build_id").over(order).alias("next_build_id")
    )
    pct95 = percentiles_from_counts(timed, [*RUN, *REQUEST], "response_time", "cnt", [0.95]).select(
        *RUN, *REQUEST, trunc_pct(F.col("p")[0]).alias("pct95")
    )

    # Each run's counts stand once for itself and once, as "before", for the next run.
    roles = F.explode(F.array(
        F.struct(F.col("build_id").alias("of"), F.col("cnt").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next_build_id").alias("of"), F.lit(0).cast("long").alias("now"), F.col("cnt").alias("before")),
    )).alias("role")
    key = ["simulation", "env", "test_type", "of", *REQUEST]
    merged = (
        timed.join(runs, RUN)
        .select("simulation", "env", "test_type", *REQUEST, "response_time", roles)
        .select("simulation", "env", "test_type", *REQUEST, "response_time", "role.*")
        .where(F.col("of").isNotNull())
        .groupBy(*key, "response_time")
        .agg(F.sum("now").cast("double").alias("now"), F.sum("before").cast("double").alias("before"))
    )
    lower = Window.partitionBy(*key).orderBy("response_time").rowsBetween(Window.unboundedPreceding, -1)
    tied = F.col("now") + F.col("before")
    below = F.coalesce(F.sum("before").over(lower), F.lit(0.0))
    n, m = F.col("n"), F.col("m")
    spread = F.sqrt(n * m / 12 * (n + m + 1 - F.col("ties") / ((n + m) * (n + m - 1))))
    z = F.when(F.col("distinct") > 1, (F.col("u") - n * m / 2) / spread)
    tested = (
        merged.withColumn("greater", F.col("now") * (below + F.col("before") / 2))
        .groupBy(*key)
        .agg(
            F.sum("now").alias("n"), F.sum("before").alias("m"), F.sum("greater").alias("u"),
            F.sum(tied * tied * tied - tied).alias("ties"), F.count("*").alias("distinct"),
        )
        .where((n > 0) & (m > 0))
        .withColumnRenamed("of", "build_id")
        .join(runs.drop("next_build_id"), RUN)
    )
    before = pct95.withColumnsRenamed({"build_id": "previous_build_id", "pct95": "previous_pct95"})
    return (
        tested.join(pct95, [*RUN, *REQUEST])
        .join(before, ["simulation", "env", "test_type", "previous_build_id", *REQUEST])
        .select(
            *RUN, *REQUEST, "previous_build_id", "pct95", "previous_pct95", (F.col("u") / (n * m)).alias("slower_share"),
            z.alias("z"), F.coalesce(z > least_z, F.lit(False)).alias("confirmed"),
        )
    )


def error_changes(run_starts: DataFrame, error_groups: DataFrame) -> DataFrame:
    """Errors of each run and of the one before it in the same environment, with their counts
    and ``state``: ``new``, ``known``, ``returned`` or ``gone``.

    ``run_starts`` holds every run with its ``run_start``; runs without errors are runs too.
    Audit builds are left out.
    """
    order = Window.partitionBy("simulation", "env").orderBy("run_start", "build_id", "test_type")
    runs = run_starts.where(not_audit()).select(
        *RUN, F.row_number().over(order).alias("place"), F.lag("build_id").over(order).alias("previous_build_id")
    )
    key = ["simulation", "env", "error_key"]
    seen = error_groups.join(runs, RUN).groupBy(*key, "place").agg(F.sum("error_count").alias("n"), F.min("build_id").alias("build_id"))
    first = seen.groupBy(*key).agg(F.min(F.struct("place", "build_id")).alias("first"))
    zero = F.lit(0).cast("long")
    # An error counts in its own run and, as the previous count, in the next one.
    roles = F.inline(F.array(
        F.struct(F.col("place").alias("at"), F.col("n").alias("error_count"), zero.alias("previous_count")),
        F.struct((F.col("place") + 1).alias("at"), zero.alias("error_count"), F.col("n").alias("previous_count")),
    ))
    either = seen.select(*key, roles).groupBy(*key, F.col("at").alias("place")).agg(
        F.sum("error_count").alias("error_count"), F.sum("previous_count").alias("previous_count")
    )
    state = (
        F.when(F.col("error_count") == 0, "gone")
        .when(F.col("previous_count") > 0, "known")
        .when(F.col("first.place") < F.col("place"), "returned")
        .otherwise("new")
    )
    return (
        either.join(runs.where(F.col("place") > 1), ["simulation", "env", "place"])
        .join(first, key)
        .select(*RUN, "error_key", state.alias("state"), "error_count", "previous_count", "previous_build_id", F.col("first.build_id").alias("first_build_id"))
    )
