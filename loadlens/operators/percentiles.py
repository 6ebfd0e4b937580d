"""Exact linear-interpolated percentiles from per-value counts.

Input rows are ``(keys..., value, count)`` with one row per distinct value
of a group. A running count over each group's values (a window ordered by
value) locates the values at ranks ``floor(p*(n-1))`` and the next one, and
the percentile interpolates between them, as the linear definition does.
Everything runs in generated code with ordinary sort, window and hash
aggregation; a group's work is bounded by its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentiles_from_counts(
    counts: DataFrame, keys: list[str], value: str, count: str, percentiles: list[float], *aggs: Column
) -> DataFrame:
    """Group ``counts`` by ``keys`` and return ``aggs`` plus ``p``, an array of
    the interpolated percentiles (doubles) in the order of ``percentiles``."""
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum(count).over(ordered)).withColumn(
        "_n", F.sum(count).over(Window.partitionBy(*keys))
    )
    parts = []
    for i, p in enumerate(percentiles):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(pos)
        parts += [
            F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") > lo + 1, F.col(value))).alias(f"_hi{i}"),
            F.first(pos - lo).alias(f"_fr{i}"),
        ]
    grouped = ranked.groupBy(*keys).agg(*aggs, *parts)
    p = F.array(*[
        F.col(f"_lo{i}") + (F.coalesce(F.col(f"_hi{i}"), F.col(f"_lo{i}")) - F.col(f"_lo{i}")) * F.col(f"_fr{i}")
        for i in range(len(percentiles))
    ])
    helper = [c for i in range(len(percentiles)) for c in (f"_lo{i}", f"_hi{i}", f"_fr{i}")]
    return grouped.withColumn("p", p).drop(*helper)
