"""Live rollups while a test runs.

Each poll packs the new samples per series (gauges: the highest reading per second) and
updates the stored rollups of the ten-minute spans that they fall in, at all grains. Packed
samples add up, so percentiles stay exact and late rows count in their own buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadlens import RUN
from loadlens.operators.rollups import (
    REQUEST_ROLLUP_COLUMNS,
    SPAN_SECONDS,
    USER_ROLLUP_COLUMNS,
    bucket_end,
    multi_grain_user_rollup,
    pack_samples,
    readings_by_second,
    rollup_packed,
)
from loadlens.streaming.store import keep_store, read_store

UNIT = [*RUN, "lg_id", "span"]


def _with_span(rows: DataFrame, ts: Column) -> DataFrame:
    return rows.withColumn("span", bucket_end(ts, SPAN_SECONDS))


def _in_span(rollup: DataFrame) -> DataFrame:
    """The span of a bucket: it ends within or at the end of it."""
    return _with_span(rollup, F.timestamp_micros(F.unix_micros("bucket_end") - 1))


def _rollup_stored(packed: DataFrame) -> DataFrame:
    n_samples = packed.agg(F.sum(F.size("second"))).first()[0] or 0
    return _in_span(rollup_packed(packed, n_samples))


def start_request_rollups(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, **kw) -> StreamingQuery:
    """Keep the request rollups of all grains at ``path`` up to date."""
    same = lambda packed: packed
    return keep_store(stream, path, checkpoint, UNIT, pack_samples, same, _rollup_stored, available_now, **kw)


def start_user_rollups(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, **kw) -> StreamingQuery:
    """Keep the user rollups of all grains at ``path`` up to date."""
    count = lambda readings: _with_span(readings_by_second(readings), F.col("ts"))
    results = lambda readings: _in_span(multi_grain_user_rollup(readings))
    return keep_store(stream, path, checkpoint, UNIT, count, count, results, available_now, **kw)


def _read(spark: SparkSession, path: str, columns: list[str], grains: list[str] | None) -> DataFrame:
    rows = read_store(spark, path, UNIT)
    return (rows.where(F.col("grain").isin(grains)) if grains else rows).select(*columns)


def read_request_rollups(spark: SparkSession, path: str, grains: list[str] | None = None) -> DataFrame:
    """Current request rollups at ``grains`` (default all six), one complete row per bucket."""
    return _read(spark, path, REQUEST_ROLLUP_COLUMNS, grains)


def read_user_rollups(spark: SparkSession, path: str, grains: list[str] | None = None) -> DataFrame:
    """Current user rollups at ``grains`` (default all six)."""
    return _read(spark, path, USER_ROLLUP_COLUMNS, grains)
