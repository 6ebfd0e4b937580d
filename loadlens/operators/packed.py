"""Samples packed per series and ten minutes, and the exact figures of their buckets.

Rollups need every latency but no other text of a sample. So the samples of a series that
lie together become one row with arrays, which makes moving and storing them several times
smaller. Packed rows of the same series and span simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.functions.numeric import PERCENTILE_GUARD
from loadlens.session import ship_python_steps

VALUES = {"second": T.IntegerType(), "latency": T.LongType(), "code_class": T.IntegerType()}
PACK_ROWS = 300_000  # samples that a task looks at together
SLICE_SPANS = 1_000  # spans whose figures are made together
TEXT_END, NO_TEXT = b"\xff\0\xff", b"\xff\0\xfe"  # no UTF-8 text holds these, and hardly any broken one
FIGURES = ["total", "s_other", "s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "min", "max"]


def pack(rows: DataFrame) -> DataFrame:
    """One row for all ``rows`` near each other that differ only in ``VALUES``, which become arrays.

    The texts of a row travel to Python as one value, since every column of a sample costs time there.
    """
    keys = [c for c in rows.columns if c not in VALUES]
    texts = [c for c in keys if rows.schema[c].dataType == T.StringType()]
    others = [c for c in keys if c not in texts]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACK_ROWS:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(held).group_by(["texts", *others], use_threads=False).aggregate([(v, "list") for v in VALUES])
        parts = [joined.split(TEXT_END)[:-1] for joined in groups["texts"].to_pylist()]
        columns = {c: groups[c] for c in others} | {v: groups[f"{v}_list"] for v in VALUES}
        for c, column in zip(texts, zip(*parts)):
            given = pa.array([None if text == NO_TEXT else text for text in column], pa.binary())
            columns[c] = given.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
        return pa.table({c: columns[c] for c in [*keys, *VALUES]}).to_batches()

    ship_python_steps()
    arrays = [T.StructField(name, T.ArrayType(kind)) for name, kind in VALUES.items()]
    joined = F.concat(*[part for c in texts for part in (F.coalesce(F.col(c).cast("binary"), F.lit(NO_TEXT)), F.lit(TEXT_END))])
    return rows.select(joined.alias("texts"), *others, *VALUES).mapInArrow(gather, T.StructType([*(rows.schema[k] for k in keys), *arrays]))


def bucket_figures(packed: DataFrame, keys: list[str], grains: dict[str, int], span: int, percentiles: dict[str, float]) -> DataFrame:
    """The figures of every bucket of each grain, from all samples of its span of ``span`` seconds.

    Per ``keys``, ``grain`` and ``end`` (seconds after the span's start): counts, also by code
    class, extremes and truncated linear percentiles.
    """

    def figures(spans: pa.Array) -> pa.Array:
        slices = [spans.slice(at, SLICE_SPANS) for at in range(0, len(spans), SLICE_SPANS)]
        return pa.concat_arrays([span_figures(s, grains, span, percentiles) for s in slices])

    ship_python_steps()
    names = ["end", *FIGURES, *percentiles]
    kind = f"array<struct<grain: string, {', '.join(f'{n}: long' for n in names)}>>"
    whole = packed.groupBy(*keys).agg(F.collect_list(F.struct(*VALUES)).alias("parts"))
    return whole.select(*keys, F.inline(F.arrow_udf(figures, kind)("parts")))


def span_figures(spans: pa.Array, grains: dict[str, int], span: int, percentiles: dict[str, float]) -> pa.Array:
    """For each span, given as a list of packed parts, the list of its buckets' figures."""
    parts = spans.flatten().flatten()
    owner = np.repeat(pc.list_parent_indices(spans).to_numpy(), pc.list_value_length(parts[0]).to_numpy())
    second, latency, code = (part.flatten().to_numpy() for part in parts)
    latencies, rank = np.unique(latency, return_inverse=True)
    value = rank * 6 + code
    found = []
    for grain, seconds in grains.items():
        # One sort by bucket, latency and code class; all figures follow from positions in it.
        bucket = owner.astype(np.int64) * (span // seconds) + second // seconds
        ordered = np.sort(bucket * (len(latencies) * 6) + value)
        bucket, value_of = np.divmod(ordered, len(latencies) * 6)
        ordered_latency = latencies[value_of // 6]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        n = np.diff(first, append=len(bucket))
        counts = np.bincount(np.repeat(np.arange(len(n)), n) * 6 + value_of % 6, minlength=len(n) * 6).reshape(-1, 6)
        columns = [n, *counts.T, ordered_latency[first], ordered_latency[first + n - 1]]
        for share in percentiles.values():
            position = share * (n - 1)
            below = np.floor(position).astype(np.int64)
            low, high = ordered_latency[first + below], ordered_latency[first + np.minimum(below + 1, n - 1)]
            columns.append(np.floor(low + (high - low) * (position - below) + PERCENTILE_GUARD).astype(np.int64))
        of_span, place = np.divmod(bucket[first], span // seconds)
        found.append((grain, of_span, [(place + 1) * seconds, *columns]))
    of_span = np.concatenate([f[1] for f in found])
    order = np.argsort(of_span, kind="stable")
    labels = pa.array(list(grains)).take(pa.array(np.repeat(np.arange(len(found)), [len(f[1]) for f in found])[order]))
    numbers = [pa.array(np.concatenate(column)[order]) for column in zip(*(f[2] for f in found))]
    rows = pa.StructArray.from_arrays([labels, *numbers], ["grain", "end", *FIGURES, *percentiles])
    offsets = np.searchsorted(of_span[order], np.arange(len(spans) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows)
