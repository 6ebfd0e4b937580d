"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a cap: a multiple of its own size. Weights share out
the whole; a source above its cap is held at it and its excess goes to the others by
weight, until none is above. Documents are then repeated as whole texts, and the
fraction that remains is filled with further documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.frames import whole_row

NOT_BLANK = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(NOT_BLANK)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size.

    Sources in code point order, null last, take the weights in turn. A source is held
    at its cap when its cap per weight is at most the water level: what is left for it
    and all sources with a higher cap per weight, divided by their weights. The sort is
    over one row per source, never over documents.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.select(
        "source",
        "source_size",
        F.get(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    whole = Window.partitionBy(F.lit(0))
    fills = whole.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    here_on = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(here_on)
    levels = ranked.withColumn("level", level).withColumn("full", F.col("cap") / F.col("weight") <= F.col("level"))
    water = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return levels.select(
        "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * water).alias("target")
    )


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """All rows of ``docs`` as ``row`` with ``size`` in words, ``source_size, target`` of its
    source, and ``copies``, how often the mix takes the text.

    A source whose target is r times its size takes every document floor(r) times, and
    once more those that come first in an order drawn by ``seed``, until their sizes fill
    the rest. That order is kept in buckets, so no task sorts a whole source. Documents
    are told apart by id and text, so reruns agree; repeated rows stand next to each
    other. A null source is a source of its own; empty texts have size 0.
    """
    rows = docs.select(
        whole_row(docs).alias("row"),
        docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)).alias("draw"),
    ).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    shares = targets(sources, weights, max_epochs).withColumnRenamed("source", "of_source")
    plan = starts.join(shares, starts["source"].eqNullSafe(shares["of_source"])).select(
        F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), "start", "source_size", "target"
    )
    placed = rows.join(
        plan, rows["source"].eqNullSafe(plan["of_source"]) & (rows["bucket"] == plan["of_bucket"])
    )
    run = Window.partitionBy("source", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    middle = F.col("start") + F.coalesce(F.sum("size").over(run), F.lit(0)) + F.col("size") / 2
    extra = middle < (ratio - F.floor(ratio)) * F.col("source_size")
    return placed.select(
        "row", "size", "source_size", "target", (F.floor(ratio) + extra.cast("long")).alias("copies")
    )
