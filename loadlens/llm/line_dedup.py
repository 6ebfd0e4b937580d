"""Lines that repeat across documents.

Lines are compared by their hashes, which are range-partitioned with document and
position as further sort keys: a line that fills a third of the corpus runs over
many partitions. Each partition streams its sorted run and keeps a line's first
occurrence in each document; counts and last documents of these then meet. The result is a bitmap per document of the
lines to drop, not text; only words of 64 lines that have a set bit are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.frames import lower_ascii, whole_row
from loadlens.session import materialize

BLANKS = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return lower_ascii(F.trim(line, F.lit(BLANKS)))


def drop_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``id, text_hash, n_dropped, dropped``: for each document that loses lines, a map from
    ``position div 64`` to the 64 bits of those lines.

    A line is judged by its key: stripped of white space at both ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters that occur in at least ``min_docs``
    documents lose all their lines but those in the document with the largest id.
    Repeated rows (same id and text) are one document and share a bitmap. A null id is
    smaller than any other.
    """
    rows = docs.select(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"), lines_of(docs[text_col]).alias("lines")
    )
    keys = rows.select("id", "text_hash", F.posexplode("lines").alias("position", "line")).select(
        "id", "text_hash", "position", line_key(F.col("line")).alias("key")
    )
    lines = keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.hash("key").alias("check"), "id", "text_hash", "position"
    )
    lines = materialize(lines)
    ranges = lines.repartitionByRange("hash", "check", "id").withColumn("range", F.spark_partition_id())
    in_order = Window.partitionBy("range").orderBy("hash", "check", "id", "position")
    here = F.struct("hash", "check", "id")
    firsts = ranges.select("hash", "check", "id", (~here.eqNullSafe(F.lag(here).over(in_order))).alias("first"))
    repeated = materialize(  # a table of its own, so that Spark can split the join below at a frequent line
        firsts.where("first")
        .groupBy("hash", "check")
        .agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        .where(F.col("n_docs") >= min_docs)
    )
    lost = lines.join(repeated, ["hash", "check"]).where(~F.col("id").eqNullSafe(F.col("last_id")))
    words = lost.groupBy("id", "text_hash", F.expr("position div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")
    )
    return words.groupBy("id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"),
    )


def _dropped_bit(position: Column) -> Column:
    word = F.try_element_at("dropped", F.floor(position / 64))
    return F.getbit(word, position % 64)


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """All rows and columns of ``docs`` as ``row`` with ``n_lines`` (before), ``n_dropped``
    and ``kept_text``, the remaining lines joined again."""
    bitmaps = drop_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(whole_row(docs).alias("row"))
    text, row_id = F.col("row").getField(text_col), F.col("row").getField(id_col)
    joined = rows.join(
        bitmaps,
        row_id.eqNullSafe(bitmaps["id"]) & (F.xxhash64(text) == bitmaps["text_hash"]),
        "left",
    )
    kept = F.filter(lines_of(text), lambda _, at: F.coalesce(_dropped_bit(at), F.lit(0)) == 0)
    return joined.select(
        "row",
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("n_dropped").isNull(), F.coalesce(text, F.lit("")))
        .otherwise(F.array_join(kept, "\n"))
        .alias("kept_text"),
    )
