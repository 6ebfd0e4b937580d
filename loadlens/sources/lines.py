"""Raw text files (result files, error logs) read as numbered lines.

Line numbers are exact and computed without sending a whole file to one
task: each split's lines get their position inside the split, the splits of
a file are counted and offset by a running sum over that small table, and
the offsets are joined back. A file can be split across any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens import RUN

ERROR_GROUP_FIELDS = T.StructType([
    T.StructField("Request name", T.StringType()),
    T.StructField("Method", T.StringType()),
    T.StructField("Request headers", T.StringType()),
    T.StructField("Response code", T.StringType()),
    T.StructField("Request URL", T.StringType()),
    T.StructField("Error_message", T.ArrayType(T.StringType())),
    T.StructField("Request_params", T.ArrayType(T.StringType())),
    T.StructField("Response", T.ArrayType(T.StringType())),
    T.StructField("Error count", T.LongType()),
])


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of the text files at ``paths`` as ``(line_id, file_name,
    line_no, line)``; ``line_no`` is 1-based within its file and ``line_id`` is
    unique across the files read."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return raw.join(offsets.select("file_name", "block", "offset", "first_pos"), ["file_name", "block"]).select(
        F.col("pos").alias("line_id"), "file_name",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line",
    )


def tag_lines(lines: DataFrame, simulation: str, env: str, test_type: str, build_id: str, lg_id: str) -> DataFrame:
    """Attach the run and generator that wrote the files, giving the shape of
    the ``jtl_lines`` and ``error_lines`` tables."""
    tags = dict(zip(RUN + ["lg_id"], [simulation, env, test_type, build_id, lg_id]))
    return lines.select("line_id", *[F.lit(v).alias(k) for k, v in tags.items()], "file_name", "line_no", "line")


def read_generator_documents(spark: SparkSession, path: str) -> DataFrame:
    """Error groups of JSON documents, one per generator, that lie in folders named after
    their run and generator (``simulation=.../env=.../.../lg_id=...``)."""
    folders = [*RUN, "lg_id"]
    schema = ", ".join(f"{c} string" for c in ["value", *folders])
    docs = spark.read.schema(schema).text(path, wholetext=True)
    return _groups_of(docs, folders)


def read_error_groups(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Per-generator error groups stored as one JSON object per file, keyed by
    error key. Each file is one JSON document, so it is read whole; files are
    read in parallel. Returns one row per file and key with the file as
    ``source`` (its order decides which generator's details win a merge)."""
    docs = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("source"), "value")
    return _groups_of(docs, ["source"])


def _groups_of(docs: DataFrame, keys: list[str]) -> DataFrame:
    groups = F.from_json("value", T.MapType(T.StringType(), ERROR_GROUP_FIELDS))
    return docs.select(*keys, F.explode(groups).alias("error_key", "g")).select(
        *keys, "error_key",
        F.col("g.`Request name`").alias("request_name"), F.col("g.Method").alias("method"),
        F.col("g.`Request headers`").alias("headers"), F.col("g.`Response code`").alias("response_code"),
        F.col("g.`Request URL`").alias("url"), F.col("g.`Error count`").alias("error_count"),
        F.col("g.Response").alias("responses"), F.col("g.Request_params").alias("params"),
        F.col("g.Error_message").alias("messages"),
    )
