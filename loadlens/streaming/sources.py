"""Streaming reads of the raw tables with declared schemas and exactly-once
landing into a raw table partitioned by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadlens.schemas import SAMPLES, USER_SAMPLES

POLL_INTERVAL = "60 seconds"


def read_stream(spark: SparkSession, path: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a declared schema (nothing is
    inferred). ``file_glob`` restricts it to matching file names."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_samples(spark: SparkSession, path: str, file_glob: str | None = None, **kw) -> DataFrame:
    return read_stream(spark, path, SAMPLES, file_glob, **kw)


def stream_user_samples(spark: SparkSession, path: str, file_glob: str | None = None, **kw) -> DataFrame:
    return read_stream(spark, path, USER_SAMPLES, file_glob, **kw)


def trigger_options(available_now: bool, interval: str = POLL_INTERVAL) -> dict:
    """Poll every ``interval`` while a test runs, or drain what is there and stop."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def land_samples(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                 interval: str = POLL_INTERVAL) -> StreamingQuery:
    """Append every streamed sample, late and repeated rows included, to a
    Parquet table partitioned by simulation and build. The file sink's commit
    log and the checkpointed source offsets make each row land exactly once
    across stops and restarts."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("simulation", "build_id")
        .trigger(**trigger_options(available_now, interval))
        .outputMode("append")
        .start(target)
    )
