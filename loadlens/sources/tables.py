"""Declared-schema scans of the input tables.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of
files). The schema is declared, never inferred, so a drifting file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadlens.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def stream_location(folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream over table ``name`` should look: the table's own
    folder when it is a folder of files, or the containing folder filtered to
    the table's file name when the table is a single local file."""
    path = table_path(folder, name)
    if "://" not in path and os.path.isfile(path):
        return folder, f"{name}.parquet"
    return path, None
