"""Folders in whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    system, folder = _folder(spark, path)
    return system.exists(folder)


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders for good. Only for folders that the calling job wrote itself."""
    for path in paths:
        system, folder = _folder(spark, path)
        system.delete(folder, True)
