"""Result files that are read while load generators still write them.

Spark's own file streams read a file once. This source remembers how many bytes of each
file were read, so lines appended later arrive too, each exactly once. A last line without
its line feed waits until it is complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from loadlens import RUN
from loadlens.session import ship_python_steps
from loadlens.sources import result_files
from loadlens.streaming.store import keep_store, read_store

PIECE_BYTES = 64_000_000  # of a file that one task reads
TASK_BYTES = 4_000_000  # up to which a task reads several small files
TAIL_BYTES = 65_536  # looked through at a time for the last line feed
FILE = [*RUN, "lg_id", "file_name"]


@dataclass
class Piece:
    path: str
    start: int
    stop: int
    first: bool  # starts at a line


@dataclass
class Pieces(InputPartition):
    pieces: list[Piece]


class GrowingFiles(DataSource):
    """Lines of all files below ``path``, whose folders name run and generator
    (``simulation=.../env=.../test_type=.../build_id=.../lg_id=...``). The folder must be
    mounted on all machines. In names, ``%2F`` and the like stand for characters that paths cannot
    hold. ``line_no`` is the byte at which a line starts."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return ", ".join([*(f"{c} string" for c in FILE), "line_no long", "line string"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingFilesReader(self.options["path"])


class GrowingFilesReader(DataSourceStreamReader):
    """Offsets map each file to the bytes read of it."""

    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found = {}
        for folder, _, names in os.walk(self.folder):
            for name in names:
                path = os.path.join(folder, name)
                if not name.startswith((".", "_")) and (size := complete_bytes(path)):
                    found[os.path.relpath(path, self.folder)] = size
        return found

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        tasks, size = [], TASK_BYTES
        for path, stop in end.items():
            for at in range(start.get(path, 0), stop, PIECE_BYTES):
                piece = Piece(path, at, min(at + PIECE_BYTES, stop), at == start.get(path, 0))
                if size + piece.stop - at > TASK_BYTES:
                    tasks.append(Pieces([]))
                    size = 0
                tasks[-1].pieces.append(piece)
                size += piece.stop - at
        return tasks

    def read(self, partition: Pieces) -> Iterator[tuple]:
        for piece in partition.pieces:
            yield from self.read_piece(piece)

    def read_piece(self, piece: Piece) -> Iterator[tuple]:
        folders = dict(part.split("=", 1) for part in piece.path.split(os.sep)[:-1])
        tags = (*(unquote(folders[c]) for c in FILE[:-1]), unquote(os.path.basename(piece.path)))
        with open(os.path.join(self.folder, piece.path), "rb") as file:
            file.seek(piece.start if piece.first else piece.start - 1)
            if not piece.first:
                file.readline()  # the piece before has this line
            while (at := file.tell()) < piece.stop:
                yield (*tags, at, file.readline()[:-1].decode("utf-8", "replace"))


def complete_bytes(path: str) -> int:
    """Size of a file up to its last line feed."""
    with open(path, "rb") as file:
        stop = file.seek(0, os.SEEK_END)
        while stop:
            start = max(0, stop - TAIL_BYTES)
            file.seek(start)
            last = file.read(stop - start).rfind(b"\n")
            if last >= 0:
                return start + last + 1
            stop = start
    return 0


def _add(counts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("lines", "samples", "failed", "rejected")]
    return counts.groupBy(*FILE).agg(*sums, F.max("last_ts").alias("last_ts"))


def follow_result_files(
    spark: SparkSession, folder: str, path: str, checkpoint: str, available_now: bool = False, **kw
) -> StreamingQuery:
    """Follow the result files below ``folder``.

    Keeps at ``path`` the parsed ``samples``, the ``rejects`` with their reason, and the
    progress of each file (``read_progress``). All go on where reading stopped.
    """
    ship_python_steps()
    spark.dataSource.register(GrowingFiles)
    lines = spark.readStream.format("growing_files").option("path", folder).load()

    def land(batch: DataFrame, number: int) -> None:
        numbered = batch.withColumn("line_id", F.col("line_no"))
        for name, rows in (("samples", result_files.parse_result_lines(numbered)), ("rejects", result_files.rejected_lines(numbered))):
            rows.drop("line_id").write.mode("overwrite").parquet(f"{path}/{name}/batch={number}")

    same = lambda counts: counts
    return keep_store(lines, f"{path}/files", checkpoint, FILE, result_files.file_progress, _add, same, available_now, land=land, **kw)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Per file: lines, samples, failed and rejected ones so far, and the latest sample's time."""
    return read_store(spark, f"{path}/files", FILE)
