"""What several corpus operators share."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.session import checkpoint_root, ship_python_steps

T = TypeVar("T")

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else (``lower`` would change other letters too)."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def whole_row(rows: DataFrame) -> Column:
    """All columns, whatever their names, as one struct."""
    return F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in rows.columns))


def held_out(row_id: Column) -> Column:
    """A third of all rows, chosen by the id's checksum, from which no label is learnt."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def id_and_text(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``id`` and ``text``; a null text is empty."""
    return rows.select(
        rows[id_col].alias("id"), F.coalesce(rows[text_col].cast("string"), F.lit("")).alias("text")
    )


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value``; call the result inside a task to get it there.

    Objects of this package's classes travel with their code, so workers need no install.
    """
    ship_python_steps()
    packed, ready = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> T:
        if not ready:
            ready.append(pickle.loads(packed.value))
        return ready[0]

    return get


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once as compressed Parquet below the shared checkpoint folder."""
    path = f"{checkpoint_root(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_batches(
    rows: DataFrame, schema: str, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """``mapInArrow`` with a function of this package, sent with its code."""
    ship_python_steps()
    return rows.mapInArrow(step, schema)


def map_texts(rows: DataFrame, schema: str, step: Callable[[list, list[bytes]], dict[str, list]]) -> DataFrame:
    """Apply ``step(ids, texts as UTF-8)`` to batches of ``id, text`` rows.

    It returns the columns other than ``id``, which is passed on with its own type.
    Batches are cut so that very long texts do not pile up in a Python worker.
    """
    ship_python_steps()
    id_type = rows.schema["id"].dataType.simpleString()
    types = to_arrow_schema(StructType.fromDDL(schema)).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column(0)
                columns = step(ids.to_pylist(), part.column(1).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(columns.values(), types))],
                    names=["id", *columns],
                )

    return rows.select("id", "text").mapInArrow(run, f"id {id_type}, {schema}")


def rows_without(rows: DataFrame, dropped_ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` but for those whose id is in the one column of ``dropped_ids``; null ids match null."""
    gone = dropped_ids.toDF("dropped_id").distinct()
    return rows.join(gone, rows[id_col].eqNullSafe(gone["dropped_id"]), "left_anti")
