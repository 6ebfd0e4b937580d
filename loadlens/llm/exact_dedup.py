"""Exact duplicates by Grace hashing.

Copies are first counted within each input split, so a text that fills a third of
the corpus is shuffled once per split, as one row. These rows go to partitions by
their hash. A partition that exceeds the memory budget is cut by further digits of
the hash into files in the task's temporary folder, again and again, until a piece
fits a table. The table is a ``dict``, which is open-addressed and compares
complete keys, so equal hashes of different texts never join them. It holds one count
and one id per text; the documents themselves meet their group in a join, which Spark
splits at a frequent text.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadlens.llm.frames import id_and_text, map_texts
from loadlens.session import materialize, ship_python_steps

BUDGET_BYTES = 64_000_000
FANOUT_BITS, LEVELS = 4, 8

Row = tuple[int, bytes, int, object]  # hash, text, number of its documents, their largest id


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _spilled(rows: Iterator[Row], level: int) -> list:
    """The rows in files, by the hash digit of this level."""
    files = [tempfile.TemporaryFile() for _ in range(1 << FANOUT_BITS)]  # removed when closed
    for row in rows:
        pickle.dump(row, files[row[0] >> FANOUT_BITS * level & (1 << FANOUT_BITS) - 1], protocol=5)
    return files


def _read_back(file) -> Iterator[Row]:
    file.seek(0)
    while file.read(1):
        file.seek(-1, 1)
        yield pickle.load(file)


def _add(table: dict[bytes, tuple], text: bytes, n: int, top: object) -> None:
    """Count ``n`` more documents of a text; a null id is smaller than any other."""
    n_before, top_before = table.get(text, (0, None))
    if top is None or (top_before is not None and top_before > top):
        top = top_before
    table[text] = (n_before + n, top)


def groups(rows: Iterator[Row], budget: int = BUDGET_BYTES, level: int = 0) -> Iterator[tuple[bytes, tuple]]:
    """Each distinct text with the number of its documents and their largest id, in bounded memory.

    Rows of one hash cannot be parted; after the last level they are few distinct
    texts, of which the table holds one copy each.
    """
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1]) + 100
        if size > budget:
            break
    if size <= budget or level == LEVELS:
        table: dict[bytes, tuple] = {}
        for _, text, n, top in chain(held, rows):
            _add(table, text, n, top)
        yield from table.items()
        return
    files = _spilled(chain(held, rows), level)
    del held
    for file in files:
        with file:
            yield from groups(_read_back(file), budget, level + 1)


def shared_texts(rows: DataFrame, budget_bytes: int = BUDGET_BYTES) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of each normalised text that several of the
    ``id, text`` rows have."""
    ship_python_steps()
    id_type = rows.schema["id"].dataType
    ddl, arrow_id = id_type.simpleString(), to_arrow_type(id_type)

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(table):
            n, top = zip(*table.values()) if table else ((), ())
            columns = [pa.array([xxhash.xxh64_intdigest(t) >> 1 for t in table], pa.int64()), pa.array(list(table), pa.binary()),
                       pa.array(n, pa.int64()), pa.array(top, arrow_id)]
            return pa.RecordBatch.from_arrays(columns, names=["hash", "text", "n", "top"])

        table, size = {}, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                text = text.lower()
                size += 0 if text in table else len(text) + 100
                _add(table, text, 1, key)
                if size > budget_bytes // 4:
                    yield out(table)
                    table, size = {}, 0
        yield out(table)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found):
            digest, keep, size = zip(*found) if found else ((), (), ())
            columns = [pa.array(digest, pa.string()), pa.array(keep, arrow_id), pa.array(size, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["text_sha256", "keep_id", "group_size"])

        found = []
        for text, (n, top) in groups((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), budget_bytes):
            if n > 1:
                found.append((_digest(text), top, n))
            if len(found) == 5000:
                yield out(found)
                found = []
        yield out(found)

    counted = rows.select("id", "text").mapInArrow(count_copies, f"hash long, text binary, n long, top {ddl}")
    return counted.repartition("hash").mapInArrow(resolve, f"text_sha256 string, keep_id {ddl}, group_size long")


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget_bytes: int = BUDGET_BYTES
) -> DataFrame:
    """One row per document: ``id, keep_id`` (largest id among equal texts), ``group_size,
    kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when they are identical after lower-casing A-Z; null equals empty.
    A null id is smaller than any other. Of repeated rows with the largest id one is kept.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = materialize(shared_texts(rows, budget_bytes))  # a table of its own, so that Spark can split the join
    named = (
        map_texts(rows, "text_sha256 string", lambda _, texts: {"text_sha256": [_digest(t.lower()) for t in texts]})
        .groupBy("id", "text_sha256")
        .agg(F.count("*").alias("repeats"))
    )
    alone = F.col("group_size").isNull()
    return (
        named.join(shared, "text_sha256", "left")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat"))
        .select(
            "id",
            F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            ((F.col("repeat") == 1) & (alone | F.col("id").eqNullSafe(F.col("keep_id")))).alias("kept"),
            "text_sha256",
        )
    )
