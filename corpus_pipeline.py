"""Prepare a corpus for training: from raw documents to a mix by source weights.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept and the folder with the other tables. ``run`` writes what each step
returns and reads it again, so a lost executor never repeats an earlier step.

In every step, rows that share a ``doc_id`` (null too) are one document: they stay or go
together. Null texts count as empty. All columns are passed on, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import contamination, line_dedup, mixing, simhash, toxicity
from loadlens.llm.frames import rows_without
from loadlens.session import checkpoint_root
from loadlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, labels)
    return rows_without(docs, scored.where("predicted = 1").select("id"), "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text."""
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("kept_text").cast(docs.schema["n_chars"].dataType))
    return line_dedup.without_repeated_lines(docs).select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    return rows_without(docs, found.where(~F.col("id").eqNullSafe(F.col("component"))).select("id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = contamination.contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return rows_without(docs, found.where("contaminated").select("id"), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    copies = F.sequence(F.lit(1), F.col("copies"))
    return mixing.mixed(docs).where("copies > 0").select("row", F.explode(copies)).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the documents in ``sf_dir``, written to the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
