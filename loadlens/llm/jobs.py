"""Corpus jobs over a folder of tables.

Each takes ``(spark, folder)``, applies one operator to a whole table and returns one
row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import (
    alignment,
    contamination,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    passages,
    quality,
    secret_scan,
    simhash,
    spelling,
    toxicity,
    url_rules,
)
from loadlens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials and random strings stand in each document."""
    found = secret_scan.secret_spans(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the row of each that stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return url_rules.judge_urls(_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.main_texts(_table(spark, folder, "pages"), keep=["url"])
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what remains."""
    found = line_dedup.without_repeated_lines(_table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    found = mixing.mixed(_table(spark, folder, "documents"))
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in long passages of earlier ones, and a digest of the others."""
    found = passages.without_earlier_passages(_table(spark, folder, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", digest)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document. Their files lie in
    the folder ``tokenizers``, by default the one named by ``TOKENIZER_DIR``."""
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())
    return alignment.aligned_tokens(_table(spark, folder, "documents"), *models).withColumnRenamed("id", "doc_id")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the frequent word that it is a variant of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))
