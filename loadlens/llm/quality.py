"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is described by counts of character-class pairs (a letter before a letter, a
letter before a percent sign, ...), by how often words repeat, and by its words, hashed.
A bounded sample of labelled texts gives the latent space (truncated singular value
decomposition of the weighted counts) and the voters. Their vectors are broadcast;
every document is compared with all of them, block by block, and its nearest ones vote
with their similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import held_out, id_and_text, map_texts, share

#: Characters of one class each; letters, digits, space and line feed have their own.
MARKS = (".", ",", "!", "?", "|", "%", "$", "#", "&", "*", "-_", "'\"", "()[]{}", ":;", "/\\", "=+<>", "@~^`")
CLASSES = 32
WORD_TERMS = 256
TERMS = CLASSES * CLASSES + WORD_TERMS + 4


def _class_table() -> np.ndarray:
    table = np.full(256, 31, np.int32)  # control characters
    for number, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", *MARKS)):
        table[[ord(c) for c in chars]] = number
    table[0x80:0xC0], table[0xC0:] = 0, 30  # a further letter: its first byte and the rest
    return table


_CLASS = _class_table()


def term_counts(text: bytes) -> np.ndarray:
    """Counts of a whole UTF-8 text's terms, damped and scaled to length one; zeros if empty."""
    codes = _CLASS[np.frombuffer(text, np.uint8)]
    counts = np.zeros(TERMS, np.float32)
    if not len(codes):
        return counts
    pairs = np.bincount(codes[:-1] * CLASSES + codes[1:], minlength=CLASSES * CLASSES)
    counts[: CLASSES * CLASSES] = np.sqrt(pairs / len(codes))
    words = text.lower().split()
    distinct = set(words)
    slots = np.bincount([zlib.crc32(w) % WORD_TERMS for w in distinct], minlength=WORD_TERMS)
    counts[CLASSES * CLASSES : -4] = 0.3 * np.sqrt(slots / max(len(distinct), 1))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    counts[-4] = np.sqrt(repeats / max(len(words), 1))
    counts[-3] = 1 - len(distinct) / max(len(words), 1)
    counts[-2] = 1 / np.sqrt(len(words) + 1)
    return counts / np.linalg.norm(counts)


@dataclass
class Voters:
    """Labelled vectors in the latent space, and the way into it."""

    weights: np.ndarray  # of each term
    basis: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, each of length one
    labels: np.ndarray
    neighbours: int
    of_empty: float  # score of a text without terms

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> Voters:
        """Terms are weighted by their rarity, then the strongest directions are kept."""
        weights = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
        weighted = counts * weights
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        empty = ~counts.any(axis=1)
        of_empty = float(labels[empty if empty.any() else slice(None)].mean()) if len(labels) else 0.5
        basis = directions[:, ::-1][:, :dimensions]
        voters = cls(weights, basis, np.empty(0), labels.astype(np.float32), neighbours, of_empty)
        voters.vectors = voters.place(counts)
        return voters

    def place(self, counts: np.ndarray) -> np.ndarray:
        found = (counts * self.weights) @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(cosines, nearest, axis=1)
        # relative to the furthest of them, so that a close text outweighs many distant ones
        weights = np.maximum(near - near.min(axis=1, keepdims=True), 0) + 1e-3
        votes = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(counts.any(axis=1), votes, self.of_empty)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 4000,
    dimensions: int = 64,
    neighbours: int = 15,
    threshold: float = 0.5,
) -> DataFrame:
    """``id, held_out, score`` (0 to 1, higher is better) and ``predicted`` for every whole text.

    Labels are learnt from at most ``max_labelled`` rows that are not held out. Null and
    empty texts have no terms and get the mean label of the known empty texts, or of all
    known texts if none is empty; without any label every score is one half. Labels without a document, null labels and null ids
    teach nothing; repeated rows are scored alike.
    """
    known = (
        labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_labelled)
    )
    rows = id_and_text(docs, id_col, text_col)

    def describe(_, texts):
        return {"counts": pa.array([term_counts(t) for t in texts], pa.list_(pa.float32()))}

    sample = map_texts(rows.join(F.broadcast(known.select("id").distinct()), "id"), "counts array<float>", describe)
    taught = sample.join(known, "id").orderBy("id", "label").select("counts", "label").toArrow()
    counts = np.array(taught["counts"].to_pylist(), np.float32).reshape(-1, TERMS)
    voters = share(rows.sparkSession, Voters.fit(counts, taught["label"].to_numpy(), dimensions, neighbours))

    def score(_, texts):
        return {"score": pa.array(voters().scores(np.array([term_counts(t) for t in texts])).astype(float))}

    return map_texts(rows, "score double", score).select(
        "id", held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
