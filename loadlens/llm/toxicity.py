"""Toxic documents by weak supervision.

Voters are words, word beginnings and patterns of their frequency that speak for
toxicity. They are mined from a bounded sample of labelled texts, together with a short
lexicon. A generative label model then weighs them over all documents: how often a voter
is right, and how much it only repeats what others say. Its posterior labels train a
linear classifier, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.frames import held_out, id_and_text, map_texts, share
from loadlens.session import materialize, ship_python_steps

#: Common insults, each a voter beside the mined ones.
LEXICON = (
    "asshole", "bastard", "bitch", "clown", "creep", "disgusting", "dumb", "filth", "freak", "garbage", "idiot",
    "imbecile", "jerk", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
LEAST_COUNTS = (1, 2, 4)  # a term votes separately when it occurs this often
SHARES = (0.002, 0.005, 0.01, 0.02)  # of all words that are voters' terms
SUMMING_TASKS = 4  # that add up what the others have counted
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> tuple[Counter, int]:
    """How often each word and each word beginning (4 to 8 letters, then ``*``) occurs, and
    the number of words."""
    words = Counter(_WORD.findall(text.lower()))
    found = Counter(words)
    for word, n in words.items():
        for size in range(4, min(len(word), 9)):
            found[word[:size] + "*"] += n
    return found, words.total()


class Voters:
    """Terms with the least count at which each votes; patterns of their joint share follow."""

    def __init__(self, terms: list[tuple[str, int]]):
        self.terms = terms
        self.by_term: dict[str, list[tuple[int, int]]] = {}
        for number, (term, least) in enumerate(terms):
            self.by_term.setdefault(term, []).append((least, number))
        self.starts = {t[:4] for t in self.by_term if t.endswith("*")}
        self.count = len(terms) + len(SHARES)

    def votes(self, text: str) -> list[int]:
        """Numbers of the voters that call the text toxic."""
        words = Counter(_WORD.findall(text.lower()))
        found: Counter = Counter()
        hits = 0
        for word, n in words.items():
            met = word in self.by_term
            if met:
                found[word] += n
            if word[:4] in self.starts:
                for size in range(4, min(len(word), 9)):
                    if word[:size] + "*" in self.by_term:
                        found[word[:size] + "*"] += n
                        met = True
            hits += n * met
        votes = [number for term, n in found.items() for least, number in self.by_term[term] if n >= least]
        share = hits / max(words.total(), 1)
        return sorted(votes + [len(self.terms) + i for i, s in enumerate(SHARES) if share >= s])


def mine_terms(labelled: DataFrame, min_share: float, min_gain: float) -> list[tuple[str, int]]:
    """The terms of ``id, text, toxic`` rows that speak for toxicity: in ``min_share`` of the toxic
    texts, five times as often as in others, and with a log-likelihood ratio of ``min_gain``.

    Their number depends on how many such terms a toxic text holds, not on how many texts there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found, _ = terms_of(text)
                counts[toxic].update((t, least) for t, n in found.items() for least in LEAST_COUNTS if n >= least)
            keys = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame(
                {
                    "term": [t for t, _ in keys],
                    "least": [n for _, n in keys],
                    "toxic": [counts[1][k] for k in keys],
                    "clean": [counts[0][k] for k in keys],
                }
            )

    totals = labelled.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    n_toxic, n_clean = totals[0] + 1.0, totals[1] + 1.0
    p, q = (F.col("toxic") + 0.5) / n_toxic, (F.col("clean") + 0.5) / n_clean
    gain = F.col("toxic") * F.log(p / q) + (n_toxic - F.col("toxic")) * F.log((1.0001 - p) / (1.0001 - q))
    best = (
        labelled.select("text", "toxic")
        .mapInPandas(count, "term string, least long, toxic long, clean long")
        .groupBy("term", "least")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= F.greatest(F.lit(2.0), F.lit(min_share * n_toxic))) & (p > 5 * q) & (gain >= min_gain))
        .orderBy(gain.desc(), "term", "least")
    )
    mined = [(r["term"], r["least"]) for r in best.collect()]
    return mined + [(word, 1) for word in LEXICON if (word, 1) not in mined]


def voter_weights(patterns: DataFrame, n_voters: int, rounds: int = 4) -> tuple[np.ndarray, float]:
    """Log-odds that each voter adds, and those of a text without votes.

    ``patterns`` holds each distinct list of ``votes`` with the number ``n`` of its texts and
    how many are known ``toxic`` or ``clean``. By expectation maximisation, a voter is as
    accurate as the posterior labels of its texts say (known ones keep their label).
    Correlation among toxic texts, beyond what the label explains, shares the weight out:
    a voter that always joins k others counts as one part of k + 1.
    """
    ship_python_steps()
    weights, base = None, 0.0

    size = n_voters + 1  # the last stands for every text

    def moments(weights, base):
        def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            both, every, silent = np.zeros((size, size)), np.zeros(size), np.zeros(2)
            for rows in batches:
                votes = np.zeros((len(rows), size))
                votes[:, n_voters] = 1
                for i, numbers in enumerate(rows["votes"]):
                    votes[i, numbers] = 1
                n, toxic, clean = (rows[c].to_numpy(float) for c in ("n", "toxic", "clean"))
                if weights is None:  # at first, what the labels say
                    n = toxic + clean
                else:
                    odds = np.clip(votes[:, :n_voters] @ weights + base, -30, 30)
                    toxic = toxic + (n - toxic - clean) / (1 + np.exp(-odds))
                both += votes.T @ (votes * toxic[:, None])
                every += votes.T @ n
                none = votes.sum(axis=1) == 1
                silent += n[none].sum(), toxic[none].sum()
            yield pd.DataFrame({"sums": [np.concatenate((both.ravel(), every, silent))]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum((sums for rows in batches for sums in rows["sums"]), np.zeros(size * size + size + 2))
            yield pd.DataFrame({"sums": [total]})

        kind = "sums array<double>"
        parts = patterns.mapInPandas(step, kind).repartition(SUMMING_TASKS).mapInPandas(add, kind).toPandas()
        return np.split(np.sum(parts["sums"].to_list(), axis=0), [size * size, size * size + size])

    for _ in range(rounds):
        both, every, silent = moments(weights, base)
        both = both.reshape(size, size)
        toxic = np.diag(both)[:n_voters]
        prior = (both[-1, -1] + 1) / (every[-1] + 10)
        accuracy = (toxic + prior) / (every[:n_voters] + 1)
        rate = np.clip(toxic / max(both[-1, -1], 1e-9), 1e-6, 1 - 1e-6)
        spread = np.sqrt(rate * (1 - rate))
        correlation = (both[:-1, :-1] / max(both[-1, -1], 1e-9) - np.outer(rate, rate)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        shared = (np.clip(correlation, 0, 1) ** 2).sum(axis=1)
        logit = lambda x: np.log(x / (1 - x))
        weights = (logit(np.clip(accuracy, 1e-4, 1 - 1e-4)) - logit(np.clip(prior, 1e-4, 0.9))) / shared
        base = float(logit(np.clip((silent[1] + 0.1) / (silent[0] + 10), 1e-4, 0.5)))
    return weights, base


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 6000,
    min_share: float = 0.05,
    min_gain: float = 6.0,
    threshold: float = 0.7,
) -> DataFrame:
    """``id, held_out, score`` (0 to 1, higher is more toxic) and ``predicted`` of every whole text.

    Labels are learnt from at most ``max_labelled`` rows that are not held out, a third of
    them toxic if there are as many. Null and empty texts have no votes and the score of an
    inconspicuous text; without any toxic label only the lexicon votes. Labels without a
    document, null labels and null ids teach nothing; repeated rows are scored alike.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("id"))
    )
    order = F.xxhash64("id")
    known = materialize(
        known.where("toxic = 1").orderBy(order).limit(max_labelled // 3)
        .union(known.where("toxic = 0").orderBy(order).limit(max_labelled - max_labelled // 3))
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    rows = id_and_text(docs, id_col, text_col)
    ship_python_steps()
    voters = Voters(mine_terms(rows.join(F.broadcast(known), "id"), min_share, min_gain))
    sent = share(rows.sparkSession, voters)

    def vote(_, texts):
        return {"votes": [sent().votes(t.decode()) for t in texts]}

    voted = materialize(map_texts(rows, "votes array<int>", vote))
    patterns = materialize(
        voted.where(~held_out(F.col("id")))
        .join(F.broadcast(known), "id", "left")
        .groupBy("votes")
        .agg(
            F.count("*").alias("n"),
            F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
            F.count(F.when(F.col("toxic") == 0, 1)).alias("clean"),
        )
    )
    weights, base = voter_weights(patterns, voters.count)
    classifier = _train(patterns, weights, base)
    return classifier(voted).select(
        "id", held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _train(patterns: DataFrame, weights: np.ndarray, base: float):
    """A logistic regression on the votes, fitted to the label model's posterior labels.

    Without any text to train on, the label model itself is the classifier.
    """

    def classify(slopes, intercept):
        each = F.array(*(F.lit(float(w)) for w in slopes))
        line = F.aggregate("votes", F.lit(float(intercept)), lambda total, i: total + F.get(each, i))
        return lambda voted: voted.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-line)))

    if patterns.isEmpty():
        return classify(weights, base)
    columns = F.sequence(F.lit(0), F.lit(len(weights) - 1))
    dense = F.transform(columns, lambda i: F.array_contains("votes", i).cast("double"))
    add = F.array(*(F.lit(float(w)) for w in weights))
    odds = F.aggregate("votes", F.lit(base), lambda total, i: total + F.get(add, i))
    posterior = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.least(F.greatest(odds, F.lit(-30.0)), F.lit(30.0))))
    both = patterns.select(array_to_vector(dense).alias("features"), "n", posterior.alias("p")).select(
        "features",
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))).alias("side"),
    ).select("features", "side.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False).fit(both)
    return classify(model.coefficients, model.intercept)
