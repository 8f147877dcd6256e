"""A quality classifier trained without labels.

Several heuristics vote on each document: good, bad or no opinion. None is
right alone, and they overlap. Expectation-maximisation estimates how each one
votes on truly good and truly bad documents, from nothing but how often each
combination of votes occurs. The posterior of a document's votes then serves as
its label to train a linear scorer over hashed features, which also weighs
combinations that no single heuristic looks at.

Vote combinations are counted over all documents and number at most three to
the power of the labellers, so the model is fitted on a small table whatever
the corpus holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import ship_by_value
from crawlframe.llm.storage import sample_rows, stored
from crawlframe.llm.text_stats import COUNTS, document_stats, text_counts
from crawlframe.tables import read_table

ship_by_value(__name__)

GOOD, BAD = 1, -1
BUCKETS = 2**14


def labellers() -> dict[str, Column]:
    """Votes by name, over the counts of a document.

    Most look for one defect and have no opinion without it: text full of
    symbols says nothing about repetition. Two also recognise ordinary prose.
    A text without words gets no opinions.
    """
    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    length, distinct = F.col("word_chars") / words, F.col("n_distinct_words") / words
    enough, many_lines = F.col("n_words") >= 20, F.col("n_lines") > 3

    def vote(bad: Column, good: Column | None = None) -> Column:
        found = F.when(bad, BAD)
        return F.coalesce(found if good is None else found.when(good, GOOD), F.lit(0))

    return {
        "symbols": vote(F.col("n_symbols") / words > 0.2),
        "capitals": vote(enough & (F.col("n_capitals") / chars > 0.3)),
        "marks": vote(enough & (F.col("n_marks") / words > 0.2)),
        "repeats": vote(F.col("n_repeat_words") / words > 0.4),
        "dup_lines": vote(many_lines & (F.col("n_dup_lines") / F.col("n_lines") > 0.4)),
        "word_length": vote(enough & ~length.between(3, 7.5), length.between(3.5, 6.5)),
        "distinct": vote(enough & (distinct < 0.1), distinct > 0.4),
    }


def fit_labellers(votes: np.ndarray, rows: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior probability of good for each combination of votes, by expectation-maximisation.

    ``votes`` has one combination per row (-1, 0, 1), ``rows`` how many documents
    cast it; no opinion is no evidence. Votes alone cannot say which of two classes is the good one, so the
    fit starts from, and is held near, the view that a labeller rarely calls a
    good document bad and often misses a bad one.
    """
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.95)
    held = 0.1 * rows.sum()
    for _ in range(steps):
        odds = np.log((rows @ good + 1) / (rows @ (1 - good) + 1))
        for column in votes.T:
            for vote, of_good, of_bad in ((BAD, 0.001, 0.3), (GOOD, 0.8, 0.5)):
                cast = rows * (column == vote)
                share = [(cast @ p + held * prior) / (rows @ p + held)
                         for p, prior in ((good, of_good), (1 - good, of_bad))]
                odds = odds + (column == vote) * np.log(share[0] / share[1])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(counts: np.ndarray) -> np.ndarray:
    """Hashed feature numbers of each row of counts: every share's level, and every pair of levels."""
    c = {name: column.astype(float) for name, column in zip(COUNTS, counts.T)}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    shares = [c["n_symbols"] / words * 10, c["n_capitals"] / chars * 10, c["n_marks"] / words * 10,
              c["n_repeat_words"] / words * 10, c["n_dup_lines"] / np.maximum(c["n_lines"], 1) * 5,
              chars / words * 1.5, c["n_distinct_words"] / words * 10, np.log2(words)]
    levels = [np.minimum(s, 15).astype(np.uint64) + np.uint64(16 * i + 1) for i, s in enumerate(shares)]
    pairs = [a * np.uint64(1000) + b for i, a in enumerate(levels) for b in levels[i + 1:]]
    mixed = np.stack(levels + pairs, axis=1) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(50)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that a document with these counts is good."""
        return 1 / (1 + np.exp(-np.clip(self.weights[features(counts)].sum(axis=1) + self.bias, -30, 30)))


def train_scorer(counts: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.5) -> QualityModel:
    """Logistic regression on soft labels, by gradient descent with a step size per weight."""
    found, weights, bias = features(counts), np.zeros(BUCKETS), 0.0
    squares = np.full(BUCKETS, 1e-8)
    for _ in range(steps if len(counts) else 0):
        miss = QualityModel(weights, bias).score(counts) - good
        slope = np.bincount(found.ravel(), np.repeat(miss, found.shape[1]), BUCKETS) / len(miss) + 1e-5 * weights
        squares += slope**2
        weights = weights - rate * slope / np.sqrt(squares) * 0.1
        bias -= rate * miss.mean()
    return QualityModel(weights, bias)


def fit_quality_model(stats: DataFrame, train_rows: int = 20_000) -> QualityModel:
    """Fit labeller accuracies on all documents, and the scorer on at most ``train_rows`` of them.

    ``stats`` holds the counts of every document. The training rows are those
    with the lowest hash of their counts and id, so a rerun picks the same.
    An empty table gives a model that scores everything 0.5.
    """
    voted = stats.select("*", F.array(*labellers().values()).alias("votes"))
    seen = voted.groupBy("votes").count().collect()  # at most 3 ** labellers rows
    if not seen:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    posterior = fit_labellers(np.array([r.votes for r in seen]), np.array([r["count"] for r in seen], dtype=float))
    good_of = {tuple(r.votes): p for r, p in zip(seen, posterior)}
    rows = sample_rows(voted.select("votes", "doc_id", *COUNTS), ["doc_id", *COUNTS], train_rows, sum(r["count"] for r in seen))
    return train_scorer(np.array([r[2:] for r in rows], dtype=np.int64), np.array([good_of[tuple(r.votes)] for r in rows]))


def score_counts(stats: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality_score`` (probability of good) and ``kept`` for rows of counts."""
    sent = stats.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def quality(*counts: pd.Series) -> pd.Series:
        return pd.Series(QualityModel(*sent.value).score(np.stack([c.to_numpy() for c in counts], axis=1)))

    return stats.select("doc_id", quality(*COUNTS).alias("quality_score")).withColumn(
        "kept", F.col("quality_score") >= threshold)


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier, fitted on them, accepts, with all their columns.

    Texts are read twice and never shuffled. Null and empty texts have no
    features that speak for them or against; they score like other texts
    without words.
    """
    model = fit_quality_model(stored(document_stats(docs), "stats"))
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series(QualityModel(*sent.value).score(np.array([text_counts(t) for t in texts], dtype=np.int64)) >= threshold)

    return docs.where(accepted("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality probability and verdict for every document, from a model fitted on the whole table."""
    stats = stored(document_stats(read_table(spark, folder, "documents")), "stats")
    return score_counts(stats, fit_quality_model(stats))
