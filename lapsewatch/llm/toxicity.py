"""Toxicity of documents by a chain of linear classifiers.

Each category has a logistic model over the words and stems present in a text.  Every
model but the first also sees the probabilities of the categories before it.
In training these come from models fitted without the document at hand (out of
fold), so that later models learn from probabilities as uncertain as those they
will meet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 5_000  # labelled documents that the models are fitted on, at most
FOLDS = 3
RARE = 10  # training texts that a word must occur in
TELLING_WORDS = 1_000  # words that each category's model may use
PENALTY = 1.0
STEPS = 150
REJECTED = 0.3  # probability from which a document is rejected
# Lower case for A-Z and a space for other ASCII characters, so that marks don't stick to words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def present_words(text: str | None) -> set[bytes]:
    """The text's words, and their first four and five bytes marked as stems.

    Inflected and compound forms share a stem, so a model learns from all of them.
    """
    words = set((text or "").encode().translate(LETTERS).split())
    return words.union([w[:4] + b"-" for w in words], [w[:5] + b"-" for w in words])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Chain:
    """One row of weights for each word; the models' biases; weights of earlier categories."""

    words: dict[bytes, int]
    weights: np.ndarray
    bias: np.ndarray
    earlier: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        known = [self.words[w] for w in present_words(text) if w in self.words]
        score = self.bias + self.weights[known].sum(axis=0)
        out = np.zeros(len(score))
        for c in range(len(score)):
            out[c] = sigmoid(score[c] + self.earlier[c, :c] @ out[:c])
        return out


def fit_logistic(rows: np.ndarray, cols: np.ndarray, dense: np.ndarray, y: np.ndarray,
                 n_words: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of present words and dense columns, and the bias, by damped steps.

    Each coordinate's step is divided by its bound on the curvature, so rare and
    common words learn at their own pace; the penalty keeps rare words small.
    """
    n, seen = len(y), np.bincount(cols, minlength=n_words)
    w, v = np.zeros(n_words), np.zeros(dense.shape[1])
    rate = y.mean().clip(1 / (n + 2), 1 - 1 / (n + 2))
    bias = float(np.log(rate / (1 - rate)))
    momentum = np.zeros(n_words)
    for _ in range(STEPS):
        p = sigmoid(np.bincount(rows, weights=w[cols], minlength=n) + dense @ v + bias)
        error = y - p
        gradient = np.bincount(cols, weights=error[rows], minlength=n_words) - PENALTY * w
        momentum = 0.8 * momentum + gradient / (seen * 0.25 + PENALTY) * 0.05
        w += momentum
        v += 0.5 * (dense.T @ error - PENALTY * v) / ((dense ** 2).sum(axis=0) * 0.25 + PENALTY)
        bias += 0.5 * error.sum() / (n * 0.25 + 1)
    return w, v, bias


def telling_words(rows: np.ndarray, cols: np.ndarray, labels: np.ndarray,
                  n_words: int) -> np.ndarray:
    """The words whose texts' labels differ most from the base rates, for any category."""
    seen = np.bincount(cols, minlength=n_words)
    kept = set()
    for y in labels.T.astype(float):
        rate = y.mean()
        apart = np.bincount(cols, weights=y[rows] - rate, minlength=n_words) ** 2
        apart = np.where(seen >= RARE, apart / np.maximum(seen, 1), 0)
        best = np.argsort(-apart, kind="stable")[:TELLING_WORDS]
        kept.update(best[apart[best] > 0].tolist())
    return np.array(sorted(kept), np.int64)


def fit_chain(texts: list[str | None], labels: np.ndarray) -> Chain:
    """Fits one model for each column of ``labels`` (0 or 1), in order."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    found = [np.array([numbers[w] for w in present_words(t)], np.int64) for t in texts]
    cols, rows = np.concatenate(found), np.repeat(np.arange(len(found)), list(map(len, found)))
    telling = telling_words(rows, cols, labels, len(numbers))
    place = np.full(len(numbers), -1)
    place[telling] = np.arange(len(telling))
    words = {w: int(place[i]) for w, i in numbers.items() if place[i] >= 0}
    used = place[cols] >= 0
    rows, cols = rows[used], place[cols[used]]
    n, categories = labels.shape
    fold = np.arange(n) % FOLDS
    chain = Chain(words, np.zeros((len(words), categories)), np.zeros(categories),
                  np.zeros((categories, categories)))
    before = np.zeros((n, 0))
    for c in range(categories):
        y = labels[:, c].astype(float)
        w, v, chain.bias[c] = fit_logistic(rows, cols, before, y, len(words))
        chain.weights[:, c], chain.earlier[c, :c] = w, v
        held_out = np.zeros(n)
        for f in range(FOLDS if c + 1 < categories else 0):
            train, place = fold != f, np.cumsum(fold != f) - 1
            used = train[rows]
            w, v, bias = fit_logistic(place[rows[used]], cols[used], before[train], y[train],
                                      len(words))
            score = np.bincount(rows, weights=w[cols], minlength=n) + before @ v + bias
            held_out[~train] = sigmoid(score)[~train]
        before = np.column_stack([before, held_out])
    return chain


def training_rows(docs: DataFrame, labels: DataFrame, categories: list[str],
                  most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` labelled documents, picked by a hash of their id.

    Labels are cut to the sample first, so that only its texts travel.  Of labels that
    repeat an id the highest marks count, of documents that do the smallest text.
    """
    picked = (labels.select("doc_id", *categories).dropna()
              .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id", *categories).agg(F.min("text").alias("text")))


def category_probabilities(text: Column, chain: Chain, categories: list[str]) -> Column:
    """Struct with the probability of each category; null and empty texts get the base rates."""

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [chain.probabilities(t) for t in texts]
            yield pd.DataFrame(np.array(found).reshape(-1, len(categories)), columns=categories)

    return column(text)


def scored(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: the probabilities of low quality and of toxic text.

    Low quality comes first: junk looks unlike prose, and the toxicity model
    must not mistake one for the other.  Without labelled rows nothing is known
    and every probability is zero.
    """
    categories = ["low_quality", "toxic"]
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    sample = training_rows(docs, marks, categories).orderBy("doc_id").toPandas()
    if sample.empty:
        zero = F.struct(*[F.lit(0.0).alias(c) for c in categories])
        return docs.withColumn(name, zero)
    chain = fit_chain(list(sample.text), sample[categories].to_numpy())
    return docs.withColumn(name, category_probabilities(docs["text"], chain, categories))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities of every document and whether it is rejected as toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return scored(docs, labels).select(
        "doc_id", (F.col("toxicity.toxic") >= REJECTED).alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_probability"),
        F.col("toxicity.low_quality").alias("low_quality_probability"))
