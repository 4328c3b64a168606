"""Document quality by regularised quadratic discriminant analysis.

A few statistics of each text, transformed to be roughly normal, are modelled
per class with a mean and a covariance. Each covariance is shrunk towards the
diagonal of the pooled one. The score compares the two log densities, which the
Mahalanobis distances under the cached Cholesky factors give.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored, unused

SHRINKAGE = 0.1
#: Documents with a lower score are rejected.
THRESHOLD = 0.3

STATISTICS = ("words", "word_length", "capitals", "exclamations", "bars", "symbols", "repeats", "distinct",
              "digits", "stops", "lines")
_SYMBOLS = np.frombuffer(b"#$%&*<>@\\^_{}~+=", np.uint8)


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n = len(words)
    small, capital = int(chars[97:123].sum()), int(chars[65:91].sum())
    share = lambda part, whole, room: float(np.sqrt(part / (whole + room)))  # room steadies short texts
    return [
        float(np.log1p(n)),
        float(np.log1p(sum(map(len, words)) / max(n, 1))),
        share(capital, small + capital, 20),
        share(chars[ord("!")], n, 5),
        share(chars[ord("|")], n, 5),
        share(chars[_SYMBOLS].sum(), n, 5),
        share(sum(map(eq, words, words[1:])), n, 5),
        float(np.log1p(len(set(words))) / np.log1p(max(n, 1))),
        share(chars[48:58].sum(), len(raw), 20),
        share(chars[ord(".")] + chars[ord(",")], n, 5),
        share(chars[10], n, 5),
    ]


def text_statistics(text: str) -> Column:
    """The ``STATISTICS`` of a text column, as an array."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return of(text)


@dataclass
class Discriminant:
    """Two normal classes; without both of them every score is the share of ones."""

    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    offsets: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.counts.min() < 2:
            return
        weights = self.counts / self.counts.sum()
        centre = weights @ self.means
        pooled = sum(w * (np.diag(c) + (m - centre) ** 2) for w, c, m in zip(weights, self.covariances, self.means, strict=True))
        shrunk = (1 - SHRINKAGE) * self.covariances + SHRINKAGE * np.diag(pooled + 1e-6)
        lower = np.linalg.cholesky(shrunk)
        self.factors = [np.linalg.inv(x) for x in lower]
        self.offsets = np.log(weights) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if self.offsets is None:
            return np.full(len(x), self.counts[1] / self.counts.sum() if self.counts.sum() else 0.5)
        zero, one = (o - ((x - m) @ f.T) ** 2 @ np.full(x.shape[1], 0.5)
                     for o, m, f in zip(self.offsets, self.means, self.factors, strict=True))
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """A discriminant from all rows of ``labelled`` (stats, label 0 or 1), by sums that Spark adds up."""
    k = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = {r["label"]: r for r in labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p")).where("label in (0, 1)").collect()}
    counts, means, covariances = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for label, row in sums.items():
        counts[label], means[label] = row["n"], np.array(row["s"]) / row["n"]
        for (i, j), p in zip(pairs, row["p"], strict=True):
            covariances[label, i, j] = covariances[label, j, i] = p / row["n"] - means[label, i] * means[label, j]
    return Discriminant(counts, means, covariances)


def score_column(model: Discriminant, stats: Column) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return score(stats)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``, all columns as they were.

    The classifier is fitted to the documents that ``labels`` (doc_id, quality)
    covers. Rows are judged by their text alone: null texts as empty ones,
    repeated rows alike. Without labels of both classes every document stays.
    """
    stats = stored(docs.select("doc_id", text_statistics("text").alias("stats")), "statistics")
    model = fit(stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    if model.offsets is None:
        return docs
    score = unused(docs.columns, "score")
    return docs.withColumn(score, score_column(model, text_statistics("text"))).where(F.col(score) >= threshold).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned without the held-out fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stats = stored(documents(spark, folder).select("doc_id", text_statistics("text").alias("stats")), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = fit(stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    scored = stats.select("doc_id", held_out.alias("held_out"), score_column(model, F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
