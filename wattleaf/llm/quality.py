"""A text quality classifier: quadratic discriminant analysis of document statistics.

One pass over the texts turns each into a few numbers that do not depend on its
language. For either class the labelled documents give a mean and a
covariance, shrunk towards its diagonal; a score compares the two normal
densities. The class moments are sums, so they cover all labelled rows and
only these sums reach the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.session import run_dir

STATISTICS = ("words", "distinct", "word_length", "upper", "stops", "symbols", "lines", "repeats")
_CLASS = np.zeros(256, np.int64)
for _name, _bytes in (("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("stops", b".,;:'\""),
                      ("lines", b"\n"), ("symbols", b"!#$%&()*+-/<=>?@[\\]^_`{|}~")):
    _CLASS[list(_bytes)] = STATISTICS.index(_name)


def text_statistics(text: bytes) -> list[float]:
    """Log counts of words, and square roots of the shares of kinds of characters and of repeated words.

    Shares count some more characters and words than there are, or a few
    words would have shares that no long text reaches.
    """
    words = text.split()
    n, size = len(words), max(1, len(text))
    counts = np.bincount(_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(STATISTICS))
    repeats = sum(map(operator.eq, words, words[1:]))
    return [np.log1p(n), np.log1p(len(set(words))), np.log1p(size / max(1, n)),
            *np.sqrt(counts[3:7] / (size + 200)), np.sqrt(repeats / (n + 20))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the statistics of the whole text; null counts as empty."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "x": [text_statistics(bytes(text)) for text in batch["text"]]})

    return docs.select(F.col("doc_id").cast("string"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")) \
        .mapInPandas(measure, "doc_id string, x array<double>").withColumn("doc_id", F.col("doc_id").cast("long"))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior minus half the log determinant, mean, and inverse Cholesky factor."""

    offsets: tuple[float, ...]
    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        low, high = (offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                     for offset, mean, factor in zip(self.offsets, self.means, self.factors, strict=True))
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def fit(statistics: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit to rows of ``x`` and ``label`` (0 or 1; others are left out).

    A class without rows takes the other's moments, so that with no labels
    at all every score is 0.5. Each class counts one row more than it has.
    """
    size = len(STATISTICS)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, y = np.stack(batch["x"]) if len(batch) else np.empty((0, size)), batch["label"].to_numpy()
            for label in (0, 1):
                own = x[y == label]
                total[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame({"label": [0, 1], "sums": list(total)})

    parts = statistics.where("label in (0, 1)").select("x", "label").mapInPandas(moments, "label int, sums array<double>")
    sums = np.zeros((2, 1 + size + size * size))
    summed = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("s"))
    for row in summed.collect():  # two classes times the number of moments
        sums[row["label"], row["pos"]] = row["s"]
    prior = np.log(sums[:, 0] + 1)
    offsets, means, factors = [], [], []
    for label in (0, 1):
        own = sums[label] if sums[label, 0] else sums[1 - label]
        n = max(1.0, own[0])
        mean = own[1:1 + size] / n
        covariance = own[1 + size:].reshape(size, size) / n - np.outer(mean, mean)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-5 * np.eye(size)
        lower = np.linalg.cholesky(covariance)
        offsets.append(float(prior[label] - np.log(np.diag(lower)).sum()))
        means.append(mean)
        factors.append(np.linalg.inv(lower))
    return Discriminant(tuple(offsets), tuple(means), tuple(factors))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, shrinkage: float = 0.05) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad). Labels of held-out
    documents are not used; nulls and other values are left out. Repeated rows
    are scored alike. Null and empty texts are scored by the statistics of an empty text.
    """
    spark = docs.sparkSession
    measured = run_dir(spark, "document_statistics")
    document_statistics(docs).write.parquet(measured)  # so that fitting and scoring read the texts once
    statistics = spark.read.schema("doc_id long, x array<double>").parquet(measured)
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    model = fit(statistics.join(known, "doc_id"), shrinkage)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"]) if len(batch) else np.empty((0, len(STATISTICS)))
            yield pd.DataFrame({"id": batch["id"], "score": model.score(x)})

    return (statistics.select(F.col("doc_id").cast("string").alias("id"), "x")
            .mapInPandas(score, "id string, score double")
            .select(F.col("id").cast("long").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that the classifier does not reject.

    Rows that share a doc_id go only if all are rejected; rows without doc_id stay.
    """
    scores = score_documents(docs, labels, threshold).groupBy("doc_id").agg(F.max("predicted").alias("best"))
    rejected = scores.where("best = 0").select(F.col("doc_id").alias("rejected_id"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(rejected, F.col("row.doc_id") == F.col("rejected_id"), "left_anti").select("row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all ``documents``, learnt from ``labels``."""
    return score_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
