"""Importance resampling: draw the documents that look most like a target text collection.

Features are runs of one to three words, hashed into buckets. A bucket's gain
says how much more frequent it is in the target than in the corpus, a
document's weight is the sum over its features, and random numbers fixed by the
document id make the top weights a sample without replacement.

Features repeat a lot, so each batch interns them: an open-addressed table holds
each distinct feature once, with its bucket and its count, and every occurrence
keeps the number of its slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattleaf.session import run_dir

BUCKETS = 10_000
LONGEST = 3
WORDS_AT_ONCE = 1 << 14  # small enough for the table to stay in the processor's cache
# Lower-cases A-Z and turns all other ASCII characters than letters and digits into spaces.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


class FeatureTable:
    """Open-addressed table of the distinct features of a batch: their buckets and counts."""

    def __init__(self, features: list[bytes]):
        n = len(features)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, n)
        size = 1 << max(4, (2 * n).bit_length())
        holder = np.full(size, -1, np.int64)  # the occurrence that took the slot
        #: Slot of each occurrence.
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        texts = np.empty(n, object)
        texts[:] = features
        left = np.arange(n)
        while len(left):
            slots = self.slots[left]
            free = holder[slots] < 0
            holder[slots[free]] = left[free]  # of several, one wins the slot
            other = holder[slots]
            same = keys[other] == keys[left]
            check = np.flatnonzero(same & (other != left))
            same[check] = texts[other[check]] == texts[left[check]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        used = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, np.uint16)
        self.bucket[used] = np.fromiter(map(zlib.crc32, texts[holder[used]]), np.uint32, len(used)) % BUCKETS
        self.count = np.bincount(self.slots, minlength=size)


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """Each text's words in pieces: place of the text, words, and how many of them start features of this piece."""
    for row, text in enumerate(texts):
        words = words_of(text or b"")
        for start in range(0, len(words), WORDS_AT_ONCE):
            piece = words[start:start + WORDS_AT_ONCE + LONGEST - 1]
            yield row, piece, min(WORDS_AT_ONCE, len(words) - start)


def _features(words: list[bytes], starts: int) -> Iterator[bytes]:
    yield from words[:starts]
    for length in range(2, LONGEST + 1):
        own = [words[i:] for i in range(length)]
        own[0] = words[:starts]
        yield from map(b" ".join, zip(*own))


def feature_buckets(texts: Iterable[bytes | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """The bucket of each feature of each text, and the number of features in each bucket."""
    texts = list(texts)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    totals = np.zeros(BUCKETS, np.int64)
    held: list[bytes] = []
    ends: list[tuple[int, int]] = []

    def intern() -> None:
        table = FeatureTable(held)
        np.add.at(totals, table.bucket, table.count)
        buckets, start = table.bucket[table.slots], 0
        for row, end in ends:
            found[row].append(buckets[start:end])
            start = end
        held.clear()
        ends.clear()

    for row, words, starts in _pieces(texts):
        held.extend(_features(words, starts))
        ends.append((row, len(held)))
        if len(held) >= LONGEST * WORDS_AT_ONCE:
            intern()
    if held:
        intern()
    return [np.concatenate(own) if own else np.empty(0, np.uint16) for own in found], totals


def document_features(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: doc_id and the buckets of all features of the text (two bytes each), or a batch's counts.

    Counts are the number of features in each bucket, over the texts of the rows before; their rows have no buckets.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            buckets, totals = feature_buckets(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "buckets": [own.tobytes() for own in buckets], "counts": None})
            yield pd.DataFrame({"doc_id": [None], "buckets": [None], "counts": [totals]})

    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text")) \
        .mapInPandas(measure, "doc_id string, buckets binary, counts array<long>") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Features of a whole table in each bucket; only one number a bucket reaches the driver."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += counts
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    rows = (features.where("counts is not null").select("counts").mapInPandas(add, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _ranked(rows: DataFrame, folder: str, drawn: int) -> DataFrame:
    """Add the place of each row by falling score, then id; null beyond ``drawn``.

    The rows are sorted over all tasks. Each row's place in its task and the rows of the tasks before give its rank.
    """
    rows.orderBy(F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(starts, "part").withColumn("rank", F.when(rank <= drawn, rank)).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh every document against the target texts and draw: doc_id, n_features, weight, score, rank.

    ``docs`` needs doc_id and text, ``target`` text. Of the documents with at least ``least_words`` words,
    ``percent`` in a hundred with the highest scores are drawn; ranks count from 1, ties go to the smaller id, and
    the others have none. Null and empty texts weigh 0. Repeated rows count each on their own. An empty table gives an
    empty result; without target texts, frequent features lower the weight.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "resampling")
    schema = "doc_id long, buckets binary, counts array<long>"
    document_features(docs).write.parquet(f"{folder}/features")  # so that counting and weighing read the texts once
    features = spark.read.schema(schema).parquet(f"{folder}/features")
    wanted = document_features(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            own = [np.frombuffer(buckets, np.uint16) for buckets in batch["buckets"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": list(map(len, own)),
                                "weight": [int(gains[buckets].sum()) for buckets in own]})

    weighed = features.where("buckets is not null").select(F.col("doc_id").cast("string"), "buckets") \
        .mapInPandas(weigh, "doc_id string, n_features long, weight long").withColumn("doc_id", F.col("doc_id").cast("long"))
    weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).write.parquet(f"{folder}/scores")
    scores = spark.read.schema("doc_id long, n_features long, weight long, score long").parquet(f"{folder}/scores")

    least = sum(max(0, least_words - i) for i in range(LONGEST))
    able = F.col("n_features") >= least
    drawn = percent * scores.where(able).count() // 100
    # An approximate quantile that surely lies below the last drawn score spares most rows the sort.
    edge = scores.where(able).approxQuantile("score", [max(0.0, 1 - percent / 100 - 0.02)], 0.01)
    top = able & (F.col("score") >= (edge[0] if edge else 0))
    rest = scores.where(~top).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scores.where(top), f"{folder}/top", drawn).unionByName(rest)


def target_sample(spark: SparkSession, base: str) -> DataFrame:
    """Draw from ``documents`` those most like the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
