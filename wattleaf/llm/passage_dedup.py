"""Remove word passages that occur more than once, found in compressed full-text indexes.

Each shard of possibly repeated segments gets an FM-index: the last column of its sorted suffixes
in a wavelet matrix, whose bit counts tell how often a pattern occurs. Segments stream through it
by backward search, which ends as soon as a passage turns out to be unique.

The symbols are stretches of a few words. The index holds the segments once for each phase, so that a
passage is a few symbols that follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.llm.repeats import Segments, covered, repeats
from wattleaf.llm.suffix_dedup import joined_segments, occurrences, suffix_array
from wattleaf.llm.words import sequence_hashes, word_hashes

WINDOW = 35
STRIDE = 7


class WaveletMatrix:
    """A sequence of numbers that tells how often each occurs before a position."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.levels, self.shifts = [], range(int(numbers.max(initial=0)).bit_length() - 1, -1, -1)
        for shift in self.shifts:
            bit = (numbers >> shift & 1).astype(np.uint8)
            words = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, np.uint8)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, ones, len(bit) - int(bit.sum())))
            numbers = np.concatenate([numbers[bit == 0], numbers[bit == 1]])

    def rank(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Place of ``position`` in the sequence sorted by level bits, which counts ``number`` from a common start."""
        for shift, (words, ones, zeros) in zip(self.shifts, self.levels, strict=True):
            word, bit = position >> 6, (position & 63).astype(np.uint64)
            count = ones[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            position = np.where(number >> shift & 1, zeros + count, position - count)
        return position


class FullTextIndex:
    """Counts occurrences of patterns in a text of positive numbers."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0)
        order = suffix_array(text + 1)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(text[order - 1])
        self.size = len(text)
        self.origin = self.matrix.rank(np.arange(len(self.before)), np.zeros(len(self.before), np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of suffixes that start with ``symbol`` and go on as those in [low, high)."""
        shift = self.before[symbol] - self.origin[symbol]
        return self.matrix.rank(symbol, low) + shift, self.matrix.rank(symbol, high) + shift


def repeated_passages(segments: Segments, window: int, stride: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that occur more than once. The fact known of a text is how many documents have it."""
    words, segment, offset, place = joined_segments(segments, window)
    symbols = np.unique(sequence_hashes(words.astype(np.uint64) + np.uint64(1), stride), return_inverse=True)[1] + 1
    phases = [np.append(symbols[phase::stride], 0) for phase in range(stride)]
    first = np.cumsum([0, *map(len, phases)])
    text = np.concatenate(phases)
    index = FullTextIndex(text)
    at = first[place % stride] + place // stride
    copies = np.bincount(segments.segment, segments.fact, len(segments.lengths))
    low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size)
    open_ = np.arange(len(at))
    for step in reversed(range(window // stride)):
        low[open_], high[open_] = index.extend(text[at[open_] + step], low[open_], high[open_])
        open_ = open_[high[open_] - low[open_] > 1]
    again = (high - low > 1) | (copies[segment] > 1)
    _, own, start = occurrences(segments, segment[again], offset[again])
    yield own, start


def held_twice(ranks: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal runs are all repeats, and one of them stands for all."""
    first = np.zeros(len(ranks), bool)
    first[starts] = True
    return np.repeat(sizes > 1, sizes), first


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, stride: int = STRIDE) -> DataFrame:
    """Cut every passage of ``window`` words that occurs anywhere else, in the same document too.

    Returns doc_id, n_words, n_removed and kept (the remaining words joined by spaces, as UTF-8 bytes).
    All occurrences go, and passages are looked up in the whole input, not in what is left. Words lie
    between ASCII white space and are compared as they are, by 32-bit hashes. Null texts have no words,
    repeated rows are copies of each other, and an empty table gives an empty result.
    ``window`` must be a multiple of ``stride``.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("id"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")) \
        .withColumn("name", F.xxhash64("text"))
    facts = texts.groupBy("name").agg(F.count("*").alias("fact"))
    found = repeats(texts, F.lit(0).cast("long"), facts, lambda text: word_hashes([text])[0] >> np.uint64(32), "u4",
                    window, window * 2 // 5, held_twice, lambda segments: repeated_passages(segments, window, stride), within=True)
    known = facts.join(found, "name", "left").withColumnRenamed("name", "other")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            columns = (batch[c] for c in ("id", "text", "fact", "runs"))
            for name, text, copies, runs in zip(*columns, strict=True):
                words = bytes(text).split()
                gone = np.full(len(words), len(words) >= window) if copies > 1 else \
                    covered(runs, len(words), window)
                rows.append((name, len(words), int(gone.sum()),
                             b" ".join(word for word, cut in zip(words, gone.tolist(), strict=True) if not cut)))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])

    return (texts.join(known, F.col("name") == F.col("other")).select("id", "text", "fact", "runs")
            .mapInPandas(remove, "id string, n_words long, n_removed long, kept binary")
            .select(F.col("id").cast("long").alias("doc_id"), "n_words", "n_removed", "kept"))


def documents_without_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of all ``documents`` without repeated passages, as digests."""
    left = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
