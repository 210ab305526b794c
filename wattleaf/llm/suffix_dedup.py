"""Remove strings that an earlier document holds, found in suffix arrays.

Each shard of possibly repeated segments is sorted by the difference-cover algorithm: the suffixes at
two of three positions are sorted by their first three characters, named, and sorted by recursion on the
names if any are equal; the remaining suffixes follow from these, and both are merged.
Equal strings then stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.llm.repeats import Segments, covered, repeats

WINDOW = 50


def _order(key: np.ndarray) -> np.ndarray:
    """Positions of non-negative numbers in their order; sorts number and position as one where both fit."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)) < 1 << (62 - bits):
        return np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)
    return np.argsort(key)


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by several columns of non-negative numbers, and number the distinct rows in that order from 1."""
    key = columns[0]
    for column in columns[1:]:
        top = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // top:
            key = _names(key)[1]
        key = key * top + column
    order = _order(key)
    ordered = key[order]
    names = np.empty(len(key), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(key)])
    return order, names


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of a text of positive numbers, in the suffixes' order.

    With ``depth``, suffixes that share their first ``depth`` numbers may come in any order among
    themselves. A name stands for three numbers, so the recursion then ends as soon as names reach that deep.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # One suffix more after a last position of the first kind keeps the names' two halves apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    order, names = _names(s[sample], s[sample + 1], s[sample + 2])
    if names[order[-1]] < len(sample) and (depth is None or depth > 3):
        order = suffix_array(names, depth and -(-depth // 3))
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    zeros = np.arange(0, n, 3)
    rest = zeros[_names(s[zeros], rank[zeros + 1])[0]]
    # Place the rest among the sampled suffixes: against either kind, some further suffix of both is ranked.
    top = len(sample) + 2
    kinds = sampled % 3
    first, second = sampled[kinds == 1], sampled[kinds == 2]
    before = np.searchsorted(s[first] * top + rank[first + 1], s[rest] * top + rank[rest + 1])
    width = int(s.max()) + 1
    both = np.concatenate([second, rest])
    both = s[both] * width + s[both + 1]
    if width * width >= (1 << 62) // top:
        both = _names(both)[1]
    before += np.searchsorted(both[:len(second)] * top + rank[second + 2], both[len(second):] * top + rank[rest + 2])
    result = np.empty(n, np.int64)
    place = np.maximum.accumulate(before) + np.arange(len(rest))  # suffixes alike to ``depth`` may be out of step
    result[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    result[free] = sampled
    return result


def joined_segments(segments: Segments, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments' units as one text with a 0 after each, and the segment, offset and place of each whole window."""
    first = np.cumsum(segments.lengths + 1) - segments.lengths - 1
    text = np.zeros(int((segments.lengths + 1).sum()), segments.units.dtype)
    own = np.repeat(first - np.cumsum(segments.lengths) + segments.lengths, segments.lengths)
    text[own + np.arange(len(segments.units))] = segments.units
    windows = segments.lengths - window + 1
    segment = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    return text, segment, offset, first[segment] + offset


def occurrences(segments: Segments, segment: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of windows given by segment and offset: place in the input, occurrence, offset."""
    order = np.argsort(segments.segment, kind="stable")
    first = np.searchsorted(segments.segment[order], np.arange(len(segments.lengths) + 1))
    times = np.diff(first)[segment]
    which = np.repeat(np.arange(len(segment)), times)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    return which, order[first[segment][which] + nth], offset[which]


def earlier_strings(segments: Segments, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that also occur in a text of smaller rank, which is the fact known of each text."""
    ranks = segments.fact
    text, segment, offset, place = joined_segments(segments, window)
    least = np.full(len(segments.lengths), np.iinfo(np.int64).max)
    np.minimum.at(least, segments.segment, ranks)
    window_at = np.full(len(text), -1)
    window_at[place] = np.arange(len(place))
    sorted_windows = window_at[suffix_array(text.astype(np.int64) + 1, window)]
    sorted_windows = sorted_windows[sorted_windows >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(text, window)
    new = np.ones(len(sorted_windows), bool)
    for low in range(1, len(sorted_windows), 1 << 18):
        at = sorted_windows[low - 1:low + (1 << 18)]
        own = strings[place[at]]
        new[low:low + len(at) - 1] = (own[1:] != own[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    smallest = np.empty(len(place), np.int64)
    smallest[sorted_windows] = np.repeat(np.minimum.reduceat(least[segment[sorted_windows]], starts),
                                         np.diff(np.append(starts, len(new))))
    which, own, at = occurrences(segments, segment, offset)
    later = smallest[which] < ranks[own]
    yield own[later], at[later]


def held_earlier(ranks: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal runs, those of texts after the first are repeats, and those of the first stand for all."""
    later = ranks > np.repeat(np.minimum.reduceat(ranks, starts), sizes) if len(ranks) else np.zeros(0, bool)
    return later, ~later


def remove_earlier_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every ``window``-byte string that a document with a smaller doc_id holds too.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (the remaining UTF-8 bytes). Overlapping
    strings all count, and are looked up in the whole input, not in what is left. Null texts are empty. Rows without
    doc_id come after all others; rows that share one do not affect each other. An empty table gives an empty result.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("rank"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")) \
        .withColumn("name", F.xxhash64("text"))
    facts = texts.groupBy("name").agg(F.min("rank").alias("fact"))
    found = repeats(texts, F.col("rank"), facts, lambda text: np.frombuffer(text, np.uint8), "u1", window,
                    window * 2 // 5, held_earlier, lambda segments: earlier_strings(segments, window))
    known = facts.join(found, "name", "left").withColumnRenamed("name", "other")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            columns = (batch[c] for c in ("rank", "text", "fact", "runs"))
            for rank, text, first, runs in zip(*columns, strict=True):
                own = np.frombuffer(text, np.uint8)
                # An equal text of an earlier document holds every string of this one.
                gone = np.full(len(own), len(own) >= window) if rank > first else \
                    covered(runs, len(own), window)
                spans = int(gone[:1].sum() + (gone[1:] > gone[:-1]).sum())
                rows.append((rank, len(own), int(gone.sum()), spans, own[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["rank", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(known, F.col("name") == F.col("other")).select("rank", "text", "fact", "runs")
            .mapInPandas(remove, "rank long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.when(F.col("rank") < last, F.col("rank")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of all ``documents`` without strings of earlier ones, as digests."""
    left = remove_earlier_strings(spark.read.parquet(f"{base}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
