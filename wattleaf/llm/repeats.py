"""Bring together all windows of texts that may repeat, whatever texts they lie in.

A text is a sequence of units (bytes or words). Each window of a fixed number of units
is filed under the smallest hash of the short stretches inside it, its anchor. Equal windows
have equal anchors, and neighbouring windows mostly share one, so a text gives few
runs of windows. Runs whose anchor occurs once in all texts cannot hold
repeats and go no further. Where equal runs meet, a hash of all their units settles them at once. Only anchors whose
runs differ leave something to compare: one of each group of equal runs is cut out of its text and dealt by anchor
to shards, where an index can compare them. An anchor with very many different runs is dealt window by window.
The number of shards grows with the texts, so each stays small.

Equal texts are one text here, named by its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattleaf.llm.words import mix, sequence_hashes, span_hashes

Units = Callable[[bytes], np.ndarray]
Settle = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
SHARD = 1 << 23  # bytes of text for each shard
HELD = 1 << 19  # runs that a task collects before it deals them to the shards; dealing takes about 180 bytes for each
HOT = 1 << 14  # different runs of one anchor that still go to one shard
LONGEST = 63  # windows of a run
# A run as one number: from the lowest bit, its number of windows, three marks, its first window, and its shard.
GONE, SENT, ALONE = 1 << 6, 1 << 7, 1 << 8
_START, _SHARD = 9, 40


@dataclass(frozen=True)
class Segments:
    """Distinct runs of one shard: their units one after another, and which texts hold them.

    Segment i has ``lengths[i]`` units. ``segment``, ``text`` and ``start`` tell where each
    occurrence is, and ``fact`` what is known of its text.
    """

    units: np.ndarray
    lengths: np.ndarray
    segment: np.ndarray
    text: np.ndarray
    start: np.ndarray
    fact: np.ndarray


def _short_runs(first: np.ndarray, end: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of runs, with long ones cut into pieces of up to ``LONGEST``."""
    count = np.diff(np.append(first, end)) if np.isscalar(end) else end - first
    if count.max(initial=0) <= LONGEST:
        return first, count
    pieces = -(-count // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(first, pieces) + nth * LONGEST, np.minimum(np.repeat(count, pieces) - nth * LONGEST, LONGEST)


def anchored_runs(hashes: np.ndarray, window: int, stretch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of a text, given by its units' hashes."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, span, wanted = sequence_hashes(hashes, stretch), 1, window - stretch + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    first, count = _short_runs(np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])), n)
    return least[first], first, count


def repeated_within(hashes: np.ndarray, anchors: np.ndarray, stretch: int) -> np.ndarray:
    """Whether a text holds an anchor's stretch at several places, so that one run may repeat itself."""
    found = np.sort(sequence_hashes(hashes, stretch))
    return np.searchsorted(found, anchors, "right") - np.searchsorted(found, anchors) > 1


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes: the lowest byte of each, then the next of each, so that unused high bytes compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    """Undo ``_to_bytes`` for several pieces, one after another."""
    size = np.dtype(kind).itemsize
    pieces = [np.frombuffer(piece, np.uint8).reshape(size, -1).T for piece in column]
    return np.ascontiguousarray(np.concatenate(pieces)).view(kind)[:, 0]


def _deal(texts: list[tuple[int, int]], runs: list[tuple[np.ndarray, ...]], parts: int) -> pd.DataFrame:
    """Runs in one row for each shard they belong to, with the name and fact of the texts that have them.

    The runs of a text are its anchors, hashes of all units, first windows, and numbers of windows with marks.
    """
    owner = np.repeat(np.arange(len(texts)), [len(own[0]) for own in runs])
    anchor, whole, first, count = (np.concatenate(column) for column in zip(*runs, strict=True))
    rest, part = np.divmod(anchor, np.uint64(parts))
    order = np.argsort(part.astype(np.int64), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    columns = [(column[order], kind) for column, kind in ((rest, "u4"), (whole, "u8"), (first, "u4"), (count, "u1"))]
    owner, known, rows = owner[order], np.array(texts, np.int64), []
    for number in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[number], cuts[number + 1])
        which, times = np.unique(owner[own], return_counts=True)
        rows.append((number, *(_to_bytes(column[own].astype(kind)) for column, kind in columns),
                     *(_to_bytes(column) for column in (known[which, 0], known[which, 1], times))))
    return pd.DataFrame(rows, columns=["part", "anchors", "wholes", "firsts", "counts", "names", "facts", "times"])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of several ordered columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def _repeated(settle: Settle, hot: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Of one shard's runs, those that are settled as repeats and those still to compare, once for each text."""
    def run(packed: pd.DataFrame) -> pd.DataFrame:
        anchor, count = _joined(packed["anchors"], "u4"), _joined(packed["counts"], "u1")
        name, fact, times = (_joined(packed[column], "i8") for column in ("names", "facts", "times"))
        order = np.argsort(anchor)
        once = _changes(anchor[order])
        at = order[~once | ~np.append(once[1:], True) | (count[order] > LONGEST)]
        name, fact = np.repeat(name, times)[at], np.repeat(fact, times)[at]
        anchor, count = anchor[at], count[at]
        whole, first = _joined(packed["wholes"], "u8")[at], _joined(packed["firsts"], "u4")[at]
        order = np.lexsort((fact, first, name, whole, anchor))
        # Copies of a text may come from several tasks: the smallest fact counts.
        order = order[_changes(anchor[order], whole[order], name[order], first[order])]
        anchor, whole, name, first, fact, count = (column[order] for column in (anchor, whole, name, first, fact, count))
        new_anchor, new_run = _changes(anchor), _changes(anchor, whole)
        starts = np.flatnonzero(new_run)
        gone, sent = settle(fact, starts, np.diff(np.append(starts, len(fact))))
        group = np.cumsum(new_anchor) - 1
        different = np.bincount(group, new_run)[group]
        sent &= (different > 1) | (count > LONGEST)
        marks = gone * GONE + sent * SENT + (different > hot) * ALONE
        runs = int(packed["part"].iloc[0]) << _SHARD | first.astype(np.int64) << _START | marks | count & LONGEST
        return pd.DataFrame({"name": name, "run": runs})[gone | sent]

    return run


def dealt_runs(units: Units, window: int, stretch: int, parts: int,
               within: bool = False) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """All runs of texts, dealt by anchor to ``parts`` shards, in portions that bound the memory of a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, runs, held, seen = [], [], 0, {}
        for batch in batches:
            for name, text, rank in zip(batch["name"], batch["text"], batch["rank"], strict=True):
                if name in seen and seen[name] <= rank:
                    continue
                seen[name] = rank
                hashes = mix(units(bytes(text)).astype(np.uint64) + np.uint64(1))
                anchor, first, count = anchored_runs(hashes, window, stretch)
                if len(anchor):
                    whole = span_hashes(hashes, first, first + count + window - 1)
                    if within:
                        count = count + (LONGEST + 1) * repeated_within(hashes, anchor, stretch)
                    known.append((name, rank))
                    runs.append((anchor, whole, first, count))
                    held += len(anchor)
                if held >= HELD:
                    dealt = _deal(known, runs, parts)
                    known, runs, held = [], [], 0
                    yield dealt
        if known:
            yield _deal(known, runs, parts)

    return run


def repeats(texts: DataFrame, rank: Column, facts: DataFrame, units: Units, kind: str, window: int, stretch: int,
            settle: Settle, find: Callable[[Segments], Iterator[tuple[np.ndarray, np.ndarray]]],
            within: bool = False) -> DataFrame:
    """Windows of texts that repeat, as runs: name and runs, which ``covered`` reads.

    ``texts`` has name and text (binary), ``rank`` is a number of each, ``facts`` a row per name with a number
    ``fact`` that ``find`` needs. ``units`` turns a text into numbers, and ``kind`` is the numpy type
    that segments hold them in. ``settle`` gets the ranks of texts with equal runs, and where each group of these starts
    and how many it has; it tells which runs are repeats as a whole, and which must be compared with others in place of
    their group. ``find`` gets the segments of a shard and returns
    occurrences (positions in ``segment``) and offsets of windows in them. Without ``within``, windows
    that only repeat within their own text may be missed.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for name, text, runs, fact in zip(*(batch[c] for c in ("name", "text", "runs", "fact")), strict=True):
                if name == last:  # equal texts come one after another
                    continue
                last, runs = name, runs[runs & SENT > 0]
                if not len(runs):
                    continue
                found = units(bytes(text))
                own, part, (first, count) = found.astype(kind), runs >> _SHARD, _bounds(runs)
                alone = runs & ALONE > 0
                if alone.any():
                    single = np.repeat(first[alone] - np.cumsum(count[alone]) + count[alone], count[alone])
                    single += np.arange(len(single))
                    hashes = span_hashes(mix(found.astype(np.uint64) + np.uint64(1)), single, single + window)
                    part = np.append(part[~alone], (hashes % np.uint64(parts)).astype(np.int64))
                    first, count = np.append(first[~alone], single), np.append(count[~alone], np.ones(len(single), np.int64))
                rows += [(number, name, s, fact, own[s:s + n + window - 1].tobytes())
                         for number, s, n in zip(part.tolist(), first.tolist(), count.tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["part", "name", "start", "fact", "units"])

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        segment, distinct = pd.factorize(rows["units"].to_numpy())
        lengths = np.array([len(own) for own in distinct]) // np.dtype(kind).itemsize
        segments = Segments(np.frombuffer(b"".join(distinct), kind), lengths, segment,
                            *(rows[column].to_numpy() for column in ("name", "start", "fact")))
        found = [(segments.text[own], segments.start[own] + offset) for own, offset in find(segments)]
        name, start = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((start, name))
        name, start = name[order], start[order]
        new = np.flatnonzero(_changes(name, start - np.arange(len(start))))
        first, count = _short_runs(start[new], start[new] + np.diff(np.append(new, len(start))))
        owner = np.repeat(name[new], -(-np.diff(np.append(new, len(start))) // LONGEST))
        return pd.DataFrame({"name": owner, "run": first << _START | GONE | count})

    settled = (texts.select("name", "text", rank.alias("rank"))
               .mapInPandas(dealt_runs(units, window, stretch, parts, within),
                            "part long, anchors binary, wholes binary, firsts binary, counts binary, "
                            "names binary, facts binary, times binary")
               .groupBy("part").applyInPandas(_repeated(settle, HOT), "name long, run long")
               .groupBy("name").agg(F.collect_list("run").alias("runs")))
    wanted = settled.join(facts.select("name", "fact"), "name").withColumnRenamed("name", "other")
    # All columns of the texts go along: so the caller's own join by name can use the same shuffle.
    compared = (texts.join(wanted, F.col("name") == F.col("other"))
                .mapInPandas(cut, "part long, name long, start long, fact long, units binary")
                .groupBy("part").applyInPandas(shard, "name long, run long")
                .groupBy("name").agg(F.collect_list("run").alias("more")))
    return settled.join(compared, "name", "left").select(
        "name", F.concat("runs", F.coalesce("more", F.array().cast("array<long>"))).alias("runs"))


def _bounds(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of runs given as numbers."""
    return runs >> _START & (1 << (_SHARD - _START)) - 1, runs & LONGEST


def covered(runs: np.ndarray | None, n: int, window: int) -> np.ndarray:
    """Which of a text's ``n`` units lie in a window that repeats; a text without runs has null."""
    edge = np.zeros(n + 1, np.int64)
    if runs is not None:
        first, count = _bounds(runs[runs & GONE > 0])
        np.add.at(edge, first, 1)
        np.add.at(edge, first + count + window - 1, -1)
    return np.cumsum(edge[:n]) > 0
