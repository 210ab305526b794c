"""Exact Jaccard join of documents by their word shingles.

Two sets with a similarity of at least ``similarity`` differ in a bounded number of
elements. The universe of shingle hashes is cut into segments. If the segments
together tolerate more differences than that bound, some segment of the two sets must be
alike: equal for a segment indexed by its subset, or equal but for one element for a segment
indexed with its one-deletion neighbourhood. Size bands set the bound, and a
cost model chooses how many segments of either kind a band gets.

Documents that share an index entry form a group. A parity bitmap of each set, whose
bits differ in at most as many places as the sets do, rules out most pairs; the
others are compared exactly. Only links matter that join two components, so a
group of near copies needs about as many comparisons as it has members.

A large group is cut into blocks, so that no task holds all of it. Each block is first compared within
itself and with a few representatives of the group. Sets that are then still outside the
group's main component meet every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.llm.components import components
from wattleaf.llm.words import mix, portions, sequence_hashes, word_hashes
from wattleaf.session import run_dir

SHINGLE = 5
SIMILARITY = Fraction(4, 5)
BLOCK = 1 << 12  # sets of a group that one task compares
REPRESENTATIVES = 16


def shingle_sets(texts: list[bytes], length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``length``-word shingles, A-Z in lower case.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    for part in portions(texts):
        words, _, firsts = word_hashes([text.lower() for text in part])
        shingles = sequence_hashes(words, length)
        for low, high in zip(firsts[:-1], firsts[1:], strict=True):
            n = high - low
            yield np.unique(shingles[low:high - length + 1]) if n >= length else \
                mix(sequence_hashes(words[low:high], n) + np.uint64(n)) if n else np.empty(0, np.uint64)


def most_differences(sizes: int, similarity: Fraction = SIMILARITY) -> int:
    """Elements in one of two similar sets only, at most, if the sets have ``sizes`` elements together."""
    return math.floor(sizes * (1 - similarity) / (1 + similarity))


def band(size: int, similarity: Fraction = SIMILARITY) -> int:
    """Size band; similar sets lie in the same band or in neighbouring ones."""
    return int(math.floor(math.log(size) / -math.log(similarity) + 1e-9))


@cache
def layout(number: int, similarity: Fraction = SIMILARITY) -> tuple[int, int, int]:
    """Segments, how many of them have one-deletion neighbourhoods, and spare tolerance.

    For pairs with one set in band ``number`` and the other there or in the next.
    The cost of a choice is its expected index entries, and segments that hold so few elements
    that unrelated sets may share them. Spare tolerance covers only segments without neighbourhoods.
    """
    top = math.ceil(float(1 / similarity) ** (number + 1) + 1e-6)
    differences = most_differences(top + math.floor(top / similarity), similarity)
    best = None
    for segments in range(1, differences + 16 + differences // 8):
        for deletions in {0, 1, 2, 4, 8, segments} if segments > 2 else range(segments + 1):
            spare = segments + deletions - differences - 1
            if spare < 0 or deletions > segments:
                continue
            share = top / segments
            weak = math.exp(-share) * (1 + share)
            cost = segments + deletions * share + 20 * (deletions * weak + max(0.0, (segments - deletions) * weak - spare))
            if best is None or cost < best[0]:
                best = cost, (segments, deletions, spare)
    return best[1]


def index_entries(elements: np.ndarray, similarity: Fraction = SIMILARITY) -> np.ndarray:
    """Hashes under which a set is indexed, so that similar sets share one at least.

    A segment without elements says nothing and is left out, as far as the spare tolerance allows.
    Those with neighbourhoods stay: each stands for two differences, and may match one that has an element.
    """
    if not len(elements):
        return np.empty(0, np.uint64)
    own, entries = band(len(elements), similarity), []
    spread = mix(elements)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(spread)])
    for number in (own - 1, own):
        segments, deletions, spare = layout(number, similarity)
        part = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(segments + 1, dtype=np.uint64))
        subset = sums[cuts[1:]] - sums[cuts[:-1]]
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64((number + 2) << 32))
        empty = np.flatnonzero(cuts[1:] == cuts[:-1])
        kept = np.ones(segments, bool)
        kept[empty[empty >= deletions][:spare]] = False
        entries.append(mix(subset[kept] ^ salt[kept]))
        near = cuts[deletions]
        at = part[:near].astype(np.int64)
        entries.append(mix((subset[at] - spread[:near]) ^ salt[at]))
    return np.concatenate(entries)


def parity_bitmap(elements: np.ndarray) -> np.ndarray:
    """Bits that each say whether an odd number of elements falls on them; about two bits an element."""
    bits = 1 << max(6, int(len(elements)).bit_length() + 1)
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The same set's bitmap with fewer bits."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _name(elements: np.ndarray) -> int:
    """A set's own hash."""
    return int(mix(elements).sum().astype(np.int64))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, hash and parity bitmap of every document's shingle set."""
    for batch in batches:
        found = [(len(own), _name(own), parity_bitmap(own).tobytes())
                 for own in shingle_sets(list(map(bytes, batch["text"])))]
        yield pd.DataFrame(found, columns=["n", "set_hash", "bitmap"]).assign(id=batch["id"].to_numpy())


def _index(buckets: int, at_once: int = 1 << 22):
    """Deal index entries to buckets, packed with the sets they belong to; equal sets of a task count once."""
    def pack(sets: list[int], entries: list[np.ndarray]) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(sets)), [len(own) for own in entries])
        entry = np.concatenate(entries)
        bucket = (entry % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows, names = [], np.array(sets, np.int64)
        for number in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[number]:cuts[number + 1]]
            which, times = np.unique(owner[own], return_counts=True)
            rows.append((number, entry[own].tobytes(), names[which].tobytes(), times.tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "entries", "sets", "times"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, entries, held, seen = [], [], 0, set()
        for batch in batches:
            for own in shingle_sets(list(map(bytes, batch["text"]))):
                name = _name(own)
                if name in seen or not len(own):
                    continue
                seen.add(name)
                sets.append(name)
                entries.append(index_entries(own))
                held += len(entries[-1])
                if held >= at_once:
                    yield pack(sets, entries)
                    sets, entries, held = [], [], 0
        if sets:
            yield pack(sets, entries)

    return run


def _groups(packed: pd.DataFrame) -> pd.DataFrame:
    """Sets that share an entry, as rows of group, set and group size; entries with the same sets give one group."""
    join = lambda column, kind: np.concatenate([np.frombuffer(part, kind) for part in packed[column]])
    entry, owner = join("entries", np.uint64), np.repeat(join("sets", np.int64), join("times", np.int64))
    order = np.lexsort((owner, entry))
    entry, owner = entry[order], owner[order]
    fresh = np.concatenate([[True], (entry[1:] != entry[:-1]) | (owner[1:] != owner[:-1])])
    entry, owner = entry[fresh], owner[fresh]
    starts = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
    sizes = np.diff(np.append(starts, len(entry)))
    group = np.add.reduceat(mix(owner.view(np.uint64)), starts)
    group, first = np.unique(np.where(sizes > 1, group, np.uint64(0)), return_index=True)
    first = first[sizes[first] > 1]
    sizes = sizes[first]
    at = np.repeat(starts[first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    group = np.add.reduceat(mix(owner.view(np.uint64)), starts)[first]
    return pd.DataFrame({"group": np.repeat(group.view(np.int64), sizes), "set_hash": owner[at], "size": np.repeat(sizes, sizes)})


class Group:
    """Sets that share an index entry, with what tells cheaply which of them can be similar."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[np.ndarray], part: np.ndarray) -> None:
        words = min(map(len, bitmaps))
        self.bits = np.stack([fold(bitmap, words) for bitmap in bitmaps])
        self.sizes, self.part = sizes, part

    def possible(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that may be similar to ``one`` and lie in another component."""
        share = (1 - SIMILARITY) / (1 + SIMILARITY)
        most = (self.sizes[others] + self.sizes[one]) * share.numerator
        others, most = (x[(np.abs(self.sizes[others] - self.sizes[one]) * share.denominator <= most)
                          & (self.part[others] != self.part[one])] for x in (others, most))
        apart = np.bitwise_count(self.bits[others] ^ self.bits[one]).sum(axis=1, dtype=np.int64)
        return others[apart * share.denominator <= most]

    def tree(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pairs that connect all sets which chains of possible pairs connect."""
        left, queue = np.arange(len(self.sizes)), []
        while len(left):
            if not queue:
                queue, left = [int(left[0])], left[1:]
            one = queue.pop()
            near = self.possible(one, left)
            if len(near):
                yield one, near
                queue += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)

    def every(self, asked: int) -> Iterator[tuple[int, np.ndarray]]:
        """All possible pairs with one of the first ``asked`` sets."""
        for one in range(min(asked, len(self.sizes) - 1)):
            near = self.possible(one, np.arange(one + 1, len(self.sizes)))
            if len(near):
                yield one, near


def _blocks(members: DataFrame, parts: int) -> DataFrame:
    """Deal groups to parts; of a large group, a part gets one block and the representatives."""
    blocks = F.ceil(F.col("size") / BLOCK)
    chosen = F.pmod(F.xxhash64("set_hash", F.lit(1)), F.col("size")) < REPRESENTATIVES
    block = F.when(F.col("size") <= BLOCK, F.array(F.lit(0).cast("long"))) \
        .when(chosen, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_hash"), blocks)))
    return members.withColumn("block", F.explode(block)).withColumn("asked", F.lit(True)).withColumn(
        "part", F.when(F.col("size") <= BLOCK, F.pmod("group", F.lit(parts))).otherwise(F.xxhash64("group", "block"))).drop("block")


def _blocks_and_rest(members: DataFrame, parts: int) -> DataFrame:
    """Deal groups to parts, so that any two sets of a group in different components meet, one of them ``asked``.

    Of a large group, a part gets one block, and one block of the sets outside the main component, which are asked.
    """
    large = members.where(F.col("size") > BLOCK).groupBy("group", "component").agg(F.count("*").alias("held")) \
        .groupBy("group").agg(F.max_by("component", "held").alias("main"), (F.sum("held") - F.max("held")).alias("apart")) \
        .where("apart > 0")
    zero, hashed = F.lit(0).cast("long"), F.xxhash64("set_hash")
    blocks, rests = F.ceil(F.col("size") / BLOCK), F.ceil(F.col("apart") / BLOCK)
    place = lambda block, rest, asked: F.struct(block.alias("block"), rest.alias("rest"), F.lit(asked).alias("asked"))
    as_member = F.transform(F.sequence(zero, rests - 1), lambda rest: place(F.pmod(hashed, blocks), rest, False))
    as_rest = F.transform(F.sequence(zero, blocks - 1), lambda block: place(block, F.pmod(hashed, rests), True))
    places = F.when(F.col("size") <= BLOCK, F.array(place(zero, zero, True))) \
        .when(F.col("component") == F.col("main"), as_member).when(F.col("main").isNotNull(), F.concat(as_member, as_rest))
    part = F.when(F.col("size") <= BLOCK, F.pmod("group", F.lit(parts))).otherwise(F.xxhash64("group", "at.block", "at.rest"))
    return members.join(F.broadcast(large), "group", "left").withColumn("at", F.explode(places)) \
        .withColumn("asked", F.col("at.asked")).withColumn("part", part).drop("at", "main", "apart")


def _pairs(every: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of sets to compare exactly: a, b. Without ``every``, only those of the groups' trees."""
    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["group", "asked", "set_hash"], ascending=[True, False, True]) \
            .drop_duplicates(["group", "set_hash"])
        asked = members["asked"].to_numpy()
        names, sizes, part = (members[c].to_numpy() for c in ("set_hash", "n", "component"))
        bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in members["bitmap"]]
        starts = np.flatnonzero(np.diff(members["group"].to_numpy(), prepend=members["group"].iloc[0] - 1))
        found = [np.empty((0, 2), np.int64)]
        for low, high in zip(starts, np.append(starts[1:], len(members)), strict=True):
            if (part[low:high] == part[low]).all():
                continue
            group = Group(sizes[low:high], bitmaps[low:high], part[low:high])
            for one, near in group.every(int(asked[low:high].sum())) if every else group.tree():
                found.append(np.stack([np.full(len(near), names[low + one]), names[low + near]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pd.DataFrame(pairs, columns=["a", "b"])

    return run


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose sets, taken from the texts anew, reach the similarity."""
    for batch in batches:
        keep = []
        for a, b, x, y in zip(batch["a"], batch["b"], shingle_sets(list(map(bytes, batch["text_a"]))),
                              shingle_sets(list(map(bytes, batch["text_b"]))), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            # Rows may share a doc_id: the texts must be those whose sets are meant.
            keep.append((_name(x), _name(y)) == (a, b)
                        and both * SIMILARITY.denominator >= SIMILARITY.numerator * (len(x) + len(y) - both))
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Join documents by similar shingle sets: doc_id, n_shingles, component_id, set_hash.

    Documents are linked if the Jaccard similarity of their sets of 5-word shingles is at least
    0.8; ``component_id`` is the smallest doc_id reachable over links. Null and
    empty texts have an empty set, are linked with nothing and keep their own id.
    Rows without doc_id are compared like others, but name no component. Repeated rows are each
    returned. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("string").alias("id"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    measured = staged(texts.mapInPandas(_measure, "n long, set_hash long, bitmap binary, id string")
                      .withColumn("id", F.col("id").cast("long")), "sets")
    sets = measured.where("n > 0").groupBy("set_hash").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"))
    groups = staged(texts.select("text").mapInPandas(_index(parts), "bucket long, entries binary, sets binary, times binary")
                    .groupBy("bucket").applyInPandas(_groups, "group long, set_hash long, size long").distinct(), "groups")
    members = staged(groups.join(sets, "set_hash"), "members")

    def candidates(components_so_far: DataFrame | None, every: bool) -> DataFrame:
        own = F.col("set_hash")
        known = members.withColumn("component", own) if components_so_far is None else members.join(
            components_so_far, own == F.col("node"), "left").withColumn("component", F.coalesce("component", own))
        known = known.select("group", "set_hash", "size", "n", "bitmap", "component")
        return ((_blocks_and_rest if every else _blocks)(known, parts).drop("size").groupBy("part")
                .applyInPandas(_pairs(every), "a long, b long").distinct())

    likely = staged(candidates(None, every=False), "likely")
    ends = likely.select(F.col("a").alias("set_hash")).union(likely.select("b")).distinct()
    wanted = staged(ends.join(sets.select("set_hash", "id"), "set_hash"), "wanted")
    sources = staged(docs.select(F.col("doc_id").alias("own"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
                     .join(wanted, F.expr("own <=> id")).select("set_hash", "text"), "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda name: sources.select(F.col("set_hash").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_similar, "a long, b long").distinct()

    links = staged(linked(likely), "links")
    rest = candidates(components(links), every=True).join(likely, ["a", "b"], "left_anti")
    found = components(links.union(staged(linked(rest), "more_links")))
    named = (sets.select("set_hash", "id").join(found, F.col("set_hash") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "set_hash")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    lookup = named.join(smallest, "component").select("set_hash", "component_id")
    return measured.join(lookup, "set_hash", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "set_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document, with all its columns, of each group of near duplicates: that with the smallest doc_id.

    Rows without words or without doc_id stay, and so do repeated rows of the chosen document.
    """
    gone = near_duplicate_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("stays")) \
        .where("stays < doc_id").select(F.col("doc_id").alias("gone_id"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, F.col("row.doc_id") == F.col("gone_id"), "left_anti").select("row.*")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
