"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer length minus one. One of the two then covers half of
that length, so only words that share a half are compared: in dense tiles of
code points, which give the common prefix and suffix of all pairs at once. A
half that very many words share is cut into blocks, and each pair of blocks is a
tile of its own. Tiles return a summary for each word, never their pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattleaf.session import run_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
BLOCK = 4096
TILE = 256


def runs_of(doc_id: str | None, text: bytes | None, damage: int) -> Iterator[tuple[str, int]]:
    """Words of a text and how often it holds each.

    Words are letter runs with A-Z in lower case. One in ``damage`` of them, chosen by a checksum with the document's
    id, loses a letter, which adds typing errors whose right form is known.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(RUN.findall((text or b"").lower().decode("utf-8", "replace"))).items():
        h = zlib.crc32(run.encode(), start)
        if h % damage == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        yield run, n


def word_counts(docs: DataFrame, least_length: int, least_count: int, damage: int, held: int = 300_000) -> DataFrame:
    """word and n of the words that are long and frequent enough."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for word, n in runs_of(doc_id, text, damage):
                    if len(word) >= least_length:
                        counts[word] += n
                if len(counts) > held:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return (docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every row of ``a`` and every row of ``b``, up to their padding."""
    alive = np.ones((len(a), len(b)), bool)
    length = np.zeros(alive.shape, np.uint16)
    for left, right in zip(a.T, b.T, strict=True):
        alive &= (left[:, None] == right) & (left[:, None] != 0)
        if not alive.any():
            break
        length += alive
    return length


def _padded(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)


def tile_pairs(a: np.ndarray, b: np.ndarray, words: tuple[np.ndarray, np.ndarray], lengths: np.ndarray, longer: int,
               by_prefix: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from ``a`` x ``b`` that are one edit apart, whose longer word has ``longer`` letters.

    ``words`` holds all words padded, forwards and backwards. A pair that shares both halves counts by its prefix only.
    """
    half = longer // 2
    for start in range(0, len(a), TILE):
        rows = a[start:start + TILE]
        prefix = _shared(words[0][rows], words[0][b])
        longest = np.maximum(lengths[rows][:, None], lengths[b])
        near = (longest == longer) & ((prefix >= half) if by_prefix else (prefix < half))
        near &= prefix < longest  # not the same word
        near &= prefix + _shared(words[1][rows], words[1][b]) >= longest - 1
        i, j = np.nonzero(near)
        yield rows[i], b[j]


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word that is near another one in these tiles: how many there are, and the most frequent of them."""
    tile = ["longer", "side", "half", "low", "high"]
    rows = rows.sort_values(tile, ignore_index=True)
    text = [word.encode("latin-1") for word in rows["word"]]
    lengths = np.fromiter(map(len, text), np.int32, len(text))
    words = _padded(text), _padded([word[::-1] for word in text])
    number = rows.groupby(tile, sort=False).ngroup().to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(rows)]
    longer, side, low, high, block = (rows[name].to_numpy() for name in ("longer", "side", "low", "high", "block"))
    found, first = [(np.empty(0, int), np.empty(0, int))], 0
    for start, end, after in zip(edges, edges[1:], [*edges[2:], None], strict=False):
        # Small groups of one kind are compared together: no pair from two of them meets the conditions.
        # Of a group that was cut into blocks, only the first tile has no other block than 0.
        if (after and after - first <= TILE and longer[start] == longer[end] and side[start] == side[end]
                and high[start] == high[end] == 0):
            continue
        own = np.arange(first, end)
        across = low[first] != high[first]
        a, b = (own[block[own] == low[first]], own[block[own] == high[first]]) if across else (own, own)
        for i, j in tile_pairs(a, b, words, lengths, int(longer[first]), side[first] == 0):
            found += [(i, j), (j, i)] if across else [(i, j)]
        first = end
    i, j = map(np.concatenate, zip(*found, strict=True))
    names = rows["word"].to_numpy()
    links = pd.DataFrame({"word": names[i], "near_n": rows["n"].to_numpy()[j], "near": names[j]})
    best = links.sort_values(["near_n", "near"], ascending=[False, True]).drop_duplicates("word")
    best = best.assign(n_near=best["word"].map(links["word"].value_counts()))
    return best[["word", "n_near", "near_n", "near"]].astype({"word": object, "near": object})


def near_words(words: DataFrame, block: int = BLOCK, rows_per_task: int = 50_000) -> DataFrame:
    """word, n_near, form_n and form of all words that have a near word. ``words`` has word and n."""
    length = F.length("word")
    halves = [F.struct(longer.alias("longer"), F.lit(side).alias("side"), F.expr(half).alias("half"))
              for longer, size in ((length, "length(word) div 2"), (length + 1, "(length(word) + 1) div 2"))
              for side, half in ((0, f"left(word, cast({size} as int))"), (1, f"right(word, cast({size} as int))"))]
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    key = ["longer", "side", "half"]
    blocks = F.ceil(F.col("count") / block).cast("int")
    large = rows.groupBy(*key).count().where(F.col("count") > block).select(*key, blocks.alias("blocks"))
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    tiled = (rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", mine).withColumn("tile", F.explode(tiles)).select("word", "n", *key, "block", "tile.*"))
    parts = words.count() * len(halves) // rows_per_task + 1
    part = F.pmod(F.xxhash64(*key, "low", "high"), F.lit(parts))
    found = tiled.groupBy(part.alias("part")).applyInPandas(
        _near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), F.col("best.near").alias("form"))


def with_roots(rows: DataFrame) -> DataFrame:
    """Add the last word that each ``word`` reaches by following ``form``; the word itself if it has none.

    Each round doubles the steps taken. It is written to the shared folder, so lost executors cost no rerun.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "spelling_roots")
    steps, number = rows.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        steps.write.parquet(f"{folder}/{number}")
        steps = spark.read.schema("word string, root string").parquet(f"{folder}/{number}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps, number = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), number + 1
    return rows.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_groups(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2,
                    damage: int = 97) -> DataFrame:
    """Every frequent word with its right form: word, form, root, n, n_near, form_n.

    ``docs`` needs doc_id and text. A word's form is the most frequent word one edit away (of several, the first in
    code-point order), if it is ``ratio`` times as frequent; ``root`` follows the forms to the last. Null and empty texts
    have no words, repeated rows count each, and an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "spelling_groups")
    word_counts(docs, least_length, least_count, damage).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    right = F.col("form_n") >= ratio * F.col("n")
    (words.join(near_words(words), "word", "left")
     .select("word", F.when(right, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(right, F.col("form_n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{folder}/forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return spelling_groups(spark.read.parquet(f"{base}/documents.parquet"))
