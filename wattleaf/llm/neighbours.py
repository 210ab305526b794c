"""Nearest neighbours by a block matrix join over vectors rounded to int8.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks
meets in one task. There an exact product of the int8 vectors gives the
distances of the rounded vectors; as each vector's rounding error is known,
these bound the true distances. Only pairs that can still be among the nearest are
recomputed from the original numbers, and heaps merge the finds of all blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null, has finite components only, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def round_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scale each row to int8: the integers, the scale, and the norm of what rounding lost."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale, axis=1)


def rounded_distances(a: tuple, b: tuple) -> np.ndarray:
    """Distances between the rounded rows of two blocks.

    Products of up to 1000 int8 pairs sum to less than 2**24, so float32 holds them exactly.
    """
    (x, sx, _), (y, sy, _) = a, b
    dot = sum(x[:, i:i + 1000].astype(np.float32) @ y[:, i:i + 1000].astype(np.float32).T.astype(np.float32)
              for i in range(0, x.shape[1], 1000)).astype(np.float64) * (sx * sy.T)
    norm = lambda codes, scale: (codes.astype(np.float64) ** 2).sum(axis=1) * scale[:, 0] ** 2
    return np.sqrt(np.maximum(norm(x, sx)[:, None] + norm(y, sy)[None, :] - 2 * dot, 0))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int, strip: int = 128) -> Iterator[tuple[int, int, float]]:
    """The k nearest candidates of each query within one block, as (query, candidate, distance)."""
    candidates = round_vectors(vectors)
    for low in range(0, len(queries), strip):
        part = round_vectors(queries[low:low + strip])
        about = rounded_distances(part, candidates)
        # The last term covers the rounding of the float64 arithmetic itself.
        slack = part[2][:, None] + candidates[2][None, :] + 1e-7 * (1 + about)
        for row, (query_id, query) in enumerate(zip(query_ids[low:low + strip], queries[low:low + strip], strict=True)):
            other = ids != query_id
            most = (about[row] + slack[row])[other]
            if not len(most):
                continue
            reach = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
            near = np.flatnonzero(other & (about[row] - slack[row] <= reach))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            for i in np.lexsort((ids[near], exact))[:k]:
                yield int(query_id), int(ids[near][i]), float(exact[i])


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding", candidate_rows: int = 16_384, query_rows: int = 16_384) -> DataFrame:
    """The k nearest candidates of every query by Euclidean distance: query_id, rank, vec_id, score.

    Ties go to the smaller id; a candidate with the query's own id is left out.
    Rows without id and vectors that are null, zero or hold null or non-finite
    numbers take no part. Vectors are compared with vectors of the same length. If
    ids repeat, each row counts as a candidate, and repeated queries as one.
    Empty tables give an empty result.
    """
    chosen = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    keep = usable(F.col("vector")) & F.col("id").isNotNull()
    right = candidates.select(chosen).where(keep).withColumn("length", F.size("vector"))
    left = queries.select(chosen).where(keep).dropDuplicates(["id"]).withColumn("length", F.size("vector"))
    tiles = max(1, math.ceil(right.count() / candidate_rows))
    strips = max(1, math.ceil(left.count() / query_rows))
    deal = lambda n: F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = left.withColumn("strip", F.pmod(F.xxhash64("id"), F.lit(strips))).withColumn("tile", every(tiles))
    right = right.withColumn("tile", deal(tiles)).withColumn("strip", every(strips))
    schema = "query_id long, vec_id long, score double"

    def meet(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = [] if a.empty or b.empty else nearest_in_block(
            a["id"].to_numpy(), np.stack(a["vector"]), b["id"].to_numpy(), np.stack(b["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = defaultdict(list)
        for batch in batches:
            for query_id, vec_id, score in batch.itertuples(index=False):
                heap = heaps[query_id]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -vec_id))
        yield pd.DataFrame([(query_id, rank, -vec_id, -score) for query_id, heap in heaps.items()
                            for rank, (score, vec_id) in enumerate(sorted(heap, reverse=True), 1)],
                           columns=["query_id", "rank", "vec_id", "score"])

    keys = ["length", "strip", "tile"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(meet, schema)
    return found.repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours of every hundredth vector of ``embeddings`` among all of them."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
