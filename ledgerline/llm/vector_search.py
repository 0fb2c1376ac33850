"""Exact nearest vectors by inner product, with a KD-tree for each shard.

Vectors are hashed into shards by id.  Each shard builds a tree by median splits
of its widest dimension and keeps the tight box of every leaf.  No vector in a
box can score more against a query than the box's best corner, so a query visits
leaves in falling order of that bound and stops once it is below the kth score
that it has.  A first pass over one shard gives every query such a kth score,
which the search of the other shards starts from.

Queries go to the shards in blocks.  Vectors that are null, or hold a null or a
number that is not finite, take no part, and only vectors of equal length are
compared.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed

TOP = 5
#: A component x counts as floor(SCALE * x).
SCALE = 256
QUERY_EVERY = 50
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 1_024, 64


class KdTree:
    """The rows of a matrix in leaves, with the tight bounding box of each leaf."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.leaves: list[np.ndarray] = []
        parts = [np.arange(len(points))] if len(points) else []
        while parts:
            rows = parts.pop()
            spread = np.ptp(points[rows], axis=0) if points.shape[1] else np.zeros(1)
            if len(rows) <= leaf_rows or not spread.max():
                self.leaves.append(rows)
                continue
            order = np.argpartition(points[rows, spread.argmax()], len(rows) // 2)
            parts += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, the highest inner product that a point in the leaf's box can have."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Each query's best points as query id, id and score; a query needs none below its ``known`` kth score."""
    tree = KdTree(points)
    if not tree.leaves:
        return []
    bounds = tree.bounds(queries)
    found = []
    for q, order in enumerate(np.argsort(-bounds, axis=1)):
        best_ids, best, least = np.zeros(0, np.int64), np.zeros(0), known[q]
        for leaf in order:
            if bounds[q, leaf] < least:
                break
            rows = tree.leaves[leaf]
            rows = rows[ids[rows] != query_ids[q]]
            scores = points[rows] @ queries[q]
            good = scores >= least
            best_ids, best = np.append(best_ids, ids[rows[good]]), np.append(best, scores[good])
            if len(best) > k:
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                least = max(least, best.min())
        found += [(query_ids[q], i, s) for i, s in zip(best_ids, best, strict=True)]
    return found


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_list()).astype(float)


def _search_pairs(shards: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Searches every shard with the blocks of queries that were sent to it."""

    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            found = search(points["id"].to_numpy(), _matrix(points["v"]), queries["id"].to_numpy(), _matrix(queries["v"]), queries["known"].to_numpy(float), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    keys = ["size", "shard", "block"]
    return shards.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner product, all if there are fewer.

    Both tables have vec_id and embedding; ids are distinct.
    """

    def scaled(df: DataFrame) -> DataFrame:
        whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        return df.filter(whole & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), values.alias("v"), F.size("embedding").alias("size"))

    points, asked = checkpointed(scaled(vectors)), checkpointed(scaled(queries))
    n, m = points.count(), asked.count()
    n_shards, n_blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-m // BLOCK_ROWS))
    placed = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(n_blocks)))

    def searched(shards: list[int], known: DataFrame) -> DataFrame:
        wanted = F.array(*[F.lit(s).cast("long") for s in shards])
        blocks = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
        return _search_pairs(
            placed.filter(F.col("shard").isin(shards)).withColumn("block", F.explode(blocks)),
            known.withColumn("shard", F.explode(wanted)),
            k,
        )

    first = _best(searched([0], asked.withColumn("known", F.lit(float("-inf")))), k)
    if n_shards == 1:
        return first.select("query_id", "rank", "vec_id", "score")
    first = checkpointed(first)
    kth = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("known"))
    rest = searched(list(range(1, n_shards)), asked.join(kth, "id", "left").fillna(float("-inf"), ["known"]))
    return _best(first.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches, among all vectors, of every vector whose id is divisible by QUERY_EVERY."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
