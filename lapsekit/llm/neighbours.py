"""Nearest vectors by cosine through random projections and kd-trees.

Normal random projections to a few dimensions keep distances in the mean: the
squared ratio of projected to true distance follows a chi-square law.  Each
task holds a part of the vectors in a kd-tree over their projections and visits
its leaves in order of projected distance.  Every vector met is verified in
full, until the chi-square test says that a vector nearer than the ones found
would by now have been met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table

PROJECTED = 12
CONFIDENCE = 0.98
LEAF = 256


def chi_square_cdf(x: np.ndarray | float, degrees: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.asarray(x, float) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def chi_square_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, degrees) < p else (low, middle)
    return high


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors (one a row) brought near length one by powers of two: no digit is lost, and no square overflows or vanishes."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class ProjectedTree:
    """Vectors in a kd-tree over their low-dimensional projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: np.ndarray):
        self._ids, self._vectors, self._projection = ids, vectors, projection
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        points = (vectors / self._norms[:, None]) @ projection
        leaves, open_nodes = [], [np.arange(len(ids))]
        while open_nodes:
            node = open_nodes.pop()
            if len(node) <= LEAF:
                leaves.append(node)
                continue
            axis = np.argmax(np.ptp(points[node], axis=0))
            half = len(node) // 2
            order = node[np.argpartition(points[node, axis], half)]
            open_nodes += order[:half], order[half:]
        self._leaves = leaves
        self._low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._high = np.array([points[leaf].max(axis=0) for leaf in leaves])

    def search(self, own_id: int, query: np.ndarray, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest ``k``, ties to the smaller id; ``stop`` is the chi-square bound."""
        norm = np.sqrt((query * query).sum())
        point = (query / norm) @ self._projection
        outside = np.maximum(0, np.maximum(self._low - point, point - self._high))
        projected = (outside * outside).sum(axis=1)
        ids, cosines = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(projected, kind="stable").tolist():
            if len(ids) == k and projected[leaf] > stop * (2 - 2 * cosines[-1]) + 1e-9:
                break
            node = self._leaves[leaf]
            found = (self._vectors[node] * query).sum(axis=1) / (self._norms[node] * norm)
            if len(ids) == k:
                near = found >= cosines[-1]
                node, found = node[near], found[near]
            near = self._ids[node] != own_id
            ids, cosines = np.concatenate((ids, self._ids[node][near])), np.concatenate((cosines, found[near]))
            order = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[order], cosines[order]
        return ids, cosines


def usable(vector: str | Column) -> Column:
    """True for vectors that have a direction: not null, no null or non-finite component, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(good & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = CONFIDENCE,
    projected: int = PROJECTED,
    rows_per_part: int = 50_000,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Every row is indexed.  Each nearest row is found with about the given
    ``confidence``; scores are exact cosines in double precision.  Vectors are
    compared with those of their own length.  Rows whose vector is unusable
    take no part.  A query is never its own neighbour.  Equal scores go to the
    smaller id.

    The vectors are dealt evenly into parts that fit a task's memory; the
    queries stream through every part, and the few best of each part meet.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), v.alias("vector"), is_query.alias("asks"))
    parts, of_length = 0, []
    for size, n in sorted(map(tuple, rows.groupBy(F.size("vector")).count().collect())):
        of_length.append((size, parts, math.ceil(n / rows_per_part)))
        parts += of_length[-1][2]
    lengths = F.broadcast(vectors.sparkSession.createDataFrame(of_length, "length int, first_part int, parts int"))
    rows = rows.join(lengths, F.size("vector") == F.col("length"))
    stop = chi_square_quantile(confidence, projected)
    own_part = F.col("first_part") + F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("parts")).cast("int")
    all_parts = F.sequence("first_part", F.col("first_part") + F.col("parts") - 1)
    indexed = rows.select(own_part.alias("part"), F.lit(False).alias("asks"), "id", "vector")
    asking = rows.where("asks").select(F.explode(all_parts).alias("part"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tree = [], None
        for batch in batches:
            asks = batch["asks"].to_numpy()
            held.append(batch[~asks])
            if not asks.any():
                continue
            if tree is None:  # the index rows come first
                part = pd.concat(held)
                if part.empty:
                    return
                held_vectors = scaled(np.stack(part["vector"].to_list()))
                projection = np.random.default_rng(seed).standard_normal((held_vectors.shape[1], projected))
                tree = ProjectedTree(part["id"].to_numpy(), held_vectors, projection)
                held = []
            out = []
            for query_id, query in zip(batch["id"][asks], batch["vector"][asks], strict=True):
                out += [(query_id, i, c) for i, c in zip(*tree.search(query_id, scaled(np.asarray(query)[None])[0], k, stop), strict=True)]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (
        indexed.unionByName(asking).repartitionById(max(1, parts), F.col("part")).sortWithinPartitions("asks")
        .mapInPandas(search, "query_id long, vec_id long, score double")
    )
    nearest = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
