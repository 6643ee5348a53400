"""Exact top-k search by inner product, pruned a block at a time.

Vectors are dealt to blocks by id range. A block keeps its vectors as one matrix, its forward index, and
the largest and smallest value of each component. For a query, the sum over components of the greater of
query value times maximum and query value times minimum bounds every score in the block. Blocks are taken
by falling bound until it drops below the query's k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 256
BLOCKS_A_TASK = 16
QUERIES_A_TASK = 1024


def scaled_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, v): components as floor(scale * x); rows with a null vector, or null or non-finite components, are left out."""
    x = F.col("v").cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")).select("id", x.alias("v"))
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad)
    return rows.select("id", F.transform("v", lambda c: F.floor(c * scale).cast("double")).alias("v"))


def _matrix(vectors, width: int = 0) -> np.ndarray:
    """Rows of equal width; missing components are 0, which adds nothing to a product."""
    out = np.zeros((len(vectors), max(width, max(map(len, vectors), default=0))))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]


def _search(k: int):
    def search(key, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("id")
            width = max(queries.v.map(len).max(), vectors.v.map(len).max())
            q, m, ids = _matrix(queries.v, width), _matrix(vectors.v, width), vectors.id.to_numpy()
            cuts = range(0, len(m), BLOCK_VECTORS)
            high, low = (np.stack([f(m[c : c + BLOCK_VECTORS], axis=0) for c in cuts]) for f in (np.max, np.min))
            bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
            for own, query, bound in zip(queries.id, q, bounds):
                top, top_ids = np.zeros(0), np.zeros(0, np.int64)
                for b in np.argsort(-bound, kind="stable"):
                    if len(top) == k and bound[b] < top[-1]:
                        break
                    at = slice(b * BLOCK_VECTORS, (b + 1) * BLOCK_VECTORS)
                    other = ids[at] != own
                    scores = np.concatenate([top, (m[at] @ query)[other]])
                    near = np.concatenate([top_ids, ids[at][other]])
                    best = _best(scores, near, k)
                    top, top_ids = scores[best], near[best]
                found["query_id"] += [own] * len(top)
                found["vec_id"] += top_ids.tolist()
                found["score"] += top.astype(np.int64).tolist()
        return pd.DataFrame(found).astype("int64")

    return search


def with_groups(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` with the number ``g`` of their range of ids, and how many ranges there are.

    Ranges are cut at quantiles, so that each holds about as many vectors as a task takes, however ids are spread.
    """
    groups = -(-vectors.count() // (BLOCK_VECTORS * BLOCKS_A_TASK))
    at = vectors.withColumn("_at", F.col("id").cast("double"))
    cuts = sorted(set(at.approxQuantile("_at", [i / groups for i in range(1, groups)], 0.25 / groups))) if groups > 1 else []
    if not cuts:
        return vectors.withColumn("g", F.lit(0).cast("long")), 1
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_at", outputCol="g").transform(at)
    return ranges.withColumn("g", F.col("g").cast("long")).drop("_at"), len(cuts) + 1


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products with other ids' vectors.

    Both tables have id and v, whole numbers held as doubles; products are exact below 2**53. Ties go to
    the smaller id, a shorter vector counts as ending in zeros, and rows that repeat an id count once.
    Each task meets one group of queries with one group of blocks, so neither side is ever gathered.
    """
    vectors, queries = (x.groupBy("id").agg(F.max("v").alias("v")) for x in (vectors, queries))
    vectors, groups = with_groups(vectors)
    query_groups = max(1, -(-queries.count() // QUERIES_A_TASK))
    q = F.pmod(F.xxhash64("id"), F.lit(query_groups))
    left = queries.select("id", "v", q.alias("q"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("g"))
    right = vectors.select("id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_groups - 1).cast("long"))).alias("q"), "g")
    found = left.groupBy("q", "g").cogroup(right.groupBy("q", "g")).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
