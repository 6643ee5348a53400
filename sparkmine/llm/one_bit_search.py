"""Approximate nearest neighbours over randomly rotated one-bit codes.

Vectors are dealt to cells around centres that are fitted on a sample. A vector's code holds the signs of its
randomly rotated direction from its cell's centre, one bit a dimension, with two scalars: the length of that
difference, and the product of the direction with its own signs. They give an unbiased estimate of the inner
product with any query and a bound on its error. Within a cell, only vectors whose distance may, by that bound,
be among the query's nearest are compared in full.

A query visits as many cells as hold the wanted share of the neighbours of sampled queries, so that scattered
data cost more visits instead of recall. Cells are cut into slices, and their queries into parts, of limited
size: neither a crowded cell nor many copies of one vector make a large task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.storage import stored

#: Vectors that the cells are fitted on, and of these the queries that set the number of visits.
SAMPLE, SAMPLE_QUERIES = 16_384, 512
MOST_CELLS = 1024
SLICE_VECTORS, PART_QUERIES = 32_768, 16_384
#: Estimates are wrong by more than this many standard deviations about once in two hundred times.
DEVIATIONS = 2.8
QUERY_BITS = 4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_centres(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """``n`` centres by k-means, started from the first vectors of the sample."""
    centres = sample[:n].copy()
    for _ in range(rounds):
        cell = squared_distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        held = np.bincount(cell, minlength=n)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def visits_for(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """The fewest nearest cells that together hold ``recall`` of the k nearest neighbours within the sample."""
    queries = sample[:SAMPLE_QUERIES]
    if len(sample) <= k + 1:
        return len(centres)
    distance = squared_distances(queries, sample)
    distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argpartition(distance, k - 1, axis=1)[:, :k]
    cell = squared_distances(sample, centres).argmin(1)
    place = squared_distances(queries, centres).argsort(1).argsort(1)
    needed = np.sort(np.take_along_axis(place, cell[near], 1).ravel())
    return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


@dataclass
class Index:
    """What every task needs: the centres and the random rotation, of a width that is a multiple of 64."""

    centres: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of the vectors' differences from ``centres`` and their rotated directions."""
        difference = vectors - centres
        length = np.sqrt((difference * difference).sum(1))
        return length, (difference / np.maximum(length, 1e-300)[:, None]) @ self.rotation[: vectors.shape[1]]

    def codes(self, vectors: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, lengths, and products of the directions with their own signs."""
        length, rotated = self.directions(vectors, self.centres[cell])
        own = np.abs(rotated).sum(1) / np.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1).view(np.int64), length, np.where(length > 0, own, 1.0)


def rotation(width: int, seed: int = 7) -> np.ndarray:
    size = -(-width // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def sign_products(bits: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of rotated ``queries`` with the unit vectors of signs that ``bits`` pack, from counts of bits.

    Query components are rounded to QUERY_BITS bits; each of these makes a plane, laid over the codes.
    """
    low, high = queries.min(1, keepdims=True), queries.max(1, keepdims=True)
    step = np.maximum(high - low, 1e-300) / ((1 << QUERY_BITS) - 1)
    rounded = np.rint((queries - low) / step).astype(np.uint8)
    codes = bits.view(np.uint64)
    ones, total = np.zeros((len(queries), len(codes))), np.zeros((len(queries), len(codes)))
    for w in range(codes.shape[1]):
        ones += np.bitwise_count(codes[:, w])
    for b in range(QUERY_BITS):
        plane = np.packbits(rounded >> b & 1, axis=1).view(np.uint64)
        for w in range(codes.shape[1]):
            total += np.bitwise_count(codes[:, w] & plane[:, w, None]) * float(1 << b)
    return (2 * (low * ones + step * total) - queries.sum(1, keepdims=True)) / np.sqrt(queries.shape[1])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.from_numpy_dtype(rows.dtype)))


def _encode(index):
    def encode(batches):
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column("v"))
            cell = squared_distances(vectors, index.value.centres).argmin(1)
            bits, length, own = index.value.codes(vectors, cell)
            columns = [batch.column("id"), batch.column("v"), pa.array(cell), _lists(bits), pa.array(length), pa.array(own)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "cell", "bits", "length", "own"])

    return encode


def _visit(index, visits: int, held: np.ndarray, k: int):
    """Each query's nearest cells: ``visits`` of them, or more if these hold too few vectors for ``k`` neighbours."""

    def visit(batches):
        for batch in batches:
            if len(batch):
                near = squared_distances(matrix(batch.column("v")), index.value.centres).argsort(1, kind="stable")
                count = np.clip((np.cumsum(held[near], axis=1) <= k).sum(1) + 1, visits, len(held))
                cells = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(near[np.arange(len(held)) < count[:, None]]))
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), cells], ["id", "v", "cells"])

    return visit


def _search(index, k: int):
    def search(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [], [], []
        if len(queries) and len(vectors):
            v, ids, bits = matrix(vectors["v"]), vectors["id"].to_numpy(), matrix(vectors["bits"])
            length, own = vectors["length"].to_numpy(), vectors["own"].to_numpy()
            q, asked = matrix(queries["v"]), queries["id"].to_numpy()
            away, rotated = index.value.directions(q, index.value.centres[key[0].as_py()])
            spread = DEVIATIONS * np.sqrt(np.maximum(1 - own * own, 0) / max(rotated.shape[1] - 1, 1)) / own
            at_once = max(1, (1 << 21) // len(v))
            for a in range(0, len(q), at_once):
                part = slice(a, a + at_once)
                scale = 2 * length * away[part, None]
                likely = length**2 + away[part, None] ** 2 - scale * (sign_products(bits, rotated[part]) / own)
                # The small part covers rounding, which tells where a vector is its cell's centre.
                least = likely - scale * spread - 1e-9 * (length**2 + away[part, None] ** 2)
                for query, name, guess, floor in zip(q[part], asked[part], likely, least):
                    guess[ids == name] = floor[ids == name] = np.inf
                    some = np.argpartition(guess, k - 1)[:k] if len(guess) > k else np.arange(len(guess))
                    bound = ((v[some] - query) ** 2).sum(1).max() if np.isfinite(guess[some]).all() else np.inf
                    near = np.flatnonzero((floor <= bound) & (ids != name))
                    score = np.sqrt(((v[near] - query) ** 2).sum(1))
                    best = np.lexsort((ids[near], score))[:k]
                    found[0].append(np.full(len(best), name))
                    found[1].append(ids[near][best])
                    found[2].append(score[best])
        columns = [np.concatenate(x) if x else np.zeros(0) for x in found]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    return search


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) without null ids and vectors that are null, zero, or hold null or non-finite components.

    Of rows that repeat an id one stays, that of the greatest vector.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda c: c != 0))
    return rows.groupBy("id").agg(F.max("v").alias("v"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.98) -> DataFrame:
    """(query_id, rank, vec_id, score): about ``recall`` of each query's ``k`` nearest vectors of other ids.

    Both tables have id and v, as from ``usable_vectors``. ``score`` is the Euclidean distance of the vectors
    themselves; ties go to the smaller id, and a shorter vector counts as ending in zeros. Every vector is in the
    index; centres and visits are fitted on SAMPLE of them. With few candidates a query gets all of them.
    """
    spark = vectors.sparkSession
    width, n = vectors.agg(F.max(F.size("v")), F.count("*")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    even = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    vectors, queries = (x.select("id", F.when(F.size("v") < width, even).otherwise(F.slice("v", 1, width)).alias("v")) for x in (vectors, queries))
    sample = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"])
    centres = fit_centres(sample, min(MOST_CELLS, len(sample), max(1, round(n**0.5))))
    index = spark.sparkContext.broadcast(Index(centres, rotation(width)))
    visits = visits_for(sample, centres, k, recall)

    coded = stored(vectors.mapInArrow(_encode(index), "id long, v array<double>, cell long, bits array<long>, length double, own double"), "codes")
    cells = coded.groupBy("cell").agg(F.count("*").alias("held")).toPandas()  # at most MOST_CELLS rows
    held = np.bincount(cells.cell, cells.held, len(centres)).astype(np.int64)
    asked = stored(queries.mapInArrow(_visit(index, visits, held, k), "id long, v array<double>, cells array<long>").select("id", "v", F.explode("cells").alias("cell")), "visits")
    slices = coded.groupBy("cell").agg(F.ceil(F.count("*") / SLICE_VECTORS).alias("slices"))
    parts = asked.groupBy("cell").agg(F.ceil(F.count("*") / PART_QUERIES).alias("parts"))
    # One row for each cell, of which there are at most MOST_CELLS.
    sizes = F.broadcast(slices.join(parts, "cell"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = asked.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("slice", numbers("slices"))
    right = coded.join(sizes, "cell").withColumn("slice", F.pmod(F.xxhash64("id"), "slices")).withColumn("part", numbers("parts"))
    place = ["cell", "slice", "part"]
    found = (
        left.select(*place, "id", "v")
        .groupBy(*place)
        .cogroup(right.select(*place, "id", "v", "bits", "length", "own").groupBy(*place))
        .applyInArrow(_search(index, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
