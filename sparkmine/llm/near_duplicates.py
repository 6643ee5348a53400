"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles gets 256 minima. Bands of five minima propose candidates; the
two lowest bits of each minimum, packed in eight longs, estimate a candidate pair's similarity with
the bit matches that chance gives taken off; the pairs left are confirmed on their full sets.

Documents with equal sets are one class and enter once. Members of a band's bucket are first compared
with a few of them only, its pivots, which joins large groups of near copies in linear work; after that,
only members that are still in different components are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm import text as tx
from sparkmine.llm.links import components
from sparkmine.llm.storage import stored

MINIMA = 256
BAND_ROWS = 5
BANDS = MINIMA // BAND_ROWS
PLANES = 2
#: An estimate this far below the threshold is about five standard deviations off.
MARGIN = 0.17
#: Members that all others of a bucket are compared with at first.
PIVOTS = 4
#: Buckets of more members are compared block by block inside tasks, without a row for each pair.
SMALL_BUCKET, BLOCK = 32, 256

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"


def _minima(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(documents, MINIMA) smallest values of seeded permutations of the non-empty sets' members."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
    masks = rng.integers(0, 1 << 32, MINIMA, np.uint32)
    members, out = (sets >> np.uint64(32)).astype(np.uint32), np.empty((MINIMA, len(offsets) - 1), np.uint32)
    work = np.empty_like(members)
    for i in range(MINIMA):
        np.bitwise_xor(members, masks[i], out=work)
        np.multiply(work, factors[i], out=work)
        np.minimum.reduceat(work, offsets[:-1], out=out[i])
    return np.ascontiguousarray(out.T)


def _sketches(shingle_words: int):
    def sketch(batches):
        hasher = tx.WordHasher()
        for batch in batches:
            ids = batch.column("doc_id")
            for part in tx.chunks(batch.column("text")):
                words, hashes = hasher(part)
                sets, offsets = tx.shingles(hashes, words.offsets, shingle_words)
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                digest = np.zeros((2, len(n)), np.uint64)
                bits, bands = np.zeros((len(n), PLANES * MINIMA // 64), np.int64), np.zeros((len(n), BANDS), np.int64)
                if len(full):
                    at = np.append(offsets[:-1][full], len(sets))
                    for k in range(2):
                        digest[k, full] = np.add.reduceat(tx.mix(sets + np.uint64(k + 1)), at[:-1])
                    low = _minima(sets, at)
                    # A minimum's top bits are nearly always zero: scramble before cutting it down.
                    low = tx.mix(low)
                    for plane in range(PLANES):
                        packed = np.packbits((low >> np.uint64(plane) & np.uint64(1)).astype(bool), axis=1)
                        bits[full, plane * 4 : plane * 4 + 4] = packed.view(np.int64)
                    rows = low[:, : BANDS * BAND_ROWS].reshape(len(full), BANDS, BAND_ROWS)
                    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS))
                    for k in range(BAND_ROWS):
                        key = tx.mix(key * np.uint64(tx.BASES[0]) + rows[:, :, k])
                    bands[full] = key.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[part.first : part.last],
                        pa.array(n.astype(np.int64)),
                        *(pa.array(tx.signed(d)) for d in digest),
                        *(
                            pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], np.int32)), pa.array(x.ravel()))
                            for x in (bits, bands)
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
                )

    return sketch


def minhash_sketches(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Set size, set digest, packed bits and band keys of each document."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_sketches(shingle_words), SKETCH)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard estimate from two packed signatures: share of equal cells, less what chance gives."""
    half = MINIMA // 64
    differ = sum(
        (F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + half].bitwiseXOR(b[i + half]))) for i in range(half)), F.lit(0)
    )
    chance = 2.0**-PLANES
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _confirm(shingle_words: int, percent: int):
    def confirm(batches):
        hasher = tx.WordHasher()

        def sets(column):
            for part in tx.chunks(column):
                words, hashes = hasher(part)
                found, offsets = tx.shingles(hashes, words.offsets, shingle_words)
                yield from (found[a:b] for a, b in zip(offsets[:-1], offsets[1:]))

        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _confirm_blocks(shingle_words: int, percent: int):
    """Links between members of two blocks of one bucket, for pairs whose first shared bucket it is."""

    def confirm(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bucket, i, j = key
        hasher, sets = tx.WordHasher(), []
        for part in tx.chunks(pa.array(rows.text, pa.string())):
            words, hashes = hasher(part)
            found, offsets = tx.shingles(hashes, words.offsets, shingle_words)
            sets += [found[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        ids, groups, block = (rows[c].to_numpy() for c in ("doc_id", "component_id", "block"))
        bits, bands, sizes = np.stack(rows.bits).view(np.uint64), np.stack(rows.bands), np.array([len(x) for x in sets])
        band = int(np.argmax((bands == bucket).any(0)))
        half, links = bits.shape[1] // PLANES, []
        others = np.flatnonzero(block == j)
        for x in np.flatnonzero(block == i):
            near = others[(groups[others] != groups[x]) & ((i != j) | (ids[others] > ids[x]))]
            near = near[100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x])]
            unlike = bits[near] ^ bits[x]
            equal = 1 - np.bitwise_count(unlike[:, :half] | unlike[:, half:]).sum(1) / MINIMA
            near = near[(equal - 2.0**-PLANES) / (1 - 2.0**-PLANES) >= percent / 100 - MARGIN]
            near = near[~(bands[near, :band] == bands[x, :band]).any(1)]
            for y in near:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    links.append((ids[x], ids[y]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def _large_bucket_links(placed: DataFrame, sketches: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links across components within large buckets, each pair of whose blocks is a task's work.

    Blocks of a bucket's largest component have negative numbers and meet only those of the other members.
    """
    sizes = placed.groupBy("bucket", "component_id").agg(F.count("*").alias("n")).groupBy("bucket")
    sizes = sizes.agg(F.max_by("component_id", F.struct("n", "component_id")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
    sizes = sizes.select("bucket", "main", F.ceil(F.col("most") / BLOCK).alias("inner"), F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("outer"))
    contents = sketches.select("doc_id", "bits", "bands").join(placed.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = placed.join(sizes, "bucket").join(contents.join(texts.dropDuplicates(["doc_id"]), "doc_id"), "doc_id")
    main, spread = F.col("component_id") == F.col("main"), F.xxhash64("doc_id", "bucket")
    rows = rows.withColumn("block", F.when(main, F.pmod(spread, "inner") - F.col("inner")).otherwise(F.pmod(spread, "outer")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.when(main, F.lit(0).cast("long")).otherwise(-F.col("inner")), F.col("outer") - 1)))
    rows = rows.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    return rows.groupBy("bucket", "i", "j").applyInPandas(_confirm_blocks(shingle_words, percent), "a long, b long")


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The candidate ``pairs`` (a, b) whose full sets are similar enough."""
    if "estimate" not in pairs.columns:
        side = sketches.select("doc_id", "bits")
        pairs = pairs.join(side.toDF("a", "bits_a"), "a").join(side.toDF("b", "bits_b"), "b")
        pairs = pairs.where(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - MARGIN)
    pairs = pairs.select("a", "b")
    read = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return read.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(shingle_words, percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 * shared shingles >= ``percent`` * all their shingles, on sets of
    ``shingle_words`` lower-cased words. ``component_id`` is the smallest doc_id reachable over links,
    and that document is the one kept. Documents without words are linked with nothing. Rows that
    repeat a doc_id with the same text count once; with different texts, the id joins their groups.
    A pair at the threshold is missed with a probability of about two in a million.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sketches = stored(minhash_sketches(texts, shingle_words))
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = stored(full.select("doc_id", "set_a", "set_b", "n_shingles").join(classes, ["set_a", "set_b", "n_shingles"]).select("doc_id", "first_id"))
    firsts = members.where("doc_id = first_id").select("doc_id").distinct()
    sketches_of_firsts = full.select("doc_id", "n_shingles", "bits", "bands").join(firsts, "doc_id", "left_semi")
    rows = sketches_of_firsts.select("doc_id", F.explode("bands").alias("bucket"))
    order = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"] for k in range(PIVOTS)]
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.array_distinct(F.array(*order)).alias("pivots"))
    rows = stored(rows.join(shared.where("members > 1").select("bucket", "members", "pivots"), "bucket"))
    texts = texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi")

    first_pairs = rows.select("doc_id", F.explode("pivots").alias("pivot")).where("doc_id <> pivot")
    first_pairs = first_pairs.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
    links = stored(_links(first_pairs, full, texts, shingle_words, percent))
    found = components(links)
    # Buckets whose members are still apart: compare those members across components.
    placed = rows.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.select("bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"), "members")
    apart = placed.groupBy("bucket").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x < y")
    placed = stored(placed.join(apart.select("bucket"), "bucket", "left_semi"))
    more = _large_bucket_links(placed.where(F.col("members") > SMALL_BUCKET), full, texts, shingle_words, percent)
    placed = placed.where(F.col("members") <= SMALL_BUCKET).drop("members").join(full.select("doc_id", "n_shingles", "bits"), "doc_id")
    left, right = (placed.toDF(*(c if c == "bucket" else f"{c}_{side}" for c in ("id", "bucket", "component", "n", "bits"))) for side in "ab")
    pairs = left.join(right, "bucket").where(
        (F.col("id_a") < F.col("id_b"))
        & (F.col("component_a") != F.col("component_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - MARGIN)
    )
    pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct().join(first_pairs, ["a", "b"], "left_anti").withColumn("estimate", F.lit(True))
    more = more.union(_links(pairs, full, texts, shingle_words, percent))
    same = members.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).where("a < b")
    groups = components(links.union(more).union(same))
    out = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    out = out.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
