"""Importance resampling: draw the documents that look most like a target collection.

A document's features are its runs of words, hashed to buckets by CRC-32. A bucket's gain is the log ratio of
its share in the target to its share in all documents, and a document's weight the sum of its features'
gains. Gumbel noise added to the weights turns the highest scores into a sample without replacement.

The CRCs of a batch's distinct features are computed together: features of equal length form a matrix with one
row for each, whose columns update all their CRCs at once, and the results go back to where the features stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm import text as tx
from sparkmine.llm.storage import stored
from sparkmine.operators.indexing import dense_index

#: Longer features, which are few, are hashed one by one.
LONGEST_IN_MATRIX = 256


def crc_table() -> np.ndarray:
    """CRC-32 of each byte value, from the reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


def crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of ``data``, a column of a matrix of equally long runs at a time."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for length, bucket in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > LONGEST_IN_MATRIX:
            out[bucket] = [crc32(data[s : s + length]) for s in starts[bucket].tolist()]
            continue
        matrix = data[starts[bucket][:, None] + np.arange(length)]
        crc = np.full(len(bucket), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = table[(crc ^ column) & 0xFF] ^ crc >> 8
        out[bucket] = ~crc
    return out


def word_separators() -> np.ndarray:
    """Whether each byte value ends a word: every ASCII character but letters and digits."""
    table = np.ones(256, bool)
    for a, b in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[a:b] = False
    return table


class Features:
    """Finds the features of a chunk of texts and their buckets."""

    def __init__(self, longest_run: int, buckets: int) -> None:
        self.longest_run, self.buckets = longest_run, buckets
        self.separators, self.lower, self.values = word_separators(), tx.lower_table(), tx.byte_values()
        self.hasher, self.table = tx.RunHasher(), crc_table()

    def __call__(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all features, the text each is in, and the number of words of each text."""
        words = tx.find_words(texts, self.separators)
        sizes = words.ends - words.starts
        begin = np.cumsum(sizes + 1) - sizes - 1
        data = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        data[np.repeat(begin, sizes) + inside] = self.lower[texts.data[np.repeat(words.starts, sizes) + inside]]
        text, last = tx.owners(words.offsets), np.repeat(words.offsets[1:], np.diff(words.offsets))
        starts, ends, owner = [], [], []
        for n in range(1, self.longest_run + 1):
            head = np.flatnonzero(np.arange(len(begin)) + n <= last)
            starts.append(begin[head])
            ends.append((begin + sizes)[head + n - 1])
            owner.append(text[head])
        starts, ends, owner = map(np.concatenate, (starts, ends, owner))
        kind, names = pd.factorize(self.hasher.runs(self.hasher.sums(self.values[data]), starts, ends))
        example = np.zeros(len(names), np.int64)
        example[kind] = np.arange(len(kind))
        found = crcs(data, starts[example], (ends - starts)[example], self.table) % np.uint32(self.buckets)
        return found[kind].astype(np.int64), owner, np.diff(words.offsets)


def _count(longest_run: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        features, total = Features(longest_run, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                total += np.bincount(features(part)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """(bucket, n): how many features of all ``texts`` fall into each bucket that has any."""
    return texts.mapInArrow(_count(longest_run, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """For each bucket, 1000 times the log ratio of its smoothed shares in ``target`` and ``documents``, rounded down."""
    both = bucket_counts(documents, longest_run, buckets).withColumn("wanted", F.lit(0))
    both = both.union(bucket_counts(target, longest_run, buckets).withColumn("wanted", F.lit(1))).toPandas()
    s, t = (np.bincount(x.bucket.astype(np.int64), x.n, buckets) for x in (both[both.wanted == 0], both[both.wanted == 1]))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weigh(gains, longest_run: int, buckets: int):
    def weigh(batches):
        features = Features(longest_run, buckets)
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                bucket, owner, words = features(part)
                weight, n = np.zeros(len(words), np.int64), np.bincount(owner, minlength=len(words))
                np.add.at(weight, owner, gains.value[bucket])
                columns = [batch.column("doc_id")[part.first : part.last], *map(pa.array, (n, words, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "n_words", "weight"])

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variable, rounded down, that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest_run: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null unless it is drawn.

    Drawn are the ``percent`` of the documents with at least ``least_words`` words that score highest, ties by
    smaller doc_id. ``target`` needs a column text only. Null and empty texts have no features and the weight 0.
    A row that repeats another counts and ranks as a document of its own; a null doc_id ranks after others of
    its score. An empty target or empty documents leave the smoothed shares. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(docs.select("text"), target.select(F.col("text").cast("string")), longest_run, buckets)
    )
    weighed = docs.mapInArrow(_weigh(gains, longest_run, buckets), "doc_id long, n_features long, n_words long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    ranked = dense_index(fit, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank", start=1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    unfit = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(unfit).select("doc_id", "n_features", "weight", "score", "rank")
