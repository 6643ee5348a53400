"""Toxicity classifier that is steady under exchanges of identity terms.

A logistic model over the words of a text is fitted to labelled documents. Each training text that names a
group also enters with its identity terms exchanged, and the fit is penalised for every change of score
between the two, so that a neutral mention of a group doesn't count as toxic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkmine.llm import text as tx

#: Terms that may stand for each other in a sentence, one set of groups a line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "hispanic", "latino"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind"),
)
#: Most training texts taken of each label.
SAMPLE = 6000
#: A word is a feature if its rate differs between the labels by this many standard errors.
SIGNIFICANCE = 4.0
STEPS, STEP, RIDGE = 400, 0.1, 1e-4


def word_separator() -> np.ndarray:
    """White space and ASCII punctuation, so that a word counts as the same before a full stop."""
    table = tx.white_space()
    table[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
    return table


def hash_words(words: list[str]) -> np.ndarray:
    hasher = tx.WordHasher(separator=word_separator())
    return np.concatenate([hasher(part)[1] for part in tx.chunks(pa.array([" ".join(words)]))]) if words else np.zeros(0, np.uint64)


def exchanges(terms=IDENTITY_TERMS) -> dict[int, int]:
    """Hash of each identity term to the hash of the next term of its line."""
    out = {}
    for line in terms:
        hashes = hash_words(list(line)).tolist()
        out.update(zip(hashes, hashes[1:] + hashes[:1]))
    return out


def _word_sets(batches):
    hasher = tx.WordHasher(separator=word_separator())
    for batch in batches:
        for part in tx.chunks(batch.column("text")):
            words, hashes = hasher(part)
            found, offsets = tx.distinct_per_text(hashes, tx.owners(words.offsets), len(part.offsets) - 1)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tx.signed(found)))
            yield pa.RecordBatch.from_arrays([batch.column("label")[part.first : part.last], lists], ["label", "words"])


def fit(sets: list[np.ndarray], labels: np.ndarray, terms=IDENTITY_TERMS, steadiness: float = 10.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes (sorted), their weights and the intercept, from each text's distinct word hashes."""
    labels = np.asarray(labels, float)
    swap = exchanges(terms)
    words, column = np.unique(np.concatenate([*sets, np.array(list(swap), np.uint64)]), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column, size = column[: len(row)], [max(1, (labels == v).sum()) for v in (0, 1)]
    rates = [np.bincount(column[labels[row] == v], minlength=len(words)) for v in (0, 1)]
    both = (rates[0] + rates[1] + 1) / len(sets)
    gap = rates[1] / size[1] - rates[0] / size[0]
    strong = np.abs(gap) > SIGNIFICANCE * np.sqrt(both * np.maximum(1 - both, 0) * (1 / size[0] + 1 / size[1]))
    strong |= np.isin(words, np.array(list(swap), np.uint64))
    place = np.cumsum(strong) - 1
    keep = strong[column]
    row, column, words = row[keep], place[column[keep]], words[strong]
    at = {h: i for i, h in enumerate(words.tolist())}
    other = np.array([at.get(swap.get(h), -1) for h in words.tolist()], int)
    named = other[column] >= 0
    n_row, n_from, n_to = row[named], column[named], other[column[named]]
    weights, bias, moments = np.zeros(len(words)), 0.0, np.zeros((2, len(words) + 1))
    importance = np.where(labels == 1, 0.5 / size[1], 0.5 / size[0])
    for t in range(1, STEPS + 1):
        score = bias + np.bincount(row, weights[column], len(sets))
        error = (1 / (1 + np.exp(-score)) - labels) * importance
        change = np.bincount(n_row, weights[n_to] - weights[n_from], len(sets)) * (2 * steadiness / len(sets))
        gradient = np.bincount(column, error[row], len(words)) + RIDGE * weights
        gradient += np.bincount(n_to, change[n_row], len(words)) - np.bincount(n_from, change[n_row], len(words))
        gradient = np.append(gradient, error.sum())
        moments = np.array([[0.9], [0.999]]) * moments + np.array([0.1 * gradient, 0.001 * gradient**2])
        step = STEP * moments[0] / (1 - 0.9**t) / (np.sqrt(moments[1] / (1 - 0.999**t)) + 1e-9)
        weights, bias = weights - step[:-1], bias - step[-1]
    return words, weights, bias


def _score(model, name: str):
    def score(batches):
        features, weights, bias = model.value
        hasher, features = tx.WordHasher(separator=word_separator()), pd.Index(tx.signed(features))
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                words, hashes = hasher(part)
                at = features.get_indexer(tx.signed(hashes))
                hit = np.flatnonzero(at >= 0)
                owner, n = tx.owners(words.offsets)[hit], len(part.offsets) - 1
                pairs = np.unique(owner * max(1, len(features)) + at[hit])
                owner, at = np.divmod(pairs, max(1, len(features)))
                value = bias + np.bincount(owner, weights[at], n)
                yield batch.slice(part.first, n).append_column(name, pa.array(1 / (1 + np.exp(-value))))

    return score


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, size: int) -> DataFrame:
    """(text, label) of at most ``size`` documents of each label, picked by the hash of their id."""
    chosen = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out)
    order = F.xxhash64("doc_id")
    chosen = chosen.where("label = 0").orderBy(order).limit(size).union(chosen.where("label = 1").orderBy(order).limit(size))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), "doc_id").select("text", "label")


def with_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic", sample: int = SAMPLE, name: str = "toxicity") -> DataFrame:
    """``documents`` and a column ``name`` with each whole text's score, from 0 to 1; 0.5 or more is toxic.

    ``held_out`` is a condition on doc_id; such labels aren't learned from. At most ``sample`` training texts
    of each label are used. Null texts count as empty; a text without any feature gets the base score. Without
    labels of both kinds every score is 0. Every row is scored, also one that repeats another.
    """
    table = labelled_sample(documents, labels, label, held_out, sample).mapInArrow(_word_sets, "label int, words array<long>").toArrow()
    known, sets = table.column("label").to_numpy(), table.column("words").combine_chunks()
    if len(set(known.tolist())) == 2:
        flat, offsets = sets.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        model = fit([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], known)
    else:
        model = np.zeros(0, np.uint64), np.zeros(0), -np.inf
    model = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_score(model, name), StructType([*documents.schema, StructField(name, DoubleType())]))
