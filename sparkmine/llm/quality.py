"""Quality classifier by votes of the nearest labelled documents in a latent-semantic space.

A text's terms are its byte triples, hashed to a fixed number of columns. The main axes of the labelled
documents' term weights span the latent space. Every document is compared with every labelled one there, a
block at a time, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm import text as tx
from sparkmine.llm.toxicity import labelled_sample

TERMS, AXES, NEIGHBOURS = 2048, 48, 15
#: Most training texts taken of each label.
SAMPLE = 3000
#: Each vote counts as its similarity to this power.
SHARPNESS = 8


def term_weights(texts: tx.Texts) -> np.ndarray:
    """Square roots of the shares of hashed byte triples in each text, which begins with two zero bytes for this."""
    begin = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    keys = before = texts.data.astype(np.uint32)
    for shift in (8, 16):
        before = np.append(np.uint32(0), before)[:-1][: len(keys)]
        before[begin] = 0
        keys = keys | before << shift
    column = (keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)
    n = len(texts.offsets) - 1
    counts = np.bincount(tx.owners(texts.offsets) * TERMS + column, minlength=n * TERMS).reshape(n, TERMS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _terms(batches):
    for batch in batches:
        for part in tx.chunks(batch.column("text")):
            weights = term_weights(part)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(weights.astype(np.float32).ravel()), TERMS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("label")[part.first : part.last], lists], ["label", "terms"])


def latent_space(terms: np.ndarray, axes: int = AXES) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the rows and the axes along which they vary most, scaled to even out the first few."""
    mean = terms.mean(0)
    away = terms - mean
    values, vectors = np.linalg.eigh(away.T @ away / max(len(terms) - 1, 1))
    top = np.argsort(-values)[:axes]
    return mean, vectors[:, top] / np.maximum(values[top], 1e-12) ** 0.25


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Weighted share of label 1 among the nearest ``known`` unit vectors of each vector."""
    k = min(neighbours, len(known))
    products = vectors @ known.T
    near = np.argpartition(-products, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(products, near, 1), 1e-6) ** SHARPNESS
    # Sums of many products differ in their last digits with the rows around them, equal texts' scores mustn't.
    return np.round((weight * labels[near]).sum(1) / weight.sum(1), 6)


def _score(model):
    def score(batches):
        mean, axes, known, labels = model.value
        for batch in batches:
            for part in tx.chunks(batch.column("text")):
                n = part.last - part.first
                values = vote(unit((term_weights(part) - mean) @ axes), known, labels) if len(known) else np.zeros(n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.first : part.last], pa.array(values)], ["doc_id", "score"])

    return score


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of 0.7 or more) of every whole text.

    ``held_out`` is a condition on doc_id; such labels aren't learned from. At most ``sample`` labelled texts of
    each label are kept to compare with. Null texts count as empty. Without any label every score is 0. Every
    row gets a row, also one that repeats another. Equal texts have equal scores.
    """
    table = labelled_sample(documents, labels, label, held_out, sample).mapInArrow(_terms, "label int, terms array<float>").toArrow()
    if len(table):
        terms = table.column("terms").combine_chunks().flatten().to_numpy().reshape(-1, TERMS).astype(np.float64)
        mean, axes = latent_space(terms)
        model = mean, axes, unit((terms - mean) @ axes), table.column("label").to_numpy().astype(np.float64)
    else:
        model = None, None, np.zeros((0, AXES)), np.zeros(0)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    scores = rows.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
