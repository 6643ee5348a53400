"""Prepare a folder's documents for training: filter, deduplicate, mix and encode them.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; ``run`` writes every stage's
result as Parquet under the shared checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.jobs import read
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.near_duplicates import near_duplicate_groups
from sparkmine.llm.segmentation import sampled_segmentations
from sparkmine.llm.toxicity import with_toxicity
from sparkmine.llm.word_repeats import cut_repeated_words
from sparkmine.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, taught by all labels, doesn't reject."""
    scored = with_toxicity(docs, read(spark, folder, "labels"), F.lit(False), name="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates, once if its row repeats."""
    kept = docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    twice = docs.groupBy("doc_id").count().where("count > 1")
    return kept if twice.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 20 words or more that occur earlier."""
    carry = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = cut_repeated_words(docs, carry=carry)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by their sources' tempered weights, some repeatedly; the budget is the corpus's size."""
    return mix_sources(docs).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled subword segmentations of each drawn document."""
    return sampled_segmentations(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix),
    ("segmentation", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded training documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
