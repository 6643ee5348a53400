"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.alignment import agreement, alignments
from sparkmine.llm.byte_repeats import without_repeated_bytes
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.near_duplicates import near_duplicate_groups
from sparkmine.llm.one_bit_search import nearest_neighbours, usable_vectors
from sparkmine.llm.partial_matching import score_documents
from sparkmine.llm.quality import quality_scores
from sparkmine.llm.resampling import resample
from sparkmine.llm.segmentation import sampled_segmentations
from sparkmine.llm.simhash import half_edited_fingerprints
from sparkmine.llm.top_products import scaled_vectors, top_products
from sparkmine.llm.toxicity import with_toxicity
from sparkmine.llm.word_repeats import without_repeated_words


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity of 0.75 or more."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def half_edited_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of documents and of half-edited versions of them."""
    return half_edited_fingerprints(read(spark, folder, "documents"))


def source_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per drawn document copy of the tempered source mixture."""
    return mix_sources(read(spark, folder, "documents")).select("row.doc_id", "source", "pass", "block", "place", "weight", "exponent")


def top_embedding_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = scaled_vectors(read(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("id % 50 = 0"))


def in_fold(parts: int, part: int) -> Column:
    """Whether the CRC-32 of a document's id, as text, leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_log_probabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return score_documents(read(spark, folder, "documents"), in_fold(7, 2))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scores = with_toxicity(documents, read(spark, folder, "labels"), in_fold(5, 0), name="score")
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"), in_fold(4, 2))


def unrepeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier in the corpus."""
    return without_repeated_bytes(read(spark, folder, "documents"))


def unrepeated_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word passages that occur earlier in the corpus."""
    return without_repeated_words(read(spark, folder, "documents"))


def sampled_segmentations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled subword segmentations of every document, with the SHA-256 of the text they decode to."""
    decoded = sampled_segmentations(read(spark, folder, "documents"), decoded=True)
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def resampled_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its rank among the tenth drawn for their likeness to the benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    vectors = usable_vectors(read(spark, folder, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("id % 100 = 0"))


def tokenizer_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, with a SHA-256 of the groups."""
    aligned = alignments(read(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = agreement(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
