"""Jobs that apply the text operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (
    alignment,
    bpe,
    decontamination,
    inner_product,
    language_model,
    lexical,
    licences,
    line_dedup,
    nearest,
    quality,
    simhash,
    toxicity,
)
from hourcast.sources.tables import read_table


def _fold(n: int) -> Column:
    """The documents' fold: crc32 of doc_id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses because others repeat them, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document that close fingerprints lead to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good text; a fifth of the documents is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_fold(5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text")
    return bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that names or quotes a licence."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return licences.scan_licences(docs, licences.fit_licences(spark, docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; a third of the documents is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of the others; a seventh is never learned from."""
    return language_model.score_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), folds=7, held_out=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of benchmark items."""
    docs, items = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark")
    return decontamination.find_passages(docs, items)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are in all documents."""
    aligned = alignment.align_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"), alignment.pieces_size())
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest whole-number inner product with every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return inner_product.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    index = lexical.build_index(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return lexical.search_index(index, read_table(spark, data_dir, "benchmark"), k=10)
