"""From raw documents to token ids: drop poor text, repeated lines, near copies and benchmark leaks, then encode.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with the same
columns; the last one returns the encoded documents.  ``run`` applies them in turn and
writes each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import bpe, decontamination, line_dedup, quality, simhash
from hourcast.sources.storage import write_table
from hourcast.sources.tables import read_table

GOOD = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are good text with a probability below 0.3; empty ones are judged like any others."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one; n_chars follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies."""
    return simhash.keep_one_of_each(docs, words=4, radius=4).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and whether decoding the ids gives the text back."""
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "text")))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), "corpus/" + name.replace(" ", "_"))
    return docs
