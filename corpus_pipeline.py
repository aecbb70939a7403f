"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the full output of the previous stage. All stages except the last preserve
their input columns. The first stage drops rows with a null id or no words; if a later stage
receives such rows, it drops null ids and passes null and empty texts through. Stages that compare
documents keep or drop all rows with the same id together. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct

from tillstream.llm.corpus import read_table
from tillstream.llm.decontamination import find_leaks, split_questions_and_answers
from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.near_duplicates import cluster_near_duplicates
from tillstream.llm.pieces import read_model, tokenize_documents
from tillstream.llm.quality import ACCEPTANCE_SCORE, fit_quality_model
from tillstream.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those scoring below the threshold."""
    is_high_quality = fit_quality_model(docs).score("text") >= ACCEPTANCE_SCORE
    return docs.where(isnotnull("doc_id") & is_high_quality)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("bigint"))
    filtered_df = deduped_df.where(
        (col("n_chunks_removed") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return _exclude_documents(docs, cluster_near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    items = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, find_leaks(docs, items))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `token_ids`, token count and round-trip check result."""
    return tokenize_documents(docs, read_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`, also dropping documents with a null id.

    Materializing the excluded ids gives Spark their size, so it can broadcast a small set instead
    of shuffling the document text.
    """
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    docs_with_id = docs.where(isnotnull("doc_id"))
    return docs_with_id.join(
        excluded_ids, docs_with_id["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
