"""Jobs that run the corpus operators with production parameters on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
)

from tillstream.llm.corpus import select_texts_with_id, read_table
from tillstream.llm.decontamination import find_leaks, split_questions_and_answers
from tillstream.llm.line_chunks import remove_repeated_chunks
from tillstream.llm.main_text import extract_main_text
from tillstream.llm.near_duplicates import cluster_near_duplicates
from tillstream.llm.pieces import read_model, tokenize_documents
from tillstream.llm.pseudo_likelihood import fit_masked_model, score_documents
from tillstream.llm.quality import classify_quality, fit_quality_model
from tillstream.llm.repeats import remove_duplicate_substrings
from tillstream.llm.secret_scan import BASE_RULES, RULES, find_secrets
from tillstream.llm.syncmers import Syncmers


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind and verdict, and spans as `kind:start:end`.

    `source` is used as the owner, and each document is treated as a repository. `base_sha256` is
    the digest of the base rules' spans only, which don't depend on the rest of the corpus.
    An assignment's span starts at its name; `value_spans` covers only the value.
    """
    documents = read_table(spark, data_dir, "documents")
    findings = find_secrets(documents, owner="source", repository="doc_id")
    rank = array_position(lit([rule.kind for rule in RULES]), col("kind")).alias("rank")
    finding = struct(
        "start", rank, "end", "kind", "verdict", "value_start", "value_end"
    )
    by_doc = findings.groupBy("doc_id").agg(
        sort_array(collect_list(finding)).alias("found")
    )

    def count_findings(field: str, value: str) -> Column:
        return expr(
            f"bigint(size(filter(found, x -> x.{field} = '{value}'))) AS n_{value}"
        )

    def format_spans(condition: str, prefix: str = "") -> Column:
        formatter = f"x -> concat_ws(':', x.kind, x.{prefix}start, x.{prefix}end)"
        return array_join(
            expr(f"transform(filter(found, x -> {condition}), {formatter})"), ","
        )

    report = (
        select_texts_with_id(documents).select("doc_id").join(by_doc, "doc_id", "left")
    )
    return report.withColumn("found", coalesce("found", array())).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in BASE_RULES),
        sha2(format_spans(f"x.rank <= {len(BASE_RULES)}"), 256).alias("base_sha256"),
        format_spans("true").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        format_spans("x.verdict = 'live'").alias("live_spans"),
        format_spans("true", "value_").alias("value_spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and return each document's score and keep flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify_quality(documents, fit_quality_model(documents)).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, their count, and whether they decode back to its text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), read_model())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a kept-text digest."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and maximum overlap."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        documents, split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    )
    by_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("overlap").alias("max_overlap"),
        array_join(sort_array(collect_list("item_id")), ",").alias("items"),
    )
    report = (
        select_texts_with_id(documents).select("doc_id").join(by_doc, "doc_id", "left")
    )
    report = report.select(
        "doc_id", isnotnull("items").alias("contaminated"), *by_doc.columns[1:]
    )
    return report.fillna({"n_items": 0, "max_overlap": 0.0, "items": ""})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model fitted on the whole corpus."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a closed-syncmer fingerprint for each document."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", Syncmers().fingerprint("text").alias("fingerprint")
    )
