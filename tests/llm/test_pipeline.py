"""Test the corpus pipeline on injected cases. Low-quality text and benchmark data are synthetic."""

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS_WITH_ID,
    documents,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tillstream.llm.pieces import decode

BENCHMARK_ITEM = generate_prose("item", 30)


@pytest.fixture
def folder(spark, tmp_path, model):
    make_df(spark, item_id=[1], text=[BENCHMARK_ITEM]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, model
):
    clean_texts = [generate_prose(seed) for seed in range(60)]
    boilerplate = generate_prose("boilerplate", 300)
    single_line = " ".join(words("one line", 200))
    injected_texts = [
        single_line,
        f"{generate_prose('first', 300)}\n{boilerplate}",
        f"{generate_prose('second', 300)}\n{boilerplate}",
        clean_texts[0],
        f"{single_line} and more",
        f"{generate_prose('host')} {BENCHMARK_ITEM}",
        *(" ".join(f"{word}###" for word in words(f"junk {n}", 100)) for n in range(8)),
    ]
    documents(spark, clean_texts + injected_texts).write.parquet(
        f"{folder}/documents.parquet"
    )
    result = run(spark, folder).withColumn("text", decode("token_ids", model))
    *unchanged_rows, (last_id, truncated_text) = rows(result, "doc_id", "text")
    assert unchanged_rows == list(enumerate(clean_texts + injected_texts[:2]))
    assert last_id == 62
    assert injected_texts[2].startswith(truncated_text)
    assert 300 <= len(truncated_text.split()) < 450


def test_line_dedup_updates_character_count(spark, folder):
    texts = [generate_prose(1, 300), f"{generate_prose(2)}\n{generate_prose(1, 300)}"]
    docs_df = documents(spark, texts).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    _, (_, text, n_chars) = rows(dict(STAGES)["line_dedup"](spark, docs_df, folder))
    assert n_chars == len(text) < len(texts[1])


def test_line_dedup_drops_duplicate_left_with_only_blank_lines(spark, folder):
    docs_df = documents(spark, [f"\n \n{generate_prose(1)}\n\n"] * 2)
    assert rows(dict(STAGES)["line_dedup"](spark, docs_df, folder), "doc_id") == [(0,)]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = make_edge_case_documents(spark)
    result = stage(spark, docs_df, folder)
    ids = [doc_id for (doc_id,) in rows(result, "doc_id")]
    if name == "quality_classifier":
        assert [doc_id for doc_id in ids if doc_id not in (4, 5)] == [3, 3, 2**63 - 1]
    else:
        assert ids == [doc_id for doc_id, _ in EDGE_CASE_ROWS_WITH_ID]
    assert result.dtypes == docs_df.dtypes or name == STAGES[-1][0]
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
