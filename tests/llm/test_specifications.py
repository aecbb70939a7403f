"""Test deduplication jobs against their SQL specifications. The edge-case texts are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpora import words
from tillstream.llm import jobs
from tillstream.specifications import build_specification_query

CHAIN = words("chain", 200)
EDGE_CASE_TEXTS = [
    *[None, "", " \t\n", "Two words", "two\x0bWORDS", "É", "é"] * 2,
    *("𠮷" * count for count in (12, 13, 14, 30)),
    *(" ".join(CHAIN[start : start + 104]) for start in (30, 0, 20, 10, 45)),
]


@pytest.mark.parametrize("job", [jobs.near_dedup, jobs.suffix_array_dedup])
def test_job_matches_sql_specification_on_sample_and_edge_cases(
    spark, data_root, tmp_path, job
):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    texts = sample["text"].to_pylist() + EDGE_CASE_TEXTS
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = connection.sql(
            build_specification_query(job.__name__)
        ).to_arrow_table()
    assert_same_table(job(spark, str(tmp_path)).toArrow(), expected)
