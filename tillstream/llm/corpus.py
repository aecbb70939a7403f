"""Shared helpers for corpus operators: input preparation and NumPy processing of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep blocks small: intermediate arrays are many times larger and should fit in the CPU cache.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def select_texts_with_id(documents: DataFrame, **extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols` (as `alias=column`) from rows with a non-null ID.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD. All other columns
    are dropped to avoid name collisions.
    """
    return documents.where(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
        *(col(column).alias(name) for name, column in extra_cols.items()),
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks of bounded size. An oversized row gets its own block."""
    for batch in batches:
        num_rows = batch.num_rows
        if num_rows > BLOCK_ROWS or num_rows > 1 and batch.nbytes > max_bytes:
            yield from split_into_blocks(
                [batch.slice(0, num_rows // 2), batch.slice(num_rows // 2)], max_bytes
            )
        elif num_rows:
            yield batch


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows. It must return the columns declared in `ddl`."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, max_bytes):
            result = pa.record_batch(list(func(block)), schema=schema)
            if result.num_rows:
                yield result

    return df.mapInArrow(process_batches, ddl)
