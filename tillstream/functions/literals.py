"""Helpers for converting small Python values to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that `lit` cannot express, such as a map or an array of structs."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame. Unlike `createDataFrame`, this needs no Python worker."""
    rows_as_array = literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_as_array))
