"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tillstream.specifications import build_specification_query

LANDING_TABLES = (
    "customers_cdc",
    "products_cdc",
    "orders_cdc",
    "order_items_cdc",
    "change_messages",
    "heartbeat_messages",
    "snapshot_lines",
    "snapshot_files",
)

# Jobs that add a processing-time column: job -> (query for the other columns, timestamp column).
TIMESTAMPED_JOBS = {
    "bronze_customers_ingest": ("customer_changes", "ingested_at"),
    "bronze_products_ingest": ("product_changes", "ingested_at"),
    "bronze_orders_ingest": ("order_changes", "ingested_at"),
    "bronze_order_items_ingest": ("item_changes", "ingested_at"),
    "order_metrics_5m_stream": ("closed_order_windows", "metric_generated_at"),
    "order_metrics_5m_restart": (
        "daily_delivered_order_windows",
        "metric_generated_at",
    ),
}


def run_sql(data_dir, sql):
    """Run a query against the landing tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in LANDING_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir, name):
    """Return the rows of the named reference query as dictionaries."""
    return run_sql(data_dir, build_specification_query(name)).to_pylist()


def assert_job_matches_sql(result, data_dir, name):
    """Assert that a job's column names, types and rows match its reference query."""
    actual = result.toArrow()
    if name in TIMESTAMPED_JOBS:
        name, timestamp_column = TIMESTAMPED_JOBS[name]
        assert actual[timestamp_column].null_count == 0
        actual = actual.drop_columns(timestamp_column)
    assert_same_table(actual, run_sql(data_dir, build_specification_query(name)))


def assert_same_rows(actual, expected):
    """Assert that two DataFrames contain the same rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"


def _column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    ]
    return zip(*(column.to_pylist() for column in columns))


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
