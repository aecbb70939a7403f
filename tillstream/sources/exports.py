"""Parse the source database's CSV export lines into typed rows.

A *data line* is any non-header line of a source table's file. It is *well-formed* if it is a single
RFC 4180 record with the expected field count, and every numeric or timestamp field is empty or
valid for its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.entities import Entity
from tillstream.operators.latest import latest_by_key
from tillstream.sources.fields import with_columns_evaluated_once, try_cast_sql

LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "exported_at": "timestamp",
    "source_table": "string",
    "csv_line": "string",
}
FILE_COLUMNS = {
    "file_name": "string",
    "exported_at": "timestamp",
    "source_table": "string",
    "declared_rows": "bigint",
}
LINE_KEY_COLUMNS = ("file_name", "line_no", "exported_at", "source_table")

_FIELD_REGEX = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_UNQUOTE_SQL = (
    """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
)

# Split a line into fields, or null if it isn't one record. Most lines take the unquoted fast path.
# `from_csv` is unsuitable: it accepts stray quotes, drops NUL and reads empty strings as null.
_SPLIT_FIELDS_SQL = rf"""
    CASE WHEN NOT (contains(csv_line, '"') OR contains(csv_line, '\n') OR contains(csv_line, '\r'))
         THEN split(csv_line, ',')
         WHEN csv_line || ',' RLIKE r'^(?:(?:{_FIELD_REGEX}),)++\z'
         THEN transform(regexp_extract_all(csv_line || ',', r'({_FIELD_REGEX}),'), f -> {_UNQUOTE_SQL})
    END"""


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's data lines into source columns by position, adding `is_malformed`.

    Strings are preserved exactly, and empty numbers and timestamps become null. All source columns
    are null for a malformed line.
    """
    column_exprs = [
        f"if(is_malformed, NULL, {name}) AS {name}" for name in entity.source_columns
    ]
    return _parse_and_cast_lines(lines_df, entity).selectExpr(
        *LINE_KEY_COLUMNS, "is_malformed", *column_exprs
    )


def parse_valid_rows(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's well-formed lines, keeping duplicate ids."""
    valid_df = _parse_and_cast_lines(lines_df, entity).where("NOT is_malformed")
    return valid_df.select(*LINE_KEY_COLUMNS, *entity.source_columns)


def parse_deduplicated_records(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse valid rows and deduplicate by export and id, keeping the last occurrence."""
    valid_df = parse_valid_rows(lines_df, entity).where(f"{entity.key} IS NOT NULL")
    deduplicated_df = latest_by_key(
        valid_df, ["exported_at", entity.key], ["file_name", "line_no"]
    )
    return deduplicated_df.select("exported_at", *entity.source_columns)


def list_export_times(lines_df: DataFrame) -> list[int]:
    """Return the distinct export timestamps in epoch microseconds, oldest first."""
    timestamp_rows = (
        lines_df.selectExpr("unix_micros(exported_at)").distinct().collect()
    )
    return sorted(micros for (micros,) in timestamp_rows)


def _parse_and_cast_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    cast_exprs = {}
    malformed_conditions = [
        "fields IS NULL",
        f"size(fields) != {len(entity.source_columns)}",
    ]
    for position, (name, data_type) in enumerate(entity.source_columns.items()):
        field_sql = f"get(fields, {position})"
        cast_exprs[name] = try_cast_sql(field_sql, data_type)
        if data_type != "string":
            malformed_conditions.append(f"({name} IS NULL AND {field_sql} != '')")
    data_lines_df = lines_df.where(f"source_table = '{entity.name}' AND line_no != 1")
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(data_lines_df, {"fields": _SPLIT_FIELDS_SQL}),
        cast_exprs,
    )
    return typed_df.selectExpr(
        "*", f"{' OR '.join(malformed_conditions)} AS is_malformed"
    )
