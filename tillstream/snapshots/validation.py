"""Validate CSV exports against their manifests and the source database's constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr

from tillstream.entities import ENTITIES, Entity
from tillstream.functions.aggregates import total
from tillstream.functions.literals import literal
from tillstream.operators.checks import (
    Check,
    run_checks,
    not_null,
    relationships,
    row_check,
    unique,
)
from tillstream.operators.unions import union_all
from tillstream.sources.exports import parse_valid_rows

# Source database constraints, in addition to key constraints and NOT NULL on every column.
UNIQUE_COLUMNS = ("email",)
MAX_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "email": 255,
    "country": 100,
    "product_name": 255,
    "category": 100,
    "status": 30,
}
NON_NEGATIVE_COLUMNS = ("unit_price", "total_amount")
POSITIVE_COLUMNS = ("quantity",)

_PARENT_TABLES = {
    column: parent for e in ENTITIES for column, parent in e.parents.items()
}
_EXPORT_TABLE_KEY = ["exported_at", "source_table"]


def _build_constraint_checks(entity: Entity) -> list[Check]:
    table, checks = entity.name, []
    for column in entity.source_columns:
        checks.append(not_null(table, column))
        if column in (entity.key, *UNIQUE_COLUMNS):
            checks.append(unique(table, column))
        if column in MAX_LENGTHS:
            within_max_length = f"length({column}) <= {MAX_LENGTHS[column]}"
            checks.append(row_check(table, column, "max_length", within_max_length))
        if column in NON_NEGATIVE_COLUMNS:
            checks.append(row_check(table, column, "non_negative", f"{column} >= 0"))
        if column in POSITIVE_COLUMNS:
            checks.append(row_check(table, column, "positive", f"{column} > 0"))
    return checks


CONSTRAINT_CHECKS = [
    check for entity in ENTITIES for check in _build_constraint_checks(entity)
]
REFERENCE_CHECKS = [
    relationships(entity.name, column, parent)
    for entity in ENTITIES
    for column, parent in entity.parents.items()
]


def check_source_constraints(lines: DataFrame) -> DataFrame:
    """Count violations of each uniqueness, not-null, length and range constraint per export."""
    return _run_checks_per_export(
        _parse_tables(lines), CONSTRAINT_CHECKS, lines
    ).selectExpr(
        "exported_at",
        "model_name AS source_table",
        "column_name",
        "check_name",
        "failures",
    )


def validate_referential_integrity(lines: DataFrame) -> DataFrame:
    """Count orphaned rows per export and foreign key. Rows with a null key count as orphans."""
    checks = [
        *REFERENCE_CHECKS,
        *(not_null(c.model, c.column) for c in REFERENCE_CHECKS),
    ]
    parent = element_at(
        literal(_PARENT_TABLES, "map<string, string>"), col("column_name")
    )
    return (
        _run_checks_per_export(_parse_tables(lines), checks, lines)
        .groupBy(
            "exported_at",
            col("model_name").alias("child_table"),
            col("column_name").alias("child_column"),
            parent.alias("parent_table"),
        )
        .agg(
            expr("max(model_rows) AS child_rows"),
            expr("sum(failures) AS orphan_rows"),
            expr("sum(failures) FILTER (WHERE check_name = 'not_null') AS null_keys"),
            expr(
                "sum(failing_values) FILTER (WHERE check_name != 'not_null') AS missing_keys"
            ),
        )
    )


def validate_row_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare expected and actual row counts per file, and flag whether table totals match."""
    counts = _get_row_counts(lines, manifest, [*_EXPORT_TABLE_KEY, "file_name"])
    completeness_df = counts.groupBy(*_EXPORT_TABLE_KEY).agg(
        (total("actual_rows") == total("expected_rows")).alias("table_complete")
    )
    outcome_sql = """
        CASE WHEN expected_rows IS NULL THEN 'unannounced'
             WHEN actual_rows IS NULL THEN 'missing'
             WHEN actual_rows < expected_rows THEN 'short'
             WHEN actual_rows > expected_rows THEN 'long'
             ELSE 'ok' END"""
    return counts.join(completeness_df, _EXPORT_TABLE_KEY).selectExpr(
        *_EXPORT_TABLE_KEY,
        "file_name",
        "expected_rows",
        "coalesce(actual_rows, 0) AS actual_rows",
        f"{outcome_sql} AS outcome",
        "table_complete",
    )


def assess_exports(
    tables: Mapping[str, DataFrame], lines: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the validation counts used to accept or reject exports, one row per export and table.

    `tables` holds the well-formed rows parsed from `lines`; `lines` is used only for row counts.
    """
    counts = _get_row_counts(lines, manifest, _EXPORT_TABLE_KEY)
    foreign_keys = ", ".join(
        f"'{check.model}.{check.column}'" for check in REFERENCE_CHECKS
    )
    is_foreign_key = f"model_name || '.' || column_name IN ({foreign_keys})"
    check_summary = (
        _run_checks_per_export(tables, CONSTRAINT_CHECKS + REFERENCE_CHECKS, counts)
        .groupBy("exported_at", col("model_name").alias("source_table"))
        .agg(
            expr("max(model_rows) AS well_formed_rows"),
            expr(
                "sum(if(check_name = 'relationships', 0, failures)) AS constraint_failures"
            ),
            expr(f"sum(if({is_foreign_key}, failures, 0)) AS orphan_references"),
        )
    )
    return check_summary.join(counts, _EXPORT_TABLE_KEY, "left").selectExpr(
        *_EXPORT_TABLE_KEY,
        "coalesce(expected_rows, 0) AS expected_rows",
        "coalesce(actual_rows, 0) AS actual_rows",
        "coalesce(actual_rows, 0) - well_formed_rows AS malformed_rows",
        "constraint_failures",
        "orphan_references",
    )


def _parse_tables(lines: DataFrame) -> dict[str, DataFrame]:
    return {entity.name: parse_valid_rows(lines, entity) for entity in ENTITIES}


def _run_checks_per_export(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], exports: DataFrame
) -> DataFrame:
    return run_checks(tables, checks, groups=exports.select("exported_at").distinct())


def _get_row_counts(
    lines: DataFrame, manifest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `expected_rows` and `actual_rows` per group; each is null if its input lacks the group."""
    data_line_flags = lines.selectExpr(*keys, "if(line_no = 1, 0L, 1L) AS data_line")
    return (
        union_all([data_line_flags, manifest.select(*keys, "declared_rows")])
        .groupBy(*keys)
        .agg(
            F.sum("declared_rows").alias("expected_rows"),
            F.sum("data_line").alias("actual_rows"),
        )
    )
