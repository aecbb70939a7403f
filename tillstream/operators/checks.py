"""Declarative data quality checks, run together with one scan per table and one large shuffle.

Each row emits an *observation* for every applicable check: either an invalid value, or a key to
test for uniqueness or referential integrity. Observations are aggregated by check and value. This
replaces all joins and uses map-side partial aggregation, so skewed values add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, inline

from tillstream.functions.literals import literal
from tillstream.operators.unions import union_all

_UNLIMITED_ROWS = 2**63 - 1
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_CHECK_FIELDS = (
    "check_no int, size_no int, model_name string, column_name string, check_name string, "
    "counts_values boolean"
)
CHECK_KEY_COLUMNS = ("model_name", "column_name", "check_name")


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. The factory functions below build the common ones.

    Attributes:
        applies: SQL predicate selecting the rows that emit an observation.
        reported: The column whose value identifies a violation, if any.
        tolerated: The maximum number of rows that may emit the same observation without failing.
        parent: The referenced table. A value passes if it exists in the same column there.
        exempt: SQL predicate selecting the rows whose failures are non-blocking.
        counts_values: Whether to count distinct failing values instead of failing rows.
    """

    model: str
    column: str
    name: str
    applies: str
    reported: str | None = None
    tolerated: int = 0
    parent: str | None = None
    exempt: str = "false"
    counts_values: bool = False


def not_null(
    model: str, column: str, id_column: str | None = None, exempt: str = "false"
) -> Check:
    """Build a check that fails once per row with a null, identifying the row by `id_column`."""
    return Check(
        model, column, "not_null", f"{column} IS NULL", id_column, exempt=exempt
    )


def unique(model: str, column: str) -> Check:
    """Build a check that fails once per duplicated non-null value."""
    is_not_null = f"{column} IS NOT NULL"
    return Check(
        model, column, "unique", is_not_null, column, tolerated=1, counts_values=True
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that fails once per distinct non-null value that is not in `values`."""
    is_invalid = f"{column} NOT IN ({', '.join(map(_quote_sql_string, values))})"
    return Check(
        model, column, "accepted_values", is_invalid, column, counts_values=True
    )


def relationships(model: str, column: str, parent: str) -> Check:
    """Build a check that fails once per row whose non-null foreign key is missing from `parent`.

    The column must have the same name in both tables.
    """
    return Check(
        model, column, "relationships", f"{column} IS NOT NULL", column, parent=parent
    )


def row_check(model: str, column: str, name: str, condition: str) -> Check:
    """Build a check that fails once per row for which the SQL `condition` is false."""
    return Check(model, column, name, f"NOT ({condition})")


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run the checks and return one row per check, including those that pass.

    The result has `CHECK_KEY_COLUMNS` plus `model_rows`, `failures`, `blocking_failures` and
    `failing_values`. If `groups` is given, every check is evaluated separately for each of its
    rows, and all tables must contain its columns.
    """
    group_by = [] if groups is None else groups.columns
    counts_sql = (
        "struct(sum(rows) AS rows, sum(blocking) AS blocking, count(*) AS values) AS n"
    )
    totals_df = (
        _find_violations(tables, checks, group_by)
        .groupBy(*group_by, "check_no")
        .agg(expr(counts_sql))
    )
    if groups is not None:
        totals_df = union_all([totals_df, groups])
    # Each group's map has at most one entry per check; missing entries are treated as zero.
    totals_map_sql = "map_from_entries(collect_list(if(n IS NULL, NULL, struct(check_no, n)))) AS found"
    return (
        totals_df.groupBy(*group_by)
        .agg(expr(totals_map_sql))
        .select("*", inline(_build_check_metadata(checks)))
        .selectExpr("*", "try_element_at(found, check_no) AS n")
        .selectExpr(
            *group_by,
            *CHECK_KEY_COLUMNS,
            "coalesce(try_element_at(found, size_no).rows, 0) AS model_rows",
            "coalesce(if(counts_values, n.values, n.rows), 0) AS failures",
            "coalesce(if(counts_values, n.values, n.blocking), 0) AS blocking_failures",
            "coalesce(n.values, 0) AS failing_values",
        )
    )


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return `CHECK_KEY_COLUMNS`, `offender` and `row_count` for each check and failing value."""
    return (
        _find_violations(tables, checks, [])
        .where(f"check_no < {len(checks)}")
        .withColumn("check", get(_build_check_metadata(checks), "check_no"))
        .selectExpr(
            *(f"check.{name}" for name in CHECK_KEY_COLUMNS),
            "coalesce(text, CAST(number AS string)) AS offender",
            "rows AS row_count",
        )
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _assign_row_count_ids(checks: Sequence[Check]) -> dict[str, int]:
    """Assign each model a synthetic `check_no` for its row count, following the real checks."""
    models = dict.fromkeys(check.model for check in checks)
    return {model: check_no for check_no, model in enumerate(models, start=len(checks))}


def _build_check_metadata(checks: Sequence[Check]) -> Column:
    row_count_ids = _assign_row_count_ids(checks)
    entries = [
        {
            "check_no": check_no,
            "size_no": row_count_ids[check.model],
            "model_name": check.model,
            "column_name": check.column,
            "check_name": check.name,
            "counts_values": check.counts_values,
        }
        for check_no, check in enumerate(checks)
    ]
    return literal(entries, f"array<struct<{_CHECK_FIELDS}>>")


def _build_observation_sql(
    table_name: str, dtypes: Mapping[str, str], checks: Sequence[Check]
) -> Iterator[str]:
    """Yield a SQL expression for each observation that a row of the table can emit."""

    def build_struct(
        check_no: int, column: str | None, row_count: int, max_rows: int, exempt="false"
    ) -> str:
        # Avoid casting integer keys to strings, to keep the large shuffle compact.
        is_integer = column is not None and dtypes[column] in _INTEGER_TYPES
        number_sql, text_sql = (
            (column, "NULL") if is_integer else ("NULL", column or "NULL")
        )
        return (
            f"struct({check_no} AS check_no, CAST({number_sql} AS bigint) AS number, "
            f"CAST({text_sql} AS string) AS text, {row_count} AS rows, "
            f"if({exempt}, 0, {row_count}) AS blocking, {max_rows}L AS tolerated)"
        )

    for check_no, check in enumerate(checks):
        if check.model == table_name:
            observation = build_struct(
                check_no, check.reported, 1, check.tolerated, check.exempt
            )
            yield f"if({check.applies}, {observation}, NULL)"
        if check.parent == table_name:
            yield build_struct(check_no, check.column, 0, _UNLIMITED_ROWS)
    if table_name in (row_count_ids := _assign_row_count_ids(checks)):
        yield build_struct(row_count_ids[table_name], None, 1, 0)


def _find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], group_by: Sequence[str]
) -> DataFrame:
    def explode_observations(table_name: str) -> DataFrame:
        df = tables[table_name]
        observations_sql = ", ".join(
            _build_observation_sql(table_name, dict(df.dtypes), checks)
        )
        return df.selectExpr(*group_by, f"explode(array({observations_sql})) AS piece")

    table_names = dict.fromkeys(
        name for c in checks for name in (c.model, c.parent) if name
    )
    return (
        union_all(map(explode_observations, table_names))
        .where("piece IS NOT NULL")
        .groupBy(*group_by, "piece.check_no", "piece.number", "piece.text")
        .agg(
            expr("sum(piece.rows) AS rows"),
            expr("sum(piece.blocking) AS blocking"),
            expr("max(piece.tolerated) AS tolerated"),
        )
        .where("rows > tolerated")
    )
