"""Strict string parsing and casting helpers for the JSON and CSV decoders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Spark's cast would also accept a bare year or time and interpret it in the session time zone.
_ISO_TIMESTAMP_REGEX = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'failed')"
)


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression `expr` to `data_type`, or to null if invalid."""
    if data_type == "string":
        return expr
    if data_type != "timestamp":
        return f"try_cast({expr} AS {data_type})"
    # The cast only accepts a zone offset after seconds, so insert them at position 17 if missing.
    with_seconds = (
        f"if(substring({expr}, 17, 1) = ':', {expr}, overlay({expr}, ':00', 17, 0))"
    )
    return f"if({expr} RLIKE r'{_ISO_TIMESTAMP_REGEX}', try_cast({with_seconds} AS timestamp), NULL)"


def parse_json_object_sql(expr: str, schema: str) -> str:
    """Build SQL that parses `expr` as a struct; null unless it is one object matching `schema`.

    `from_json` ignores trailing content after the first value, so the input is wrapped in a JSON
    document that ends with the input's hash as a sentinel. The parser reaches the hash only after
    consuming the whole input, and the input cannot forge it. `transform` binds the parsed document
    to a variable.
    """
    wrapper_sql = (
        f"""concat('{{"objects":[', {expr}, '],"seal":', xxhash64({expr}), '}}')"""
    )
    wrapper_schema = f"objects array<struct<{schema}>>, seal bigint, failed string"
    parsed_sql = f"from_json({wrapper_sql}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})"
    is_single_object = (
        f"doc.failed IS NULL AND doc.seal = xxhash64({expr}) AND size(doc.objects) = 1"
    )
    return f"transform(array({parsed_sql}), doc -> if({is_single_object}, doc.objects[0], NULL))[0]"


def with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. A single-row generator acts as a barrier to this predicate pushdown.
    """
    fields_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")
