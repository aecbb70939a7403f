"""Validation of the semantic definitions against the built Gold tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstream.entities import to_ddl
from tillstream.functions.literals import literal_rows
from tillstream.metrics.definitions import (
    METRICS,
    SEMANTIC_MODELS,
    SemanticModel,
    list_metrics,
)
from tillstream.metrics.query import metric_value
from tillstream.operators.unions import union_labelled
from tillstream.session import run_concurrently

_ELEMENT_COLUMNS = {
    "model_name": "string",
    "element_kind": "string",
    "element_name": "string",
    "resolves": "boolean",
}


def validate_semantic_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared entity, dimension and metric, with an `is_valid` flag.

    An element is valid if it can be evaluated; a primary entity must also be non-null and unique.
    Entity and dimension columns are also profiled for `null_rows` and `distinct_values`.
    """
    gold_tables = {name: tables[name] for name in SEMANTIC_MODELS}
    spark = next(iter(gold_tables.values())).sparkSession
    metric_results = run_concurrently(
        spark, lambda name: _evaluate_metrics(name, gold_tables[name]), gold_tables
    )

    elements, unpivoted_dfs = [], {}
    for (name, df), values in zip(gold_tables.items(), metric_results):
        kinds = _get_column_kinds(SEMANTIC_MODELS[name])
        existing_columns = [column for column in kinds if column in df.columns]
        elements += [
            (name, kind, column, column in existing_columns)
            for column, kind in kinds.items()
        ]
        elements += [
            (name, "metric", metric, metric in values) for metric in list_metrics(name)
        ]
        if existing_columns:
            unpivoted_dfs[name] = _unpivot_columns(df, existing_columns)

    rows = [dict(zip(_ELEMENT_COLUMNS, element)) for element in elements]
    elements_df = literal_rows(spark, rows, to_ddl(_ELEMENT_COLUMNS))
    profiles_df = _profile_columns(union_labelled("model_name", unpivoted_dfs))
    is_column = "resolves AND element_kind != 'metric'"
    return elements_df.join(
        profiles_df, ["model_name", "element_name"], "left"
    ).selectExpr(
        "model_name",
        "element_kind",
        "element_name",
        f"if({is_column}, coalesce(null_rows, 0), NULL) AS null_rows",
        f"if({is_column}, coalesce(distinct_values, 0), NULL) AS distinct_values",
        "resolves AND (element_kind != 'primary_entity' OR is_key IS NOT FALSE) AS is_valid",
    )


def _get_column_kinds(model: SemanticModel) -> dict[str, str]:
    return {
        model.key: "primary_entity",
        **dict.fromkeys(model.foreign_entities.values(), "foreign_entity"),
        **dict.fromkeys((*model.dimensions, model.time_dimension), "dimension"),
    }


def _evaluate_metrics(table_name: str, df: DataFrame) -> dict[str, object]:
    """Compute the table's metrics over all rows, skipping any that fail to resolve."""
    resolved_exprs = []
    for metric in list_metrics(table_name):
        agg_expr = metric_value(METRICS[metric]).alias(metric)
        try:
            df.agg(agg_expr)
        except AnalysisException:
            continue
        resolved_exprs.append(agg_expr)
    return df.agg(*resolved_exprs).first().asDict() if resolved_exprs else {}


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_columns = [col(column).cast("string") for column in columns]
    return df.select(*string_columns).unpivot(
        [], list(columns), "element_name", "value"
    )


def _profile_columns(unpivoted_df: DataFrame) -> DataFrame:
    return (
        unpivoted_df.groupBy("model_name", "element_name", "value")
        .count()
        .groupBy("model_name", "element_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            expr("count(value) AS distinct_values"),
            expr("bool_and(value IS NOT NULL AND count = 1) AS is_key"),
        )
    )
