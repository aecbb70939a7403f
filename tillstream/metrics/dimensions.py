"""Dimension resolution for grouping and filtering a fact table's metrics.

A dimension name is a column (`country_name`) with an optional entity path prefix
(`customer__country_name`) and, for dates, an optional time grain suffix (`metric_time__month`).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.functions.times import GRAINS, period_start
from tillstream.metrics.definitions import SEMANTIC_MODELS, SemanticModel
from tillstream.operators.joins import lookup_join

METRIC_TIME = "metric_time"

_MODELS_BY_ENTITY = {model.entity: model for model in SEMANTIC_MODELS.values()}

Path = tuple[str, ...]
"""A join path of foreign entities from a fact table. Joins are many-to-one, so none fans out."""


@dataclass(frozen=True)
class Dimension:
    """A column of the model at the end of `path`, truncated to `grain` if one is set."""

    column: str
    path: Path = ()
    grain: str | None = None


@cache
def reachable_dimensions(table: str) -> dict[str, Dimension]:
    """Return the dimensions reachable from a fact table, keyed by name.

    An unqualified column name resolves to the column with the shortest join path.
    """
    fact_model = SEMANTIC_MODELS[table]
    dimensions = dict(_expand_time_grains(METRIC_TIME, fact_model.time_dimension, ()))
    for path, model in _iter_related_models(fact_model):
        for prefix in ((), path or (model.entity,)):
            for name, dimension in _iter_model_dimensions(model, path):
                dimensions.setdefault(_join_name_parts(*prefix, name), dimension)
    return dimensions


def with_dimensions(
    tables: Mapping[str, DataFrame], table: str, dimensions: Mapping[str, Dimension]
) -> DataFrame:
    """Add the requested dimension columns to a fact table, joining only the required models."""
    df = tables[table]
    paths = {
        d.path[:depth]
        for d in dimensions.values()
        for depth in range(1, len(d.path) + 1)
    }
    for path in sorted(paths):
        *prefix, entity = path
        source_model = (
            _MODELS_BY_ENTITY[prefix[-1]] if prefix else SEMANTIC_MODELS[table]
        )
        target_model = _MODELS_BY_ENTITY[entity]
        foreign_key = _join_name_parts(*prefix, source_model.foreign_entities[entity])
        lookup_df = tables[target_model.table]
        renames = {
            column: _join_name_parts(*path, column) for column in lookup_df.columns
        }
        lookup_df = lookup_df.withColumnsRenamed(
            renames | {target_model.key: foreign_key}
        )
        df = lookup_join(df, lookup_df, foreign_key)

    def to_column(dimension: Dimension) -> Column:
        column = _join_name_parts(*dimension.path, dimension.column)
        return period_start(column, dimension.grain) if dimension.grain else col(column)

    return df.withColumns(
        {name: to_column(dimension) for name, dimension in dimensions.items()}
    )


def _join_name_parts(*parts: str) -> str:
    return "__".join(parts)


def _iter_related_models(
    fact_model: SemanticModel,
) -> Iterator[tuple[Path, SemanticModel]]:
    """Yield the fact model and every reachable model with its join path, breadth-first."""
    queue: deque[tuple[Path, SemanticModel]] = deque([((), fact_model)])
    while queue:
        path, model = queue.popleft()
        yield path, model
        queue.extend(((*path, e), _MODELS_BY_ENTITY[e]) for e in model.foreign_entities)


def _expand_time_grains(
    name: str, column: str, path: Path
) -> Iterator[tuple[str, Dimension]]:
    yield name, Dimension(column, path, "day")
    for grain in GRAINS:
        yield _join_name_parts(name, grain), Dimension(column, path, grain)


def _iter_model_dimensions(
    model: SemanticModel, path: Path
) -> Iterator[tuple[str, Dimension]]:
    # A related model's primary key is already exposed as the foreign key that references it.
    primary_entity = {} if path else {model.entity: model.key}
    for entity, key in {**primary_entity, **model.foreign_entities}.items():
        yield entity, Dimension(key, path)
        yield key, Dimension(key, path)
    for column in model.dimensions:
        yield column, Dimension(column, path)
    yield from _expand_time_grains(model.time_dimension, model.time_dimension, path)
