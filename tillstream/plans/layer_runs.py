"""Run a single command on one layer of an existing warehouse, using its published tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.entities import Entity
from tillstream.metrics.definitions import SEMANTIC_MODELS
from tillstream.metrics.validation import validate_semantic_models
from tillstream.operators.checks import run_checks
from tillstream.operators.unions import union_labelled
from tillstream.plans.models import (
    SILVER,
    Tables,
    make_run_date_override,
    load_ingested_tables,
)
from tillstream.plans.refresh import (
    LAYERS,
    SEMANTIC,
    Layer,
    publish_layer,
    write_models,
)
from tillstream.storage.store import Store

COMMANDS = {"build": tuple(LAYERS), "test": tuple(LAYERS), "validate": (SEMANTIC,)}


class ModelResult(NamedTuple):
    """One model's result. `build` runs no checks, and only `test` reports blocking failures."""

    model_name: str
    model_rows: int
    failed_checks: int | None = None
    blocking_failures: int | None = None


@dataclass(frozen=True)
class LayerRun:
    command: str
    layer: str
    models: list[ModelResult]

    @property
    def failed(self) -> bool:
        return any(model.failed_checks for model in self.models)


def run_layer(
    store: Store,
    command: str,
    layer_name: str,
    read_log: Callable[[Entity], DataFrame] | None = None,
    run_date: date | None = None,
) -> LayerRun:
    """Run `build` or `test` on staging, Silver or Gold, or `validate` on the semantic layer.

    `build` publishes the layer without running checks; the other commands are read-only. Gold is
    built from the published Silver tables, even if stale, with the time spine anchored on
    `run_date` (default: today). Staging and Silver read the logs through `read_log` (default: from
    the store). Raises `MissingTable` if a required table has not been published.
    """
    if layer_name not in COMMANDS.get(command, ()):
        raise ValueError(f"Cannot {command} the {layer_name} layer")
    release = store.latest()
    if layer_name == SEMANTIC:
        invalid_elements = (
            validate_semantic_models(release).where("NOT is_valid").collect()
        )
        failed_checks = Counter(element.model_name for element in invalid_elements)
        row_counts = _sizes(release, SEMANTIC_MODELS).items()
        return LayerRun(
            command,
            layer_name,
            [ModelResult(name, n, failed_checks[name]) for name, n in row_counts],
        )

    layer = LAYERS[layer_name]
    tables = Tables(read_log) if read_log else load_ingested_tables(release)
    if command == "test":
        return LayerRun(
            command, layer_name, _run_tests(layer, release if layer.stored else tables)
        )
    if layer_name == "gold":
        tables.update(
            {name: release[name] for name in SILVER}
            | make_run_date_override(store.spark, run_date)
        )
    return LayerRun(command, layer_name, _run_build(layer, tables, store))


def _run_build(layer: Layer, tables: Tables, store: Store) -> list[ModelResult]:
    draft = store.draft()
    if layer.stored:
        write_models(layer.models, tables, draft)
    publish_layer(layer, tables, draft, run="untested")
    return [
        ModelResult(*name_and_count)
        for name_and_count in _sizes(tables, layer.models).items()
    ]


def _run_tests(layer: Layer, tables: Mapping[str, DataFrame]) -> list[ModelResult]:
    row_counts = _sizes(tables, layer.models)
    failed_checks = Counter()
    blocking_failures = Counter()
    for check in run_checks(tables, layer.checks).collect():
        failed_checks[check.model_name] += check.blocking_failures > 0
        blocking_failures[check.model_name] += check.blocking_failures
    return [
        ModelResult(name, n, failed_checks[name], blocking_failures[name])
        for name, n in row_counts.items()
    ]


def _sizes(tables: Mapping[str, DataFrame], names: Collection[str]) -> dict[str, int]:
    df = union_labelled("model_name", {name: tables[name].select() for name in names})
    return dict.fromkeys(names, 0) | dict(df.groupBy("model_name").count().collect())
