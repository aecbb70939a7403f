"""Full refresh from Bronze. Each layer must pass its data quality checks to be published."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from tillstream.functions.literals import literal_rows
from tillstream.metrics.validation import validate_semantic_models
from tillstream.operators.checks import Check, run_checks
from tillstream.plans.models import GOLD, SILVER, STAGING, Model, Tables
from tillstream.plans.suites import GOLD_CHECKS, SILVER_CHECKS, STAGING_CHECKS
from tillstream.session import run_concurrently
from tillstream.storage.store import Draft, Release, Store

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "model_name string, column_name string, check_name string, "
    "model_rows bigint, failures bigint, blocking_failures bigint"
)


@dataclass(frozen=True)
class Layer:
    """Models that are built, tested and published together, as tables or as temporary views."""

    name: str
    models: Mapping[str, Model]
    checks: Sequence[Check]
    stored: bool = True

    def without_exemptions(self) -> Layer:
        """Return a copy of the layer in which every check failure is blocking."""
        return replace(
            self, checks=[replace(check, exempt="false") for check in self.checks]
        )


STAGING_LAYER = Layer("staging", STAGING, STAGING_CHECKS, stored=False)
SILVER_LAYER = Layer("silver", SILVER, SILVER_CHECKS)
GOLD_LAYER = Layer("gold", GOLD, GOLD_CHECKS)
LAYERS = {layer.name: layer for layer in (STAGING_LAYER, SILVER_LAYER, GOLD_LAYER)}
SEMANTIC = "semantic"


@dataclass(frozen=True)
class LayerResult:
    """One layer's result. `failed_checks` and `report` are `None` if the layer was skipped."""

    layer: str
    failed_checks: int | None = None
    report: DataFrame | None = None

    @property
    def outcome(self) -> str:
        if self.failed_checks is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


def write_models(models: Mapping[str, Model], tables: Tables, draft: Draft) -> None:
    """Write the models concurrently and update `tables` to read them from the draft."""
    model_dfs = {name: tables[name] for name in models}

    def write_model(name: str) -> DataFrame:
        draft.replace(name, model_dfs[name], models[name].layout)
        return draft.read(name).select(model_dfs[name].columns)

    tables.update(zip(models, run_concurrently(draft.store.spark, write_model, models)))


def run_quality_suite(layer: Layer, tables: Tables) -> LayerResult:
    """Run a layer's data quality checks. The layer fails if any check has a blocking failure."""
    report = run_checks(tables, layer.checks)
    rows = [row.asDict() for row in report.collect()]
    failed_checks = [row for row in rows if row["blocking_failures"]]
    if failed_checks:
        names = ", ".join(
            "{model_name}.{column_name} {check_name}".format(**row)
            for row in failed_checks
        )
        logger.warning(
            "The %s layer failed %d tests: %s", layer.name, len(failed_checks), names
        )
    materialized_report = literal_rows(report.sparkSession, rows, _REPORT_SCHEMA)
    return LayerResult(layer.name, len(failed_checks), materialized_report)


def build_layer(
    layer: Layer, tables: Tables, store: Store, run: Any = None, gated: bool = True
) -> LayerResult:
    """Build, test and publish a layer. If `gated`, a failing layer keeps its previous version.

    `run` is any JSON value that identifies this run; see `published_run`.
    """
    draft = store.draft()
    if layer.stored:
        write_models(layer.models, tables, draft)
    result = run_quality_suite(layer, tables)
    if not (gated and result.failed_checks):
        publish_layer(layer, tables, draft, run)
    return result


def publish_layer(layer: Layer, tables: Tables, draft: Draft, run: Any) -> None:
    """Publish the layer's written tables, or register its temporary views."""
    if not layer.stored:
        for name in layer.models:
            tables[name].createOrReplaceTempView(name)
    _publish_draft(draft, layer.name, run)


def validate_semantic_layer(
    tables: Tables, store: Store, run: Any = None
) -> LayerResult:
    """Validate the metric definitions against the Gold tables, and record the run if they pass."""
    report = validate_semantic_models(tables)
    invalid_elements = [
        row.element_name for row in report.where("NOT is_valid").collect()
    ]
    if invalid_elements:
        logger.warning(
            "The semantic layer has invalid elements: %s", ", ".join(invalid_elements)
        )
    else:
        _publish_draft(store.draft(), SEMANTIC, run)
    return LayerResult(SEMANTIC, len(invalid_elements), report)


def refresh_layers(
    tables: Tables, store: Store, run: Any = None, strict: bool = False
) -> list[LayerResult]:
    """Run staging, Silver, Gold and semantic validation in order, skipping the rest on failure.

    With `strict`, null foreign keys on delete events fail a layer like any other null.
    """
    results: list[LayerResult] = []
    for name in (*LAYERS, SEMANTIC):
        if results and results[-1].outcome != "passed":
            results.append(LayerResult(name))
        elif name == SEMANTIC:
            results.append(validate_semantic_layer(tables, store, run))
        else:
            layer = LAYERS[name].without_exemptions() if strict else LAYERS[name]
            results.append(build_layer(layer, tables, store, run))
    return results


def published_run(release: Release, layer_name: str) -> Any:
    """Return the identifier of the run that last published the layer, if any."""
    return release.notes.get(f"published_run:{layer_name}")


def _publish_draft(draft: Draft, layer_name: str, run: Any) -> None:
    draft.notes[f"published_run:{layer_name}"] = run
    draft.publish()
