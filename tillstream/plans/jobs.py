"""Jobs that build warehouse models from the Bronze logs in a landing directory.

Jobs that write take the store directory as `out`, defaulting to a scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.entities import Entity
from tillstream.functions.literals import literal_rows
from tillstream.operators.checks import find_failing_values
from tillstream.operators.unions import union_all
from tillstream.plans import refresh
from tillstream.plans.layer_runs import run_layer
from tillstream.plans.models import MODELS, SILVER, Tables, load_landing_tables
from tillstream.plans.suites import ALL_CHECKS
from tillstream.sources.landing import Landing
from tillstream.storage.store import Release, Store

DEFAULT_SCHEDULE = (datetime(2024, 3, 1, tzinfo=UTC), None)
# An initial load, then a Silver rebuild that leaves Gold stale, then a Gold rebuild to catch up.
DEFAULT_LAYER_RUNS = (
    ("build", "silver", DEFAULT_SCHEDULE[0]),
    ("build", "gold", None),
    ("build", "silver", None),
    ("test", "silver", None),
    ("test", "gold", None),
    ("build", "gold", None),
    ("test", "gold", None),
    ("validate", "semantic", None),
)


def stg_customers_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer events with decoded operations, a delete flag and country names."""
    return load_landing_tables(spark, data_dir)["stg_customers_cdc"]


def stg_products_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product events with decoded operations and a delete flag."""
    return load_landing_tables(spark, data_dir)["stg_products_cdc"]


def stg_orders_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order events with decoded operations and a delete flag."""
    return load_landing_tables(spark, data_dir)["stg_orders_cdc"]


def stg_order_items_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-item events with decoded operations and a delete flag."""
    return load_landing_tables(spark, data_dir)["stg_order_items_cdc"]


def customers_current(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest state of each non-deleted customer."""
    return _rebuild_model("customers_current", spark, data_dir, out)


def products_current(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest state of each non-deleted product."""
    return _rebuild_model("products_current", spark, data_dir, out)


def orders_current(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest state of each non-deleted order, with a normalized status."""
    return _rebuild_model("orders_current", spark, data_dir, out)


def order_items_current(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest state of each non-deleted order item."""
    return _rebuild_model("order_items_current", spark, data_dir, out)


def order_status_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each order's status transitions, with the time spent in the previous status."""
    return _rebuild_model("order_status_history", spark, data_dir, out)


def dim_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the customer dimension: names, country and signup date."""
    return _rebuild_model("dim_customers", spark, data_dir, out)


def dim_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the product dimension: name, normalized category and list price."""
    return _rebuild_model("dim_products", spark, data_dir, out)


def fct_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the order fact table, partitioned by order date."""
    return _rebuild_model("fct_orders", spark, data_dir, out)


def fct_order_items(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the item fact table with each order's customer and status, partitioned by order date."""
    return _rebuild_model("fct_order_items", spark, data_dir, out)


def fct_order_status_transitions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the status transition fact table, partitioned by customer id range."""
    return _rebuild_model("fct_order_status_transitions", spark, data_dir, out)


def wide_order_items_analytics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the reporting table that joins each item to its order, customer and product."""
    return _rebuild_model("wide_order_items_analytics", spark, data_dir, out)


def time_spine_daily(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the daily time spine, anchored on the latest ingestion date of the order events."""
    return _rebuild_model("time_spine_daily", spark, data_dir, out)


def staging_layer_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the four staging views and report their 25 data quality checks."""
    tables = load_landing_tables(spark, data_dir)
    return refresh.build_layer(
        refresh.STAGING_LAYER, tables, Store(spark, out), gated=False
    ).report


def silver_layer_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the five Silver tables without a quality gate and report their 26 checks."""
    tables = load_landing_tables(spark, data_dir)
    return refresh.build_layer(
        refresh.SILVER_LAYER, tables, Store(spark, out), gated=False
    ).report


def gold_layer_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the seven Gold tables without a quality gate and report their 43 checks."""
    tables = _materialize_silver(spark, data_dir)
    return refresh.build_layer(
        refresh.GOLD_LAYER, tables, Store(spark, out), gated=False
    ).report


def failing_test_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail any of the 94 data quality checks, so that they can be fixed."""
    return find_failing_values(_materialize_silver(spark, data_dir), ALL_CHECKS)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    schedule: Sequence[datetime | None] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Run the quality-gated refresh for each scheduled time and report what each run published.

    Each run reads the events ingested before its scheduled time; `None` means no cutoff.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    rows = []
    for run_no, cutoff in enumerate(schedule, start=1):
        results = refresh.refresh_layers(
            Tables(_make_log_reader_before(landing, cutoff)), store, run_no
        )
        release = store.latest()
        rows += [
            {
                "run_no": run_no,
                "layer": result.layer,
                "outcome": result.outcome,
                "failed_checks": result.failed_checks,
                "published_run": refresh.published_run(release, result.layer),
                "published_rows": _count_published_rows(release, result.layer),
            }
            for result in results
        ]
    schema = (
        "run_no int, layer string, outcome string, failed_checks bigint, "
        "published_run int, published_rows bigint"
    )
    return literal_rows(spark, rows, schema)


def layer_by_layer_runs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    runs: Sequence[tuple[str, str, datetime | None]] = DEFAULT_LAYER_RUNS,
    run_date: date = date(2024, 4, 5),
) -> DataFrame:
    """Build, test or validate one layer at a time, and report per-model results for each run.

    Each run is a (command, layer, exclusive ingestion cutoff) tuple; `None` means no cutoff.
    A failed run does not stop later runs.
    """
    landing = Landing(spark, data_dir)
    store = Store(spark, out)
    rows = []
    for run_no, (command, layer, cutoff) in enumerate(runs, start=1):
        result = run_layer(
            store, command, layer, _make_log_reader_before(landing, cutoff), run_date
        )
        run_metadata = {"run_no": run_no, "command": command, "layer": layer}
        rows += [run_metadata | model._asdict() for model in result.models]
    schema = (
        "run_no int, command string, layer string, model_name string, "
        "model_rows bigint, failed_checks bigint, blocking_failures bigint"
    )
    return literal_rows(spark, rows, schema)


def _rebuild_model(
    name: str, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    df = load_landing_tables(spark, data_dir)[name]
    return Store(spark, out).save(name, df, MODELS[name].layout).select(df.columns)


def _materialize_silver(spark: SparkSession, data_dir: str) -> Tables:
    """Load the models, materializing Silver in scratch tables since downstream models reuse it."""
    tables = load_landing_tables(spark, data_dir)
    refresh.write_models(SILVER, tables, Store(spark).draft())
    return tables


def _make_log_reader_before(
    landing: Landing, cutoff: datetime | None
) -> Callable[[Entity], DataFrame]:
    if cutoff is None:
        return landing.log
    return lambda entity: landing.log(entity).where(col("ingested_at") < cutoff)


def _count_published_rows(release: Release, layer_name: str) -> int | None:
    models = refresh.LAYERS[layer_name].models if layer_name in refresh.LAYERS else ()
    published_dfs = [
        release.read(name).select(lit(1)) for name in models if name in release
    ]
    return union_all(published_dfs).count() if published_dfs else None
