"""Query plan properties that determine whether the jobs scale to large, skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from tillstream.catalogue import all_jobs
from tillstream.entities import ORDERS
from tillstream.metrics.query import MetricRequest, query_metrics
from tillstream.operators.checks import run_checks
from tillstream.operators.joins import lookup_join
from tillstream.operators.latest import latest_by_key
from tillstream.plans import jobs
from tillstream.plans.models import (
    GOLD,
    load_landing_tables,
    filter_customer_transitions,
)
from tillstream.plans.suites import STAGING_CHECKS
from tillstream.snapshots import load
from tillstream.snapshots.validation import assess_exports
from tillstream.sources.landing import Landing
from tillstream.sources.messages import parse_change_events
from tillstream.streaming.sinks import await_all, publish_batches


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def tables(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    configure({"spark.sql.debug.maxToStringFields": "99"})
    return load_landing_tables(spark, awkward_dir)


def test_current_state_applies_group_limit_before_single_shuffle(tables):
    plan = get_physical_plan(tables["orders_current"])
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_status_history_shuffles_and_sorts_once(tables):
    plan = get_physical_plan(tables["order_status_history"])
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_check_suite_scans_each_table_once_without_joins(tables):
    plan = get_physical_plan(run_checks(tables, STAGING_CHECKS))
    assert (plan.count("FileScan"), plan.count("Join")) == (4, 0)


def test_metric_query_prunes_unused_tables_and_columns(tables):
    plan = get_physical_plan(
        query_metrics(tables, MetricRequest(["order_count"], ["order_status"]))
    )
    assert plan.count("FileScan") == 1
    assert "total_amount" not in plan
    assert "source_connector" not in plan


def test_cross_model_metrics_do_not_recompute_orders(spark, tables, awkward_dir):
    assert "orders_cdc" not in get_physical_plan(
        all_jobs()["metrics_across_models"](spark, awkward_dir)
    )


def test_gold_layouts_avoid_range_partition_sampling(tables):
    for name, model in GOLD.items():
        assert "rangepartitioning" not in get_physical_plan(
            model.layout.arrange(tables[name])
        )


def test_export_validation_does_not_reparse_csv(
    spark, tables, awkward_dir, monkeypatch
):
    plans = []

    def spy_assess_exports(*args):
        plans.append(get_physical_plan(assess_exports(*args)))
        return assess_exports(*args)

    monkeypatch.setattr(load, "assess_exports", spy_assess_exports)
    all_jobs()["snapshot_load"](spark, awkward_dir)
    assert "csv_line" not in plans[0]


def test_filters_on_parsed_fields_do_not_reparse_json(spark, tables, awkward_dir):
    events = parse_change_events(Landing(spark, awkward_dir).messages(), ORDERS)
    filtered = events.where("operation = 'c' AND total_amount > 0 AND order_id > 0")
    assert get_physical_plan(filtered).count("from_json") == get_physical_plan(
        events
    ).count("from_json")
    assert f"EqualTo(kafka_topic,{ORDERS.topic})" in get_physical_plan(filtered)


def test_validity_filters_are_not_expanded_to_every_field(spark, tables, awkward_dir):
    events = parse_change_events(
        Landing(spark, awkward_dir).messages(), ORDERS, strict=True
    )
    filters = [
        line for line in get_physical_plan(events).splitlines() if " Filter " in line
    ]
    assert filters
    assert not any("body" in line for line in filters)


def test_filters_prune_fact_table_partitions(spark, tables, awkward_dir, store):
    orders = jobs.fct_orders(spark, awkward_dir, store.path)
    jobs.fct_order_status_transitions(spark, awkward_dir, store.path)
    for df, expected_filter in [
        (orders.where("order_date = '2024-04-04'"), "= 2024-04-04)"),
        (
            filter_customer_transitions(
                store.read("fct_order_status_transitions"), 10_001
            ),
            "= 1)",
        ),
    ]:
        assert (
            expected_filter
            in get_physical_plan(df).split("PartitionFilters: ")[1].split("]")[0]
        )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_lookup_join_handles_skew_between_two_aggregations(spark, configure, key_type):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = f"CAST(if(id % 3 = 0, 0, id % 1000) AS {key_type}) AS key"
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        key_expr, "hash(id) AS amount"
    )
    dimension = latest_by_key(
        spark.range(3_000).selectExpr(key_expr, "id"), ["key"], ["id"]
    )
    totals = (
        lookup_join(facts, dimension, "key")
        .groupBy("key")
        .agg(count("id"), F.sum("amount"))
    )
    assert sum(row[1] for row in totals.collect()) == 90_000
    assert "skew=true" in get_physical_plan(totals)


def test_micro_batches_use_adaptive_query_execution(spark, awkward_dir, store):
    plans = []

    def record_plan(_, batch):
        plans.append(get_physical_plan(batch.groupBy("kafka_partition").count()))

    stream = Landing(spark, awkward_dir).feed().changes(ORDERS)
    await_all(publish_batches(stream, store, "plans", record_plan))
    assert "AdaptiveSparkPlan" in plans[0]
