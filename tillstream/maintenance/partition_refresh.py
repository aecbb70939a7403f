"""Incremental refresh of the orders fact table that rewrites only the changed date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillstream.entities import ORDERS
from tillstream.functions.aggregates import money_total
from tillstream.maintenance.merge import IS_KNOWN, merge_latest_events
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all, union_labelled
from tillstream.plans.gold import fct_orders
from tillstream.plans.models import GOLD
from tillstream.plans.silver import get_latest_events, get_active_records
from tillstream.plans.staging import stage_events
from tillstream.storage.layout import Partition
from tillstream.storage.scratch import materialize
from tillstream.storage.store import Store

FACT_TABLE = "fct_orders"


def refresh_order_partitions(
    store: Store, log_df: DataFrame, changes_df: DataFrame
) -> set[Partition]:
    """Apply new events to the fact table built from `log_df` and return the rewritten partitions.

    The log is needed to check whether a change is newer than the stored row. An order whose date
    changes is removed from its old partition, and partitions left empty are dropped.
    """
    draft = store.draft()
    layout = GOLD[FACT_TABLE].layout
    changes_df = materialize(
        get_latest_events(stage_events(changes_df, ORDERS), ORDERS)
    )
    existing_df = lookup_join(
        stage_events(log_df, ORDERS),
        changes_df.select("order_id"),
        "order_id",
        "left_semi",
    )
    updates_df = materialize(
        merge_latest_events(existing_df, changes_df, ORDERS).where(f"NOT {IS_KNOWN}")
    )

    new_df = fct_orders(get_active_records(updates_df, ORDERS))
    old_df = draft.read(FACT_TABLE).join(updates_df, "order_id", "left_semi")
    partitions = layout.partitions_of(union_all([old_df, new_df]))
    if partitions:
        unchanged_df = draft.read(FACT_TABLE, partitions).join(
            updates_df, "order_id", "left_anti"
        )
        draft.replace(FACT_TABLE, unchanged_df.unionByName(new_df), layout, partitions)
        draft.publish()
    return partitions


def refresh_report(
    before_df: DataFrame, after_df: DataFrame, partitions: set[Partition]
) -> DataFrame:
    """Summarize the fact table per order date, before and after rewriting `partitions`."""
    day = col("order_date").cast("string")
    is_rewritten = when(day.isNull(), None in partitions).otherwise(
        day.isin(list(partitions - {None}))
    )
    return (
        union_labelled("version", {"before": before_df, "after": after_df})
        .groupBy("order_date")
        .agg(
            expr("count_if(version = 'before') AS rows_before"),
            expr("count_if(version = 'after') AS rows_after"),
            money_total(expr("if(version = 'after', order_amount, NULL)")).alias(
                "amount_after"
            ),
            expr("count_if(version = 'after' AND is_delivered) AS delivered_after"),
        )
        .withColumn("rewritten", is_rewritten)
    )
