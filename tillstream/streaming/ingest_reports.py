"""Ingestion summary reports, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillstream.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillstream.functions.times import utc_date
from tillstream.operators.unions import union_labelled
from tillstream.sources.feeds import Offsets, is_after
from tillstream.sources.topics import get_change_topic
from tillstream.storage.store import Release, Store
from tillstream.streaming.ingest import read_dead_letters
from tillstream.streaming.order_metrics import ORDER_METRICS, read_order_metrics

_CONTROL_AMOUNTS = {
    CUSTOMERS: "NULL",
    PRODUCTS: "unit_price",
    ORDERS: "total_amount",
    ORDER_ITEMS: "line_amount",
}


def compute_sink_totals(store: Store) -> DataFrame:
    """Compute daily row counts, distinct key counts and control totals for all five sinks."""

    def select_control_columns(
        df: DataFrame, time_col: str, key_expr: str, amount_expr: str
    ) -> DataFrame:
        return df.select(
            utc_date(time_col).alias("sink_day"),
            expr(f"{key_expr} AS key"),
            expr(f"CAST({amount_expr} AS decimal(38,2)) AS amount"),
        )

    release = store.latest()
    sinks = {
        e.log_name: select_control_columns(
            release.read(e.log_name), "source_event_at", e.key, amount_expr
        )
        for e, amount_expr in _CONTROL_AMOUNTS.items()
    }
    sinks[ORDER_METRICS] = select_control_columns(
        read_order_metrics(store),
        "window_start",
        "unix_seconds(window_start)",
        "gross_revenue",
    )
    return (
        union_labelled("sink", sinks)
        .groupBy("sink", "sink_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("key_count"),
            F.sum("amount").alias("amount"),
        )
    )


def build_resume_report(
    release: Release, messages: DataFrame, saved_offsets: Mapping[Entity, Offsets]
) -> DataFrame:
    """Report message outcomes per table and partition after resuming from `saved_offsets`."""
    dead_letters = read_dead_letters(release)

    def label_offsets(entity: Entity) -> DataFrame:
        topic_filter = col("kafka_topic") == get_change_topic(
            messages.sparkSession, entity
        )
        sources = {
            "log": release.read(entity.log_name),
            "topic": messages.where(topic_filter),
            "dead_letters": dead_letters.where(topic_filter),
        }
        offset_cols = ["kafka_partition", "kafka_offset"]
        offset_dfs = {name: df.select(offset_cols) for name, df in sources.items()}
        return union_labelled("found_in", offset_dfs).withColumn(
            "is_new", is_after(saved_offsets[entity])
        )

    return (
        union_labelled(
            "source_table", {entity.name: label_offsets(entity) for entity in ENTITIES}
        )
        .groupBy("source_table", "kafka_partition")
        .agg(
            expr(
                "max(if(found_in = 'log' AND NOT is_new, kafka_offset, NULL)) AS saved_offset"
            ),
            expr("count_if(found_in = 'topic' AND NOT is_new) AS skipped_messages"),
            expr("count_if(found_in = 'log' AND is_new) AS appended_rows"),
            expr("count_if(found_in = 'dead_letters' AND is_new) AS rejected_messages"),
            expr("count_if(found_in = 'log') AS final_rows"),
            expr("max(if(found_in = 'log', kafka_offset, NULL)) AS final_offset"),
        )
    )
