"""Audits of CDC delivery from the source database to Bronze: offsets, lag, transactions, skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    percentile_approx,
    spark_partition_id,
)

from tillstream.functions.times import utc_date
from tillstream.operators.sequences import (
    with_preceding_aggregates,
    max_before,
    with_slice,
)
from tillstream.plans.bronze import EVENT_DAY, Logs, union_logs
from tillstream.storage.scratch import materialize

HOT_KEY_THRESHOLD = 0.0075

_WORDS_PER_SLICE = 65_536
_SKETCH_COUNTERS = 3_000
_SKETCH_MERGE_PARTITIONS = 256


def offset_continuity(logs: Logs) -> DataFrame:
    """Report missing and duplicate Kafka offsets per topic partition.

    A partition may hold billions of offsets. They are packed into 64-bit bitmap words before the
    shuffle, and consecutive words are compared in slices, so no task sorts a whole partition.
    """
    partition_keys = ["log_name", "kafka_topic", "kafka_partition"]
    offset_words = (
        union_logs(
            logs, "kafka_topic", "kafka_partition", "kafka_offset", "ingested_at"
        )
        .groupBy(*partition_keys, expr("shiftright(kafka_offset, 6) AS word"))
        .agg(
            expr("bin(bit_or(shiftleft(1L, int(kafka_offset & 63)))) AS bits"),
            count("*").alias("row_count"),
            F.max("ingested_at").alias("ingested_at"),
        )
        .selectExpr(
            "* EXCEPT (bits)",
            "word * 64 + (length(bits) - length(btrim(bits, '0'))) AS first_offset",
            "word * 64 + (length(bits) - 1) AS last_offset",
            "length(replace(bits, '0', '')) AS offsets",
            "transform(regexp_extract_all(bits, '(0+)1'), run -> length(run)) AS inner_gaps",
        )
    )
    sliced_words = with_slice(materialize(offset_words), "word", _WORDS_PER_SLICE)
    return (
        with_preceding_aggregates(
            sliced_words,
            partition_keys,
            ["word"],
            previous_offset=max_before("last_offset"),
        )
        .withColumn(
            "gap_before", expr("coalesce(first_offset - previous_offset - 1, 0)")
        )
        .groupBy(*partition_keys)
        .agg(
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count - offsets) AS repeated_rows"),
            expr(
                "max(last_offset) - min(first_offset) - sum(offsets) + 1 AS missing_offsets"
            ),
            expr("sum(size(inner_gaps)) + count_if(gap_before > 0) AS gap_count"),
            expr("max(greatest(gap_before, array_max(inner_gaps))) AS longest_gap"),
            expr("max(ingested_at) AS last_ingested_at"),
        )
    )


def capture_latency(logs: Logs) -> DataFrame:
    """Estimate capture latency percentiles per log and day, with a rank error of up to 0.01%."""
    latency_col = "processing_latency_ms"
    return (
        union_logs(logs, "source_event_at", latency_col)
        .where(isnotnull(latency_col))
        .groupBy("log_name", utc_date("source_event_at").alias(EVENT_DAY))
        .agg(
            count("*").alias("event_count"),
            percentile_approx(latency_col, [0.5, 0.95, 0.99], accuracy=10_000).alias(
                "lags"
            ),
            F.max(latency_col).alias("max_ms"),
        )
        .selectExpr(
            "* EXCEPT (lags, max_ms)",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
            "max_ms",
        )
    )


def source_transactions(logs: Logs) -> DataFrame:
    """Summarize each source transaction's changes and their first and last ingestion times.

    Duplicate rows and redelivered changes are deduplicated, keeping the earliest ingestion time.
    """
    change_keys = ["source_transaction_id", "operation", "source_lsn"]
    quoted_log_names = ", ".join(f"'{entity.log_name}'" for entity in logs)
    log_bit_expr = (
        f"shiftleft(1, int(array_position(array({quoted_log_names}), log_name)))"
    )
    return (
        union_logs(logs, *change_keys, "source_event_at", "ingested_at")
        .where("operation IN ('c', 'u', 'd') AND source_transaction_id IS NOT NULL")
        .groupBy(*change_keys, "record_id", expr(f"{log_bit_expr} AS log_bit"))
        .agg(
            expr("max(source_event_at) AS committed_at"),
            expr("min(ingested_at) AS landed_at"),
        )
        .groupBy("source_transaction_id")
        .agg(
            expr("max(committed_at) AS committed_at"),
            expr("bit_count(bit_or(log_bit)) AS tables_touched"),
            expr("count_if(operation = 'c') AS insert_count"),
            expr("count_if(operation = 'u') AS update_count"),
            expr("count_if(operation = 'd') AS delete_count"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
    )


def hot_keys(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that account for about 1% or more of a column's non-null rows, in one scan.

    Frequent-items sketches, merged in two stages, have an error below 0.1% of the rows. A 0.75%
    threshold therefore reports every value at or above 1% and none below 0.5%.
    """
    top_k = int(1 / HOT_KEY_THRESHOLD) + 50
    return (
        log.unpivot([], list(columns), "column_name", "value")
        .where("value IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("column_name", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_SKETCH_COUNTERS}) AS sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS}) AS sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(f"count >= {HOT_KEY_THRESHOLD} * total_rows")
        .selectExpr(
            "column_name", "item AS key_value", "count AS estimated_rows", "total_rows"
        )
    )
