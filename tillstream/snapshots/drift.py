"""Detect drift between exports and the point-in-time state reconstructed from change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    explode,
    expr,
    get,
    lead,
    lit,
    unix_micros,
    when,
)

from tillstream.entities import EVENT_ORDER, Entity
from tillstream.functions.literals import literal
from tillstream.operators.latest import latest_by_key


def differing_columns_sql(entity: Entity, left: str, right: str) -> str:
    """Build SQL for a comma-separated list of source columns where two structs differ (null-safe)."""
    diff_exprs = (
        f"if({left}.{c} <=> {right}.{c}, NULL, '{c}')" for c in entity.source_columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def get_states_as_of(
    log: DataFrame, entity: Entity, export_times: Sequence[int]
) -> DataFrame:
    """Return the active records as of each export time, with that time in `exported_at`.

    `export_times` must be sorted epoch microseconds. The log is scanned once: only a key's latest
    event between consecutive export times is kept, and it is valid until the key's next version.
    """
    export_times_array = literal(list(export_times), "array<bigint>")
    commit_micros = unix_micros("source_event_at")

    def bisect(count: Column, step: Column) -> Column:
        is_earlier = get(export_times_array, count + step - 1) < commit_micros
        return when(is_earlier, count + step).otherwise(count)

    steps = [1 << power for power in range(len(export_times).bit_length(), -1, -1)]
    earlier_export_count = aggregate(lit(steps), lit(0), bisect)
    in_range_df = log.where(
        f"source_event_at <= timestamp_micros({max(export_times, default=0)})"
    )
    events = in_range_df.withColumn("since", earlier_export_count)
    version_window = Window.partitionBy(entity.key).orderBy("since")
    valid_until_index = lead("since", 1, len(export_times)).over(version_window)
    valid_export_times = F.slice(
        export_times_array, expr("since + 1"), expr("until - since")
    )
    return (
        latest_by_key(events, [entity.key, "since"], EVENT_ORDER)
        .withColumn("until", valid_until_index)
        .where("operation != 'd'")
        .withColumn("moment", explode(valid_export_times))
        .selectExpr("timestamp_micros(moment) AS exported_at", *entity.source_columns)
    )


def find_drift(
    export_df: DataFrame, log_state_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return one row per export and key where the export and the log state differ."""

    def pack_records(records: DataFrame, alias: str) -> DataFrame:
        record_sql = f"struct({', '.join(entity.source_columns)}) AS {alias}"
        return records.selectExpr(
            "exported_at", f"{entity.key} AS record_id", record_sql
        )

    join_keys = ["exported_at", "record_id"]
    finding_sql = """
        CASE WHEN logged IS NULL THEN 'only_in_export'
             WHEN exported IS NULL THEN 'only_in_log'
             ELSE 'different' END"""
    diff_sql = differing_columns_sql(entity, "exported", "logged")
    return (
        pack_records(export_df, "exported")
        .join(pack_records(log_state_df, "logged"), join_keys, "full")
        .where("NOT (exported <=> logged)")
        .selectExpr(
            "exported_at",
            f"'{entity.name}' AS source_table",
            "record_id",
            f"{finding_sql} AS finding",
            f"if(exported IS NULL OR logged IS NULL, NULL, {diff_sql}) AS differing_columns",
        )
    )
