"""Builders for small landing datasets. All records are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.entities import ENTITIES, HEARTBEAT_TOPIC
from tillstream.sources.exports import FILE_COLUMNS, LINE_COLUMNS
from tillstream.sources.messages import MESSAGE_COLUMNS

START = datetime(2024, 4, 5, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}
TABLE_COLUMNS = {entity.log_name: entity.log_columns for entity in ENTITIES} | {
    "change_messages": MESSAGE_COLUMNS,
    "heartbeat_messages": MESSAGE_COLUMNS,
    "snapshot_lines": LINE_COLUMNS,
    "snapshot_files": FILE_COLUMNS,
}


def at(**offset):
    """Return the timestamp at the given `timedelta` offset from `START`."""
    return START + timedelta(**offset)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def rows(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, nulls first, timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def make_envelope(op, commit_time, after, lsn=None):
    """Build a CDC message envelope as a dictionary."""
    source = {
        "ts_ms": to_epoch_millis(commit_time),
        "lsn": lsn,
        "snapshot": "false",
        "db": "shop",
    }
    return {
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": to_epoch_millis(commit_time) + 40,
    }


def to_json(value, **options):
    def serialize(obj):
        return (
            str(obj)
            if isinstance(obj, Decimal)
            else obj.isoformat().replace("+00:00", "Z")
        )

    separators = (",", ": " if "indent" in options else ":")
    return json.dumps(value, default=serialize, separators=separators, **options)


class LandingBuilder:
    """Buffers rows for the eight landing tables. Each `write` flushes them as a new batch."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.pending = {table: [] for table in TABLE_COLUMNS}
        self._offsets = count()
        self._deliveries = count()

    def event(self, entity, op, commit_time, **values):
        """Append an event to the entity's CDC log and return the row."""
        row = {"kafka_partition": 0, "kafka_offset": next(self._offsets)} | values
        event_id = f"{entity.topic}:{row['kafka_partition']}:{row['kafka_offset']}"
        defaults = {
            "cdc_event_id": event_id,
            "operation": op,
            "source_event_at": commit_time,
            "source_ts_ms": to_epoch_millis(commit_time),
            "kafka_topic": entity.topic,
            "kafka_timestamp": commit_time,
            "ingested_at": commit_time,
        }
        self.pending[entity.log_name].append(defaults | row)
        return defaults | row

    def raw_message(self, topic, key, value, arrival_time=START, **place):
        table = "heartbeat_messages" if topic == HEARTBEAT_TOPIC else "change_messages"
        record = {
            "kafka_topic": topic,
            "kafka_partition": 0,
            "kafka_offset": next(self._offsets),
            "kafka_timestamp": arrival_time,
            "message_key": key,
            "message_value": value,
        }
        self.pending[table].append(record | place)

    def message(
        self, entity, op, commit_time, arrival_time=None, lsn=None, place=None, **values
    ):
        key = to_json({entity.key: values[entity.key]})
        value = to_json(
            make_envelope(op, commit_time, None if op == "d" else values, lsn)
        )
        self.raw_message(
            entity.topic, key, value, arrival_time or commit_time, **place or {}
        )

    def heartbeat(self, event_time, arrival_time=None):
        self.raw_message(
            HEARTBEAT_TOPIC,
            None,
            to_json({"ts_ms": to_epoch_millis(event_time)}),
            arrival_time or event_time,
        )

    def export(self, exported_at, table, lines, declared="as delivered"):
        """Add a snapshot CSV file and a manifest entry with its `declared` row count.

        If `lines` is None, add only the manifest entry. If `declared` is None, omit that entry.
        """
        file_name = f"{table}-{next(self._offsets):06}.csv"
        metadata = {
            "file_name": file_name,
            "exported_at": exported_at,
            "source_table": table,
        }
        for line_no, line in enumerate(
            [] if lines is None else ["header", *lines], start=1
        ):
            self.pending["snapshot_lines"].append(
                metadata | {"line_no": line_no, "csv_line": line}
            )
        if declared is not None:
            declared = len(lines) if declared == "as delivered" else declared
            self.pending["snapshot_files"].append(
                metadata | {"declared_rows": declared}
            )

    def write(self):
        """Flush pending rows to one new Parquet file per table and return the folder path."""
        batch_id = next(self._deliveries)
        for table, columns in TABLE_COLUMNS.items():
            if self.pending[table] or batch_id == 0:
                schema = pa.schema(
                    {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
                )
                path = self.folder / f"{table}.parquet" / f"{batch_id}.parquet"
                path.parent.mkdir(parents=True, exist_ok=True)
                # Write to a dot-prefixed file, which Spark ignores, then rename it atomically so
                # a running stream never reads a partial file.
                temp_path = path.with_name(f".{path.name}")
                pq.write_table(
                    pa.Table.from_pylist(self.pending[table], schema), temp_path
                )
                temp_path.rename(path)
                self.pending[table] = []
        return str(self.folder)
