"""Seeded generator for a small landing dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted messages and CSV lines.
"""

import csv
import io
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import LandingBuilder, at, make_envelope, to_json
from tillstream.entities import (
    CUSTOMERS,
    ENTITIES,
    HEARTBEAT_TOPIC,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)

EXPORT_TIMES = [
    datetime(2024, 1, day, 3, tzinfo=UTC) for day in (21, 22, 24, 27, 29, 30)
]
RETENTION_CUTOFF = datetime(2024, 2, 5, tzinfo=UTC)
COMMIT_TIMES = [
    *EXPORT_TIMES,
    RETENTION_CUTOFF,
    at(days=-30),
    at(days=-9),
    at(days=-1),
    at(hours=3),
]
ROW_TIMES = [
    *COMMIT_TIMES,
    at(days=-20, microseconds=-1),
    datetime(1969, 12, 31, 23, 59, 59, 120, tzinfo=UTC),
    datetime(2031, 1, 1, tzinfo=UTC),
]
MONEY_VALUES = [
    Decimal(text)
    for text in ("0.00", "0.01", "19.99", "19.99", "-4.50", "9999999999.99")
]
COLUMN_VALUES = {
    "customer_id": [
        1,
        1,
        1,
        0,
        -7,
        10_000,
        10_001,
        140_000,
        140_001,
        2**40,
        *range(2, 20),
    ],
    "product_id": [1, 1, 1, -1, 2**62, *range(2, 8)],
    "order_id": [1] * 10 + [0, -3, 2**41, *range(2, 40)],
    "order_item_id": [1] * 10 + list(range(2**33, 2**33 + 200)),
    "first_name": ["Ilse", ' "Q", Jr. ', "", "𠮷" * 100, "𠮷" * 101],
    "last_name": ["Voss", "Voss", "a\\b", "two\nlines"],
    "email": [
        "",
        "\u00a0",
        " A0@Shop.Example\t",
        *(f"a{n}@shop.example" for n in range(150)),
    ],
    "country": ["US", " us\u00a0", "CA", "\u2003de", "BR", ""],
    "product_name": ["Lamp", '12" rail', "#1", "x" * 256],
    "category": ["Café & Tea", " café & tea\t", "Garden", "", "\u3000garden"],
    "status": [
        *(
            "PLACED",
            " pending",
            "PROCESSING\t",
            "shipped",
            "\u00a0DELIVERED",
            "CANCELLED",
        ),
        *("ON_HOLD", "deleted", ""),
    ],
    "quantity": [1, 2, 3, 0, -2, 2_000_000_000],
    "unit_price": MONEY_VALUES,
    "total_amount": MONEY_VALUES,
    "line_amount": MONEY_VALUES,
    "order_date": ROW_TIMES,
    "created_at": ROW_TIMES,
    "updated_at": ROW_TIMES,
}
EVENT_COUNTS = {CUSTOMERS: 90, PRODUCTS: 50, ORDERS: 220, ORDER_ITEMS: 300}
OPERATIONS = "rccccuuuuuuudt"


def write_edge_case_dataset(folder, seed=0):
    """Write the edge-case dataset to `folder` and return its path."""
    builder = LandingBuilder(folder)
    rng = Random(seed)
    for entity in ENTITIES:
        _add_cdc_events(builder, rng, entity)
        _add_messages(builder, rng, entity)
        _add_dirty_exports(builder, rng, entity)
    _add_heartbeats(builder, rng)
    _add_edge_case_exports(builder)
    builder.raw_message("retail.public.signals", None, "not a change")
    return builder.write()


def _random_record(rng, entity, columns):
    return {
        name: (
            rng.choice(COLUMN_VALUES[name])
            if name == entity.key or rng.random() > 0.12
            else None
        )
        for name in columns
    }


def _add_cdc_events(builder, rng, entity):
    offset = 0
    for _ in range(EVENT_COUNTS[entity]):
        operation = rng.choice(OPERATIONS)
        columns = [entity.key] if operation == "d" else entity.business_columns
        offset += rng.choice([1, 1, 1, 1, 2, 63, 200])
        row = builder.event(
            entity,
            operation,
            rng.choice(COMMIT_TIMES)
            + timedelta(milliseconds=rng.choice([0, 0, -1, 1999])),
            **_random_record(rng, entity, columns),
            kafka_partition=rng.choice([0, 0, 0, 1]),
            kafka_offset=offset,
            source_lsn=rng.choice([None, 1, 2]),
            source_transaction_id=rng.choice([None, *range(40)]),
            ingested_at=at(days=rng.randint(-80, 0), seconds=rng.randint(0, 90_000)),
            processing_latency_ms=rng.choice([None, -5, rng.randint(0, 900)]),
        )
        builder.pending[entity.log_name] += [row] * rng.choice([0] * 8 + [1, 2])


def _add_messages(builder, rng, entity):
    events_by_id = {
        row["cdc_event_id"]: row for row in builder.pending[entity.log_name]
    }
    for row in rng.sample(list(events_by_id.values()), 15):
        position = {name: row[name] for name in ("kafka_partition", "kafka_offset")}
        values = _random_record(rng, entity, entity.source_columns) | {
            entity.key: row[entity.key]
        }
        builder.message(
            entity,
            "u",
            row["source_event_at"],
            at(),
            row["source_lsn"],
            position,
            **values,
        )

    for i in range(EVENT_COUNTS[entity]):
        operation = rng.choice(OPERATIONS)
        values = _random_record(rng, entity, entity.source_columns)
        commit_time = at(
            hours=rng.choice([0, 0, 6, 18, 24, 30]),
            milliseconds=rng.choice([0, 60_000, 60_001, 299_999, 300_000, 330_000]),
        )
        arrival_time = commit_time + timedelta(
            seconds=rng.choice([0, 1, 15, 200, 7_000])
        )
        after = None if operation == "d" else values
        value = _corrupt_message(
            rng, make_envelope(operation, commit_time, after, rng.choice([None, 1]))
        )
        key = rng.choice([to_json({entity.key: values[entity.key]})] * 8 + [None, "17"])
        for copy_index in range(rng.choice([1] * 6 + [2])):
            offset = 100_000 + 2 * i + copy_index
            position = {"kafka_partition": rng.choice([0, 2]), "kafka_offset": offset}
            builder.raw_message(entity.topic, key, value, arrival_time, **position)


def _corrupt_message(rng, envelope):
    if rng.random() > 0.25:
        return to_json(envelope)
    text = to_json(envelope)
    source = envelope["source"]
    overrides = [
        {"source": None},
        {"source": "n/a"},
        {"source": source | {"lsn": 1.5}},
        {"source": source | {"snapshot": True}},
        {"source": source | {"txId": 2**63}},
        {"source": source | {"ts_ms": 2**62}},
        {"source": source | {"txid": "another field"}},
        {"op": None, "OP": "c"},
        {"op": 5},
        {"ts_ms": None},
        {"after": []},
        {"after": {}},
        {"after": {"created_at": "2024-02-30T00:00:00Z"}},
        {"after": {"updated_at": ""}},
        {"before": "anything", "extra": {"op": [1]}},
        {"transaction": {"id": "7:1", "total_order": 2}},
    ]
    malformed = [None, "", " ", "null", "17", "{}", text[:-1], text[:40], f"[{text}]"]
    nonstandard = [
        f"{text} x",
        text + text,
        f"{text},{text}",
        text + "]",
        text.replace('"', "'"),
    ]
    return rng.choice(
        [
            *malformed,
            *nonstandard,
            *(to_json(envelope | fields, indent=1) for fields in overrides),
        ]
    )


def _add_heartbeats(builder, rng):
    for hours in (0, 6, 18, 30):
        heartbeat_time = at(hours=hours)
        for _ in range(25):
            builder.heartbeat(
                heartbeat_time,
                heartbeat_time + timedelta(seconds=rng.choice([0, 0, 0, 900])),
            )
            heartbeat_time += timedelta(
                milliseconds=rng.choice([0, 30_000, 30_000, 60_000, 60_001])
            )
    for value in (
        None,
        "",
        "{}",
        '{"ts_ms":"soon"}',
        '{"ts_ms":17',
        '{"ts_ms":1.5}',
        "[1]",
    ):
        builder.raw_message(HEARTBEAT_TOPIC, None, value)
    builder.raw_message(HEARTBEAT_TOPIC, None, to_json({"ts_ms": 2**62}))


def _csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        v.isoformat() if isinstance(v, datetime) else v for v in values
    )
    return buffer.getvalue().removesuffix("\r\n")


def _add_dirty_exports(builder, rng, entity):
    for exported_at in (EXPORT_TIMES[2], EXPORT_TIMES[5]):
        for _ in range(2):
            records = [
                _random_record(rng, entity, entity.source_columns) for _ in range(10)
            ]
            records += rng.sample(builder.pending[entity.log_name], 30)
            lines = [
                _csv_line(map(record.get, entity.source_columns)) for record in records
            ]
            line = lines[0]
            lines += [
                None,
                "",
                f"{line},",
                line.rpartition(",")[0],
                f"x{line}",
                f"{line}x",
            ]
            lines += [f'"{line}', "9" * 19 + line]
            builder.export(
                exported_at, entity.name, lines, rng.choice([None, 0, 48, 48, 99])
            )


def _add_edge_case_exports(builder):
    timestamps = "2024-01-01T00:00:00+00:00,2024-01-01T05:30:00.000001+05:30"
    for exported_at, ids in ((EXPORT_TIMES[0], [1]), (EXPORT_TIMES[1], [1, 2])):
        customers = [f"{n},,Voss,{n}@shop.example,US,{timestamps}" for n in ids]
        builder.export(exported_at, "customers", customers)
        builder.export(
            exported_at, "products", [f'"1","Lamp, tall",Garden,0.00,{timestamps}']
        )
        builder.export(
            exported_at, "orders", [f"1,1,2024-01-01T00:00:00Z,PLACED,5,{timestamps}"]
        )
        builder.export(
            exported_at, "order_items", [f"{n},1,1,1,5.00,{timestamps}" for n in ids]
        )
    builder.export(EXPORT_TIMES[1], "Orders", ["of no source table"], declared=7)
    builder.export(EXPORT_TIMES[3], "orders", [], declared=3)
    builder.export(EXPORT_TIMES[4], "products", None, declared=2)
