"""Tests for parsing CDC messages and CSV exports. The malformed records are synthetic."""

import csv
import io
import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.builders import START, at, make_envelope, make_df, rows, to_json
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillstream.sources import csv_files
from tillstream.sources.csv_files import read_export_folder
from tillstream.sources.exports import (
    parse_deduplicated_records,
    parse_valid_rows,
    parse_lines,
)
from tillstream.sources.feeds import KafkaFeed, from_kafka_records
from tillstream.sources.landing import Landing
from tillstream.sources.messages import (
    MESSAGE_COLUMNS,
    parse_envelope,
    parse_change_events,
)

KEY = '{"order_id":7}'
BODY = make_envelope("c", START, {"order_id": 7, "total_amount": "12.50"})
TIMES = "2024-01-01T00:00:00+00:00,2024-01-01T00:00:00Z"


def test_malformed_messages_get_expected_rejection_reason(spark, shop):
    cases = [
        (KEY, to_json(BODY), None),
        (None, to_json(BODY | {"op": "?", "note": [1]}, indent=2), None),
        ("broken", to_json(BODY | {"before": {"order_id": "n/a"}}), None),
        (KEY, to_json(BODY | {"after": None}), None),
        (KEY, None, "no_value"),
        (KEY, "", "no_value"),
        (KEY, "null", "bad_json"),
        (KEY, to_json([BODY]), "bad_json"),
        (KEY, to_json(BODY)[:-1], "bad_json"),
        (KEY, to_json(BODY) + " and more", "bad_json"),
        (KEY, to_json(BODY | {"ts_ms": "n/a"})[:-1], "bad_json"),
        (KEY, to_json(BODY | {"ts_ms": "n/a", "op": None}), "bad_type"),
        (KEY, to_json(BODY | {"source": {"ts_ms": 2**62}}), "bad_type"),
        (KEY, to_json(BODY | {"after": {"status": 5}}), "bad_type"),
        (
            KEY,
            to_json(BODY | {"after": {"status": {}}, "before": {"status": "A"}}),
            "bad_type",
        ),
        (KEY, to_json(BODY | {"op": True}, indent=1), "bad_type"),
        (
            KEY,
            to_json(BODY | {"after": {"status": 5}, "before": {"status": "5"}}),
            "bad_type",
        ),
        (
            KEY,
            to_json(BODY | {"after": {"status": True, "old_status": "tbd"}}),
            "bad_type",
        ),
        (KEY, to_json(BODY | {"op": 1})[:-1] + ',"x":1,"x":2}', "bad_type"),
        (KEY, to_json(BODY) + '],"closed":true} junk', "bad_json"),
        (KEY, to_json(BODY) + '],"seal":0}', "bad_json"),
        (KEY, to_json(BODY | {"after": {"order_date": "2024-01-01T10:00Z"}}), None),
        (KEY, to_json(BODY | {"after": {"total_amount": "1" * 13}}), "bad_type"),
        (KEY, to_json(BODY | {"after": {"order_date": 2024}}), "bad_type"),
        (KEY, to_json(BODY | {"source": {"TS_MS": 1}}), "incomplete"),
        ('{"customer_id":7}', to_json(BODY | {"after": None}), "incomplete"),
    ]
    for key, value, _ in cases:
        shop.raw_message(ORDERS.topic, key, value)
    parsed = parse_envelope(Landing(spark, shop.write()).messages(), ORDERS)
    assert rows(parsed, "kafka_offset", "reason") == list(
        enumerate(case[2] for case in cases)
    )


def test_before_image_and_unknown_fields_do_not_affect_rejection_reason(spark, shop):
    rng = Random(5)
    field_names = [*ORDERS.source_columns, "op", "ts_ms", "name", "id"]
    values = [
        None,
        5,
        "5",
        True,
        "true",
        -1.5,
        "-1.5",
        [1],
        "[1]",
        {},
        "{}",
        "tbd",
        START,
    ]

    def sample_fields(count):
        return {rng.choice(field_names): rng.choice(values) for _ in range(count)}

    for _ in range(1_000):
        body = BODY | {
            "after": sample_fields(1),
            "transaction": sample_fields(rng.randrange(2)),
        }
        noise = {
            "before": sample_fields(12),
            "extra": sample_fields(12),
            "old_status": rng.choice(values),
        }
        for message in (body, noise | body):
            shop.raw_message(ORDERS.topic, KEY, to_json(message))
    parsed = parse_envelope(Landing(spark, shop.write()).messages(), ORDERS)
    reasons = [reason for _, reason in rows(parsed, "kafka_offset", "reason")]
    assert reasons[::2] == reasons[1::2]
    assert set(reasons) == {None, "bad_type"}


def test_parses_timestamps_without_seconds(spark, shop):
    shop.export(START, "products", ["1,,,,2024-04-05T10:00Z,2024-04-05T10:00+02:00"])
    parsed = parse_valid_rows(Landing(spark, shop.write()).export_lines(), PRODUCTS)
    assert rows(parsed, "created_at", "updated_at") == [(at(hours=10), at(hours=8))]


def test_strict_parsing_fails_on_malformed_key(spark, shop):
    shop.raw_message(
        ORDERS.topic, '{"order_id":', to_json(BODY | {"op": "d", "after": None})
    )
    events = parse_change_events(
        Landing(spark, shop.write()).messages(), ORDERS, strict=True
    )
    with pytest.raises(PySparkException, match="retail.public.orders:0:0: bad_key"):
        events.collect()


def test_reading_table_does_not_modify_session_config(spark, shop):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Landing(session, shop.write()).log(ORDERS)
    assert session.conf.getAll == original_conf


def test_strict_parsing_error_identifies_malformed_message(spark, shop):
    shop.raw_message(ORDERS.topic, KEY, "{", kafka_offset=41)
    events = parse_change_events(
        Landing(spark, shop.write()).messages(), ORDERS, strict=True
    )
    with pytest.raises(PySparkException, match="retail.public.orders:0:41: bad_json"):
        events.collect()


def test_delete_event_keeps_primary_key_with_null_payload(spark, shop):
    shop.message(ORDERS, "d", at(milliseconds=5), order_id=2**40)
    events = parse_change_events(Landing(spark, shop.write()).messages(), ORDERS)
    assert dict(events.dtypes) == ORDERS.log_columns
    columns = [
        "cdc_event_id",
        "order_id",
        "status",
        "source_event_at",
        "processing_latency_ms",
    ]
    assert rows(events, *columns) == [
        (f"{ORDERS.topic}:0:0", 2**40, None, at(milliseconds=5), 40)
    ]


def test_message_parsing_preserves_string_values(spark, shop):
    names = ["\u00a0Zoë 𠮷", "", "17", "true", '{"country":5}', "a\\b\n"]
    for customer_id, name in enumerate(names):
        body = make_envelope(
            "c", START, {"customer_id": customer_id, "first_name": name}
        )
        value = to_json(body | {"before": {"first_name": 5}}, ensure_ascii=False)
        shop.raw_message(CUSTOMERS.topic, None, value)
    events = parse_change_events(Landing(spark, shop.write()).messages(), CUSTOMERS)
    assert rows(events, "customer_id", "first_name") == list(enumerate(names))


def test_line_amount_is_null_on_overflow(spark, shop):
    for item_id, quantity in enumerate([3, None, 2_000_000_000]):
        item_fields = {"quantity": quantity, "unit_price": "999.00"}
        shop.message(ORDER_ITEMS, "c", START, order_item_id=item_id, **item_fields)
    events = parse_change_events(Landing(spark, shop.write()).messages(), ORDER_ITEMS)
    assert rows(events, "order_item_id", "line_amount") == [
        (0, 2997),
        (1, None),
        (2, None),
    ]


def test_csv_parsing_preserves_string_values(spark, shop):
    rng, expected, lines = Random(3), [], []
    for row_id in range(2_000):
        fields = [
            "".join(rng.choices("a ,\"\\\n\r\t#\0é'", k=row_id % 5)) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=row_id % 2).writerow([row_id, *fields, "", ""])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
        expected.append((row_id, *fields))
    lines.append('2000,"' + 'a""' * 50_000 + '",,,,,')
    expected.append((2_000, 'a"' * 50_000, "", "", ""))
    shop.export(START, "customers", lines)
    parsed = parse_valid_rows(Landing(spark, shop.write()).export_lines(), CUSTOMERS)
    assert rows(parsed, *CUSTOMERS.fields) == expected


def test_malformed_lines_parse_to_null_fields(spark, shop):
    malformed = [
        None,
        "",
        f"1,2,3,4,5.00,{TIMES},",
        "1,2,3,4,5.00",
        f'1,2,3,4,5"00,{TIMES}',
        f'1,2,3,4,"5.00"x,{TIMES}',
        f"1,2,3,4.5,5.00,{TIMES}",
        f"1,2,3,2147483648,5.00,{TIMES}",
        f"1,2,3,4,10000000000.00,{TIMES}",
        "1,2,3,4,5.00,2023-02-29T00:00:00Z,",
        "1,2,3,4,5.00,2024,",
    ]
    shop.export(START, "order_items", [*malformed, '1,,"",-4,5,,'])
    parsed = parse_lines(Landing(spark, shop.write()).export_lines(), ORDER_ITEMS)
    assert rows(parsed, "is_malformed", *ORDER_ITEMS.fields) == [
        (False, 1, None, None, -4, Decimal(5)),
        *[(True, None, None, None, None, None)] * len(malformed),
    ]


def test_deduplication_keeps_last_valid_line_per_key(spark, shop):
    shop.export(START, "order_items", ["2,,,0,,,", "2,,,0,,,", "1,,,1,,,"])
    shop.export(START, "order_items", ["1,,,2,,,", "1,,,3,,,", "1,,,x,,,", ",,,9,,,"])
    records = parse_deduplicated_records(
        Landing(spark, shop.write()).export_lines(), ORDER_ITEMS
    )
    assert rows(records, "order_item_id", "quantity") == [(1, 3), (2, 0)]


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "order_items-01.csv").write_text(
        "".join(f"{n}\r\n" for n in range(1, 1001))
    )
    (tmp_path / "orders.csv").write_text("1\n2\n")
    (tmp_path / "notes.txt").write_text("no export")
    lines = read_export_folder(spark, str(tmp_path), START)
    assert rows(lines, "source_table", "line_no", "csv_line") == [
        *(("order_items", n, str(n)) for n in range(1, 1001)),
        *(("orders", n, str(n)) for n in (1, 2)),
    ]


def test_multiline_records_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    rng = Random(4)
    texts = [
        "".join(rng.choices(['""', "\n", "\r\n", "\r", "é,"], k=n % 9))
        for n in range(200)
    ]
    records = [f'{n},"{text}"' for n, text in enumerate([*texts, "long\n" * 200])] + [
        "",
        "last",
    ]
    content = "".join(record + rng.choice(["\n", "\r\n"]) for record in records[:-1])
    (tmp_path / "orders.csv").write_bytes(f"{content}last".encode())
    lines = rows(read_export_folder(spark, str(tmp_path), START), "line_no", "csv_line")
    assert [record for _, record in lines] == records


def test_record_with_unclosed_quote_is_truncated(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 100)
    (tmp_path / "products.csv").write_text(
        'header\n1,"Lamp,,,,\n' + "2,Desk,,,,\n" * 1_000
    )
    lines = read_export_folder(spark, str(tmp_path), START)
    assert max(len(line) for (line,) in rows(lines, "csv_line")) < 120
    assert rows(parse_lines(lines, PRODUCTS), "is_malformed") == [(True,)]


def test_kafka_records_convert_to_message_schema(spark):
    metadata = {
        "topic": [ORDERS.topic],
        "partition": [2],
        "offset": [9],
        "timestamp": [START],
    }
    records = make_df(
        spark, key=[KEY.encode()], value=[to_json(BODY).encode()], **metadata
    )
    messages = from_kafka_records(records)
    assert messages.columns == list(MESSAGE_COLUMNS)
    assert rows(parse_change_events(messages, ORDERS), "cdc_event_id") == [
        (f"{ORDERS.topic}:2:9",)
    ]


def test_kafka_starts_after_saved_offsets_or_from_earliest(spark):
    feed = KafkaFeed(spark, "broker.example:9092", changes_per_batch=500)
    assert feed.change_options(ORDERS)["startingOffsets"] == "earliest"
    options = feed.change_options(ORDERS, {-1: -1, 0: 41, 2: 0})
    assert json.loads(options["startingOffsets"]) == {
        ORDERS.topic: {"0": 42, "1": -2, "2": 1}
    }
    assert options["maxOffsetsPerTrigger"] == "500"
