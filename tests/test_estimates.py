"""Test approximate and iterative algorithms against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.builders import START, rows
from tests.comparison import run_sql
from tillstream.analytics import jobs as analytics
from tillstream.audits import jobs as audits
from tillstream.audits.delivery import hot_keys
from tillstream.entities import CUSTOMERS, ENTITIES, ORDERS


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    latencies = {}
    for entity in ENTITIES:
        daily_latency_sql = f"""
            SELECT source_event_at::DATE AS day, list(processing_latency_ms) AS lags
            FROM {entity.log_name} WHERE processing_latency_ms IS NOT NULL GROUP BY ALL"""
        for row in run_sql(data_dir, daily_latency_sql).to_pylist():
            latencies[entity.log_name, row["day"]] = sorted(row["lags"])
    actual = rows(audits.capture_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(latencies)
    for log_name, day, count, *estimates, max_latency in actual:
        values = latencies[log_name, day]
        tolerance = 1 + count / 1000
        assert (count, max_latency) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_cdc_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    estimates_by_key = {
        row[:3]: row[3:] for row in rows(audits.hot_keys(spark, data_dir))
    }
    for entity, columns in audits.MONITORED_KEYS.items():
        for column in columns:
            values = run_sql(data_dir, f"SELECT {column} FROM {entity.log_name}")[
                0
            ].drop_null()
            for value, count in Counter(values.to_pylist()).items():
                estimate, total = estimates_by_key.pop(
                    (entity.log_name, column, value), (None, len(values))
                )
                assert total == len(values)
                if estimate is None:
                    assert count < 0.01 * total
                else:
                    assert count >= 0.005 * total >= abs(estimate - count)
    assert not estimates_by_key


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS key"
    )
    log_df = spark.range(1_000_000, numPartitions=16).selectExpr(key_expr)
    ((_, value, estimate, total),) = rows(hot_keys(log_df, ["key"]))
    assert (value, total) == (-1, 1_000_000)
    assert estimate == pytest.approx(10_000, abs=1_000)


def test_detects_offset_gaps_within_and_across_bitmap_words_and_slices(spark, shop):
    for offset in (3, 3, 5, 63, 64, 127, 128, 2**40, 2**40 + 1, 2**63 - 1):
        shop.event(ORDERS, "c", START, order_id=1, kafka_offset=offset)
    audit_df = audits.offset_continuity_audit(spark, shop.write())
    actual = rows(
        audit_df, "repeated_rows", "missing_offsets", "gap_count", "longest_gap"
    )
    assert actual == [(1, 2**63 - 3 - 9, 5, 2**63 - 2**40 - 3)]


def test_identity_clusters_match_brute_force_connected_components(spark, data_dir):
    cdc_rows = run_sql(
        data_dir, "SELECT customer_id, email FROM customers_cdc"
    ).to_pylist()
    clusters = {row["customer_id"]: {row["customer_id"]} for row in cdc_rows}
    ids_by_email = defaultdict(set)
    for row in cdc_rows:
        if email := (row["email"] or "").strip().lower():
            ids_by_email[email].add(row["customer_id"])
    for customer_ids in ids_by_email.values():
        merged = set().union(*(clusters[customer_id] for customer_id in customer_ids))
        clusters.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (customer_id, min(members), len(members))
        for customer_id, members in clusters.items()
    )
    assert rows(analytics.customer_identity_clusters(spark, data_dir)) == expected


def test_null_or_blank_emails_do_not_link_customers(spark, shop):
    for customer_id, email in enumerate(
        [None, None, "", " \t", "A@shop.example", "a@shop.example "]
    ):
        shop.event(CUSTOMERS, "c", START, customer_id=customer_id, email=email)
    clusters = rows(
        analytics.customer_identity_clusters(spark, shop.write()), "cluster_id"
    )
    assert clusters == [(0,), (1,), (2,), (3,), (4,), (4,)]
