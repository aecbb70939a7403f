"""Tests for rerunning each stateful job on its existing store after new synthetic input arrives."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.builders import LandingBuilder, at, rows
from tests.comparison import assert_same_rows
from tillstream.catalogue import all_jobs
from tillstream.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "out" in inspect.signature(job).parameters
}
PROCESSING_TIMES = ("ingested_at", "metric_generated_at")
TIME = "2024-01-01T00:00:00Z"


def make_records(record_id, committed_at):
    order = {
        "order_id": record_id,
        "customer_id": record_id,
        "order_date": committed_at,
    }
    line_item = {
        "order_item_id": record_id,
        "order_id": record_id,
        "product_id": record_id,
    }
    return {
        CUSTOMERS: {
            "customer_id": record_id,
            "first_name": "A",
            "last_name": "B",
            "country": "DE",
        },
        PRODUCTS: {
            "product_id": record_id,
            "product_name": "C",
            "category": "D",
            "unit_price": 1,
        },
        ORDERS: order | {"status": "PLACED", "total_amount": Decimal(10)},
        ORDER_ITEMS: line_item
        | {"quantity": 2, "unit_price": Decimal(5), "line_amount": Decimal(10)},
    }


def write_daily_batch(shop, day):
    for entity, values in make_records(day, at(days=day)).items():
        shop.message(entity, "c", at(days=day), **values)
    shop.raw_message(ORDERS.topic, None, "", at(days=day))
    shop.heartbeat(at(days=day, hours=7))
    row_formatters = {
        "customers": lambda n: f"{n},A,B,{n}@shop.example,DE",
        "products": lambda n: f"{n},C,D,{day}.00",
        "orders": lambda n: f"{n},{n},{TIME},PLACED,5.00",
        "order_items": lambda n: f"{n},{n},{n},1,5.00",
    }
    for table, format_row in row_formatters.items():
        shop.export(
            at(days=day), table, [f"{format_row(n)},{TIME},{TIME}" for n in range(day)]
        )
    return shop.write()


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield two futures per job: a rerun on its day-one store and a run on a fresh store."""
    shop = LandingBuilder(tmp_path_factory.mktemp("shop"))
    output_root = tmp_path_factory.mktemp("out")
    for entity, values in make_records(0, at(days=-1)).items():
        shop.event(entity, "c", at(days=-1), **values)

    def run_job(job_name, store_name):
        result_df = JOBS[job_name](
            spark, str(shop.folder), out=str(output_root / store_name / job_name)
        )
        return result_df.drop(*PROCESSING_TIMES)

    with ThreadPoolExecutor(max_workers=5) as pool:
        write_daily_batch(shop, 1)
        list(pool.map(lambda name: run_job(name, "used"), JOBS))
        write_daily_batch(shop, 2)
        yield {
            name: [
                pool.submit(run_job, name, store_name) for store_name in ("used", "new")
            ]
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_rerun_matches_fresh_run(outcomes, name):
    rerun_df, fresh_df = (future.result() for future in outcomes[name])
    if name == "live_changes_to_gold":
        assert ("fct_orders", 2, 1) in rows(
            rerun_df, "model_name", "rows_before", "added_rows"
        )
        rerun_df, fresh_df = (
            df.select("model_name", "rows_after") for df in (rerun_df, fresh_df)
        )
    if name == "bootstrap_warehouse":
        assert set(rows(rerun_df.where("layer = 'bronze'"), "row_count")) == {(1 + 2,)}
        rerun_df, fresh_df = (
            df.where("layer != 'bronze'") for df in (rerun_df, fresh_df)
        )
    assert not fresh_df.isEmpty()
    assert_same_rows(rerun_df, fresh_df)
