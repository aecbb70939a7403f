"""Test the CLI end to end, from raw input to metrics. All records are synthetic."""

from tests.builders import START, at, make_envelope, rows, to_json
from tillstream.cli import main
from tillstream.entities import CUSTOMERS, ORDERS
from tillstream.sources.topics import PREFIX_SETTING


def test_ingest_refresh_and_query(spark, shop, store, capsys):
    def run_cli(*args):
        exit_code = main([*args, "--store", store.path])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    order = {"customer_id": 1, "order_date": START, "total_amount": "7.50"}
    shop.message(
        CUSTOMERS,
        "c",
        START,
        customer_id=1,
        first_name="A",
        last_name="B",
        country="jp",
    )
    shop.message(ORDERS, "c", START, order_id=1, status="pending", **order)
    assert run_cli("ingest", "--data-dir", shop.write())[0] == 0
    assert run_cli("query", "order_count")[0] == 1
    assert run_cli("refresh")[0] == 0

    shop.message(ORDERS, "c", at(hours=1), order_id=2, status="MISLAID", **order)
    assert run_cli("ingest", "--data-dir", shop.write())[0] == 0
    assert "orders_cdc:1partitions" in run_cli("compact")[1]
    assert "event_day=2024-04-05" in run_cli("unused")[1]
    assert "orders_cdc:1days" in run_cli("expire")[1]
    exit_code, output = run_cli("refresh")
    assert exit_code == 1
    assert "silverfailed" in output

    query_args = [
        "--group-by",
        "country_name",
        "--where",
        "order_status=PLACED,MISLAID",
    ]
    assert (
        "|Japan|1|7.50|"
        in run_cli("query", "order_count,gross_order_value", *query_args)[1]
    )
    assert run_cli("query", "order_count", "--group-by", "product_name")[0] == 1
    realtime_gold_join = (
        "FROM order_metrics_5m JOIN fct_orders ON window_start = order_placed_at"
    )
    assert (
        "|7.50|7.50|"
        in run_cli("sql", f"SELECT gross_revenue, order_amount {realtime_gold_join}")[1]
    )


def test_layer_commands_after_throttled_ingest_with_custom_topic_prefix(
    configure, shop, store, capsys
):
    def run_cli(*args):
        return main([*args, "--store", store.path])

    configure({PREFIX_SETTING: "unused"})
    envelope = make_envelope("c", START, {"order_id": 1, "status": "MISLAID"})
    shop.raw_message("outlet.public.orders", None, to_json(envelope))
    shop.message(ORDERS, "c", START, order_id=2)
    options = ["--topic-prefix", "outlet", "--rate", "1", "--compact-minutes", "0"]
    assert run_cli("ingest", "--data-dir", shop.write(), *options) == 0
    assert rows(store.read("orders_cdc"), "cdc_event_id") == [
        ("outlet.public.orders:0:0",)
    ]

    assert run_cli("build", "gold") == 1
    assert "customers_current" in capsys.readouterr().err
    commands = [
        ("build", "silver"),
        ("test", "silver"),
        ("build", "gold"),
        ("validate",),
    ]
    assert [run_cli(*command) for command in commands] == [0, 1, 0, 0]


def test_loads_csv_files(spark, store, tmp_path):
    timestamps = "2024-01-01T00:00:00+00:00,2024-01-01T00:00:00+00:00"
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "products.csv").write_text(
        f'header\n1,"Lamp, tall",Café,5.00,{timestamps}\n', "utf-8"
    )
    load_args = ["load", str(export_dir), "--store", store.path, "--expect"]
    assert main([*load_args, "products=2"]) == 1
    assert "products" not in store.latest()
    assert main([*load_args, "products=1"]) == 0
    assert store.read("products").first()[:3] == (1, "Lamp, tall", "Café")


def test_runs_job_by_name(spark, awkward_dir, tmp_path):
    run_args = ["run", "top_products_by_value", awkward_dir]
    output_path = str(tmp_path / "best")
    assert main([*run_args, "--out", output_path]) == 1
    assert main([*run_args, "--save", output_path, "--set", "count=2"]) == 0
    assert spark.read.parquet(output_path).count() == 2


def test_lists_jobs_metrics_and_dimensions(capsys):
    for command, expected_entry in [
        (["jobs"], "scheduled_refresh"),
        (["metrics"], "delivery_rate"),
        (["dimensions", "order_count"], "customer__country_name"),
    ]:
        assert main(command) == 0
        assert expected_entry in capsys.readouterr().out
