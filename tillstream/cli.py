"""The command line. A command exits with 1 if its data or request was rejected."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType

from pyspark.sql import Column, DataFrame

from tillstream.catalogue import all_jobs
from tillstream.maintenance.compaction import (
    compact_store,
    make_compaction_callback,
    find_unused_paths,
)
from tillstream.maintenance.retention import (
    RETENTION_DAYS,
    apply_retention,
    prune_stored_logs,
)
from tillstream.metrics.definitions import METRICS
from tillstream.metrics.query import (
    MetricRequest,
    RejectedRequest,
    list_dimensions,
    query_metrics,
)
from tillstream.plans.layer_runs import run_layer
from tillstream.plans.models import load_ingested_tables, load_landing_tables
from tillstream.plans.refresh import LAYERS, SEMANTIC, refresh_layers
from tillstream.session import build_session
from tillstream.snapshots.load import load_export_folder
from tillstream.sources.feeds import KafkaFeed
from tillstream.sources.landing import Landing
from tillstream.sources.topics import HEARTBEAT_SETTING, PREFIX_SETTING
from tillstream.storage.store import MissingTable, Store
from tillstream.streaming.ingest import start_realtime_outputs
from tillstream.streaming.order_metrics import ORDER_METRICS, read_order_metrics
from tillstream.streaming.sinks import LIVE_TRIGGER_INTERVAL, await_all

_ARGUMENT_TYPES = {NoneType: str, int: int, bool: json.loads, date: date.fromisoformat}


class CommandFailed(Exception):
    """A command ran but could not do what was asked. The message says why."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (CommandFailed, MissingTable, RejectedRequest) as reason:
        print(*reason.args, file=sys.stderr)
        return 1
    return 0


def _jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run one job on a landing folder."""
    job = all_jobs()[options.job]
    settings = dict(options.set) | ({"out": options.out} if options.out else {})
    arguments = {
        name: _parse_job_argument(job, name, text) for name, text in settings.items()
    }
    _save_or_show(job(build_session(), options.data_dir, **arguments), options)


def _load(options: Namespace) -> None:
    """Validate a folder of CSV files and publish it as the four source tables."""
    expected = {table: int(rows) for table, rows in options.expect}
    store = Store(build_session(), options.store)
    report = load_export_folder(store, options.csv_dir, expected, datetime.now(UTC))
    report.show(truncate=False)
    if report.where("accepted").isEmpty():
        raise CommandFailed("The export was rejected; the source tables are unchanged")


def _ingest(options: Namespace) -> None:
    """Stream the change topics into the Bronze logs and the five-minute metrics."""
    spark = build_session()
    topics = {
        PREFIX_SETTING: options.topic_prefix,
        HEARTBEAT_SETTING: options.heartbeat_topic,
    }
    for setting in filter(topics.get, topics):
        spark.conf.set(setting, topics[setting])
    if options.kafka:
        feed = KafkaFeed(spark, options.kafka, options.partitions, options.rate)
    else:
        feed = Landing(spark, options.data_dir).feed(options.rate)
    store = Store(spark, options.store)
    every = LIVE_TRIGGER_INTERVAL if options.live else None
    upkeep = make_compaction_callback(store, timedelta(minutes=options.compact_minutes))
    await_all(
        *start_realtime_outputs(feed, store, options.strict, every), meanwhile=upkeep
    )


def _refresh(options: Namespace) -> None:
    """Rebuild, test and publish staging, Silver and Gold, and validate the metrics."""
    store = Store(build_session(), options.store)
    if options.data_dir:
        tables = load_landing_tables(store.spark, options.data_dir)
    else:
        tables = load_ingested_tables(
            Store(store.spark, options.bronze or store.path).latest()
        )
    results = refresh_layers(
        tables, store, datetime.now(UTC).isoformat(), options.strict
    )
    for result in results:
        print(f"{result.layer:10}{result.outcome}")
        if result.failed_checks:
            result.report.show(result.report.count(), truncate=False)
    if results[-1].outcome != "passed":
        raise CommandFailed(
            "The refresh stopped; the failed and later layers are unchanged"
        )


def _build(options: Namespace) -> None:
    """Rebuild and publish one layer without testing it. Gold comes from the published Silver."""
    _run_layer("build", options.layer, options.store, options.data_dir)


def _test(options: Namespace) -> None:
    """Run one layer's data tests on its published tables."""
    _run_layer("test", options.layer, options.store, options.data_dir)


def _validate(options: Namespace) -> None:
    """Check the metric definitions against the published Gold tables."""
    _run_layer("validate", SEMANTIC, options.store)


def _compact(options: Namespace) -> None:
    """Merge the small files and superseded rows that streams and merges leave in their tables."""
    for name, partitions in compact_store(
        Store(build_session(), options.store)
    ).items():
        print(f"{name}: {len(partitions)} partitions rewritten")


def _expire(options: Namespace) -> None:
    """Drop old Bronze history, keeping the last old event of every live record."""
    shrink = apply_retention if options.whole_days else prune_stored_logs
    store = Store(build_session(), options.store)
    today = datetime.now(UTC).date()
    for entity, days in shrink(store, today, options.days).items():
        print(f"{entity.log_name}: {len(days)} days expired")


def _unused(options: Namespace) -> None:
    """List the files and folders of a store that are no longer published."""
    for path in find_unused_paths(Store(build_session(), options.store)):
        print(path)


def _metrics(_: Namespace) -> None:
    """List the metrics."""
    for metric in METRICS.values():
        print(f"{metric.name:36}{metric.description}")


def _dimensions(options: Namespace) -> None:
    """List the dimensions that some metrics have in common."""
    print("\n".join(list_dimensions(options.metrics)))


def _query(options: Namespace) -> None:
    """Compute metrics from the published Gold tables."""
    request = MetricRequest(
        options.metrics,
        options.group_by,
        {dimension: _is_one_of(_names(values)) for dimension, values in options.where},
        options.order_by,
        options.limit,
        options.decimals,
        dense=options.dense,
    )
    _save_or_show(
        query_metrics(Store(build_session(), options.store).latest(), request), options
    )


def _sql(options: Namespace) -> None:
    """Run Spark SQL on the published tables of a store."""
    store = Store(build_session(), options.store)
    for name, table in store.latest().items():
        table.createOrReplaceTempView(name)
    if store.files.exists(ORDER_METRICS):
        read_order_metrics(store).createOrReplaceTempView(ORDER_METRICS)
    _save_or_show(store.spark.sql(options.statement), options)


def _run_layer(
    command: str, layer: str, store_path: str, data_dir: str | None = None
) -> None:
    spark = build_session()
    read_log = Landing(spark, data_dir).log if data_dir else None
    result = run_layer(Store(spark, store_path), command, layer, read_log)
    for name, rows, failed, _ in result.models:
        print(f"{name:32}{rows:>14} rows", f"{failed} failed checks" if failed else "")
    if result.failed:
        raise CommandFailed(f"The {layer} layer failed its checks")


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _parse_job_argument(job: Callable[..., DataFrame], name: str, text: str) -> object:
    """The value for one of a job's optional parameters, of the same type as its default."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or type(parameter.default) not in _ARGUMENT_TYPES:
        raise CommandFailed(
            f"{job.__name__} has no parameter {name} that can be set here"
        )
    return _ARGUMENT_TYPES[type(parameter.default)](text)


def _is_one_of(values: Sequence[str]) -> Callable[[Column], Column]:
    return lambda column: column.cast("string").isin(*values)


def _names(text: str) -> list[str]:
    return text.split(",")


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstream", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    store = ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="the folder of the stored tables")
    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    result.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )

    def add(
        command: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.set_defaults(command=command)
        return added

    load = add(_load, store)
    load.add_argument("csv_dir")
    load.add_argument(
        "--expect", type=_assignment, nargs="+", required=True, metavar="TABLE=ROWS"
    )

    ingest = add(_ingest, store)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS")
    source.add_argument("--data-dir", help="a landing folder with archived messages")
    ingest.add_argument(
        "--partitions", type=int, default=3, help="partitions of a Kafka topic"
    )
    ingest.add_argument(
        "--live", action="store_true", help="keep running after the backlog"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="fail on a malformed message"
    )
    ingest.add_argument(
        "--rate", type=int, help="most messages, or files, per topic and batch"
    )
    ingest.add_argument(
        "--topic-prefix", help="the change topics are PREFIX.public.<table>"
    )
    ingest.add_argument("--heartbeat-topic")
    ingest.add_argument(
        "--compact-minutes", type=int, default=240, help="time between compactions"
    )

    refresh = add(_refresh, store)
    refresh.add_argument(
        "--strict", action="store_true", help="don't exempt deletes from tests"
    )
    logs = refresh.add_mutually_exclusive_group()
    logs.add_argument(
        "--bronze", metavar="STORE", help="read the logs from another store"
    )
    logs.add_argument("--data-dir", help="read the logs from a landing folder")

    for command in (_build, _test):
        one_layer = add(command, store)
        one_layer.add_argument("layer", choices=LAYERS)
        one_layer.add_argument("--data-dir", help="read the logs from a landing folder")
    add(_validate, store)

    add(_compact, store)
    expire = add(_expire, store)
    expire.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days of history to keep"
    )
    expire.add_argument(
        "--whole-days",
        action="store_true",
        help="keep no old event; loses unchanged records",
    )
    add(_unused, store)
    add(_metrics)
    add(_dimensions).add_argument("metrics", type=_names)

    query = add(_query, store, result)
    query.add_argument("metrics", type=_names)
    query.add_argument("--group-by", type=_names, default=())
    query.add_argument(
        "--where", type=_assignment, nargs="+", default=(), metavar="DIMENSION=A,B"
    )
    query.add_argument(
        "--order-by", type=_names, default=(), help="--order-by=-x sorts downwards"
    )
    query.add_argument("--limit", type=int)
    query.add_argument("--decimals", type=int)
    query.add_argument(
        "--dense", action="store_true", help="show every period of the calendar"
    )

    add(_sql, store, result).add_argument("statement")
    add(_jobs)
    run = add(_run, result)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--out", metavar="STORE", help="where the job keeps its tables")
    run.add_argument(
        "--set", type=_assignment, nargs="+", default=(), metavar="PARAMETER=VALUE"
    )
    return parser
