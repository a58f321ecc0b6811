"""Command-line interface with a subcommand for each warehouse operation, plus ``run`` for individual jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwise.forecasting.revenue import (
    forecast_days,
    forecast_hours,
    retrain_daily_model,
    read_daily_series,
    train_hourly_model,
)
from tillwise.ingest.catalog import load_catalog, refresh_catalog
from tillwise.ingest.events import load_history, merge_history
from tillwise.ingest.loads import Feed
from tillwise.jobs import discover_jobs, get_docstring_summary
from tillwise.plans.dashboard import DashboardFilter, select_products
from tillwise.plans.refresh import compute_control_totals, publish_reports, run_models
from tillwise.session import build_session
from tillwise.sources.feeds import (
    read_csv_exports,
    read_history_files,
    stream_kafka_topic,
    stream_message_files,
)
from tillwise.sources.inputs import (
    create_source_tables,
    event_table,
    read_events,
    read_products,
)
from tillwise.sources.merges import consolidate
from tillwise.sources.warehouse import WriteStep, Warehouse
from tillwise.streaming.carts import CART_ALERTS, watch_carts
from tillwise.streaming.events import (
    CLEAN_EVENTS,
    deduplicate_events,
    extract_valid_events,
    ingest_messages,
)
from tillwise.streaming.prices import RECORD_LOWS, watch_prices
from tillwise.streaming.reports import track_event_reports
from tillwise.streaming.revenue import HOURLY_REVENUE, track_hourly_revenue
from tillwise.streaming.runner import start_with_small_state, await_termination
from tillwise.streaming.views import DAILY_VIEWS, track_daily_views
from tillwise.streaming.visits import USER_VISITS, track_visits

# Stream writer factories for the live tables that depend only on events, keyed by table name.
_LIVE_TABLES = {
    CLEAN_EVENTS: deduplicate_events,
    HOURLY_REVENUE: track_hourly_revenue,
    DAILY_VIEWS: track_daily_views,
    USER_VISITS: track_visits,
    CART_ALERTS: watch_carts,
    RECORD_LOWS: watch_prices,
}

_JOB_OPTIONS = ("warehouse_dir", "cutoffs", "training_end")


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(arguments.master), arguments.warehouse)


def _open_warehouse_for_write(arguments: Namespace) -> Warehouse:
    warehouse = _open_warehouse(arguments)
    create_source_tables(warehouse)
    return warehouse


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=40)


def _load_catalog(arguments: Namespace) -> None:
    """Load catalogue CSV files into the product table."""
    warehouse = _open_warehouse_for_write(arguments)
    feed = Feed(arguments.path, read_csv_exports)
    if arguments.merge:
        refresh_catalog(feed, warehouse).groupBy("action").count().show()
    else:
        print(f"loaded {load_catalog(feed, warehouse)} products")


def _load_history(arguments: Namespace) -> None:
    """Load newline-delimited JSON files into the event table."""
    warehouse = _open_warehouse_for_write(arguments)
    load_fn = merge_history if arguments.merge else load_history
    print(
        f"loaded {load_fn(Feed(arguments.path, read_history_files), warehouse)} events"
    )


def _read_message_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.kafka:
        return stream_kafka_topic(spark, arguments.kafka, arguments.source)
    return stream_message_files(spark, arguments.source)


def _apply_trigger(writer: DataStreamWriter, arguments: Namespace) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=arguments.every)
        if arguments.every
        else writer.trigger(availableNow=True)
    )


def _ingest(arguments: Namespace) -> None:
    """Stream JSON messages from a directory or Kafka topic into the event table."""
    warehouse = _open_warehouse_for_write(arguments)
    writer = ingest_messages(
        _read_message_stream(warehouse.spark, arguments), warehouse, arguments.name
    )
    await_termination(_apply_trigger(writer, arguments).start())


def _watch(arguments: Namespace) -> None:
    """Incrementally update a live table from JSON messages in a directory or Kafka topic."""
    warehouse = _open_warehouse(arguments)
    events_df = extract_valid_events(_read_message_stream(warehouse.spark, arguments))
    writer = _apply_trigger(
        _LIVE_TABLES[arguments.table](events_df, warehouse), arguments
    )
    await_termination(
        start_with_small_state(writer, warehouse.spark)
        if arguments.table == HOURLY_REVENUE
        else writer.start()
    )


def _follow(arguments: Namespace) -> None:
    """Incrementally update the live revenue and view tables from rows appended to the event table."""
    await_termination(
        _apply_trigger(
            track_event_reports(_open_warehouse_for_write(arguments)), arguments
        ).start()
    )


def _consolidate(arguments: Namespace) -> None:
    """Compact the small files that streaming writes to the event table. Safe to run during ingestion."""
    print(f"rewrote {len(consolidate(event_table(_open_warehouse(arguments))))} days")


def _leftovers(arguments: Namespace) -> None:
    """List directories no longer referenced by any table. They can be deleted once currently running jobs finish."""
    warehouse = _open_warehouse(arguments)
    for table_name in warehouse.table_names():
        for path in warehouse.table(table_name).leftovers():
            print(path)


def _refresh(arguments: Namespace) -> None:
    """Update the five report tables from the product and event tables."""
    warehouse = _open_warehouse(arguments)
    events_df = read_events(warehouse.spark, warehouse.path)
    products_df = read_products(warehouse.spark, warehouse.path)
    step = (
        None
        if arguments.run is None or arguments.full_refresh
        else WriteStep("run", arguments.run)
    )
    run_models(
        events_df,
        products_df,
        warehouse,
        arguments.full_refresh,
        step,
        arguments.lookback_days,
    )
    compute_control_totals(warehouse).show()


def _publish(arguments: Namespace) -> None:
    """Export the five report tables as plain Parquet to stable paths."""
    publish_reports(_open_warehouse(arguments), arguments.folder)


def _products(arguments: Namespace) -> None:
    """Report product KPIs and health scores, filtered by date range, category and sale flag."""
    spark = build_session(arguments.master)
    on_sale = arguments.on_sale and arguments.on_sale == "true"
    dashboard_filter = DashboardFilter(
        arguments.first_day, arguments.last_day, arguments.category, on_sale
    )
    events_df = read_events(spark, arguments.data)
    products_df = read_products(spark, arguments.data)
    _write_or_show(select_products(events_df, products_df, dashboard_filter), arguments)


def _train(arguments: Namespace) -> None:
    """Retrain and overwrite the daily and hourly models using the stored revenue tables."""
    warehouse = _open_warehouse(arguments)
    retrain_daily_model(read_daily_series(warehouse), warehouse, arguments.through)
    train_hourly_model(warehouse)


def _forecast(arguments: Namespace) -> None:
    """Forecast revenue from a stored model."""
    forecast_fn = forecast_hours if arguments.hourly else forecast_days
    horizon_kwargs = {} if arguments.horizon is None else {"horizon": arguments.horizon}
    _write_or_show(
        forecast_fn(
            _open_warehouse(arguments), level=arguments.level, **horizon_kwargs
        ),
        arguments,
    )


def _sql(arguments: Namespace) -> None:
    """Run Spark SQL against the warehouse tables."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _list(arguments: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in discover_jobs().items():
        print(f"{name:33}{get_docstring_summary(job)}")


def _run(arguments: Namespace) -> None:
    """Run a single job on a directory of input tables."""
    job = discover_jobs()[arguments.job]
    options = {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name) is not None
    }
    if unsupported_options := sorted(
        options.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"the job {arguments.job} takes no {' or '.join(unsupported_options)}"
        )
    _write_or_show(
        job(build_session(arguments.master), arguments.data, **options), arguments
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    """Build the parent parsers for shared warehouse, file load, streaming and output arguments."""
    warehouse_parser, load_parser, stream_parser, output_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_parser.add_argument("warehouse", help="the folder of stored tables")

    load_parser.add_argument(
        "path", help="a file, a folder or a pattern; files loaded before are skipped"
    )
    load_parser.add_argument(
        "--merge", action="store_true", help="merge by id instead of appending"
    )

    stream_parser.add_argument("source", help="a folder, or with --kafka a topic")
    stream_parser.add_argument(
        "--kafka", metavar="SERVERS", help="the Kafka bootstrap servers"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )

    output_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to print otherwise"
    )
    return warehouse_parser, load_parser, stream_parser, output_parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tillwise",
        description="Ingest, reporting and forecasting for an online shop's events.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_parser, load_parser, stream_parser, output_parser = (
        _build_parent_parsers()
    )

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=get_docstring_summary(handler),
            description=get_docstring_summary(handler),
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("load-catalog", _load_catalog, warehouse_parser, load_parser)
    add_command("load-history", _load_history, warehouse_parser, load_parser)

    ingest_parser = add_command("ingest", _ingest, warehouse_parser, stream_parser)
    ingest_parser.add_argument(
        "--name",
        default="message_ingest",
        help="under which progress is kept; one per source",
    )
    add_command("watch", _watch, warehouse_parser, stream_parser).add_argument(
        "table", choices=_LIVE_TABLES
    )

    follow_parser = add_command("follow", _follow, warehouse_parser)
    follow_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )

    add_command("consolidate", _consolidate, warehouse_parser)
    add_command("leftovers", _leftovers, warehouse_parser)

    refresh_parser = add_command("refresh", _refresh, warehouse_parser)
    refresh_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the revenue tables from all history",
    )
    refresh_parser.add_argument(
        "--lookback-days",
        type=int,
        help="also recompute so many days before the latest stored one",
    )
    refresh_parser.add_argument(
        "--run",
        type=int,
        help="a rising run number; repeating it builds only what is missing",
    )

    add_command("publish", _publish, warehouse_parser).add_argument(
        "folder", help="where each report gets a folder of its name"
    )

    products_parser = add_command("products", _products, output_parser)
    products_parser.add_argument(
        "data", help="a folder of input tables, or a warehouse"
    )
    products_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="count only events from this day on",
    )
    products_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="count only events through this day"
    )
    products_parser.add_argument(
        "--category", help="report and rank only the products of this category"
    )
    products_parser.add_argument(
        "--on-sale", choices=["true", "false"], help="count only events with this flag"
    )

    train_parser = add_command("train", _train, warehouse_parser)
    train_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the daily model's last day; by default yesterday",
    )
    train_parser.set_defaults(through=datetime.now(UTC).date() - timedelta(days=1))

    forecast_parser = add_command(
        "forecast", _forecast, warehouse_parser, output_parser
    )
    forecast_parser.add_argument(
        "--hourly",
        action="store_true",
        help="use the hourly model instead of the daily one",
    )
    forecast_parser.add_argument(
        "--horizon",
        type=int,
        help="how many days or hours; by default 30 days or 168 hours",
    )
    forecast_parser.add_argument(
        "--level", type=float, default=0.95, help="the coverage of the intervals"
    )

    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    add_command("list", _list)
    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data", help="a folder of input tables, or a warehouse")
    run_parser.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="where the job stores tables; by default, temporarily",
    )
    run_parser.add_argument(
        "--cutoffs",
        type=_parse_timestamp,
        nargs="+",
        help="the times of the runs that the job replays",
    )
    run_parser.add_argument(
        "--training-end",
        type=_parse_timestamp,
        help="the job's model learns from the events before this time",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
