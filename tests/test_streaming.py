"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    event,
    create_input_df,
    rows,
    run_sql,
    get_sql_statements,
    write_data_folder,
)
from tillwise.jobs import discover_jobs
from tillwise.session import SHUFFLE_PARTITIONS, changed_settings, shuffle_partitions
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.inputs import (
    BATCH_BYTES_SETTING,
    event_table,
    product_table,
    stream_events,
)
from tillwise.sources.merges import consolidate
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.carts import (
    CART_ALERTS,
    flush_pending_carts,
    stream_cart_abandonment,
    watch_carts,
)
from tillwise.streaming.events import event_stream_ingest
from tillwise.streaming.prices import RECORD_LOWS, stream_price_drop_alerts
from tillwise.streaming.reports import track_event_reports, followed_reports
from tillwise.streaming.revenue import HOURLY_REVENUE, stream_hourly_revenue
from tillwise.streaming.runner import run_available_now
from tillwise.streaming.views import DAILY_VIEWS, stream_daily_product_views
from tillwise.streaming.visits import USER_VISITS, stream_user_visits

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("tillwise.streaming.")
}
STATEMENTS = get_sql_statements()
FEEDS = ("live_events", "event_messages")
RAW_FEED_JOBS = {
    "event_stream_ingest",
    "stream_daily_revenue",
    "live_reports_from_event_table",
}


@pytest.fixture
def stop_after_every_commit(monkeypatch):
    original_publish = FileSystem.publish

    def publish_then_fail(files, text, path):
        original_publish(files, text, path)
        raise ConnectionError("stopped by the test")

    monkeypatch.setattr(FileSystem, "publish", publish_then_fail)


def _write_multi_file_dataset(directory, seed: int, files: int) -> str:
    tables = generate_edge_case_tables(seed)
    write_data_folder(
        directory, **tables | {feed: tables[feed][::files] for feed in FEEDS}
    )
    for file_index in range(1, files):
        for feed in FEEDS:
            append_parquet_file(directory, feed, tables[feed][file_index::files])
    return str(directory)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_batches_match_reference_sql(spark, tmp_path, side_by_side):
    data_dir = _write_multi_file_dataset(tmp_path, seed=2, files=3)
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        side_by_side(
            lambda name: assert_same_rows(
                STREAMING_JOBS[name](spark, data_dir),
                run_sql(data_dir, STATEMENTS[name]),
            )
        )


@pytest.mark.usefixtures("stop_after_every_commit")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_failure_after_each_commit(spark, tmp_path, side_by_side):
    data_dir = _write_multi_file_dataset(tmp_path / "data", seed=3, files=2)

    def check_job(name: str) -> None:
        result_df, failure_count = None, 0
        while result_df is None:
            try:
                result_df = STREAMING_JOBS[name](spark, data_dir, str(tmp_path / name))
            except (StreamingQueryException, ConnectionError) as error:
                failure_count += 1
                assert "stopped by the test" in str(error) and failure_count < 40
        assert failure_count >= 2
        assert_same_rows(result_df, run_sql(data_dir, STATEMENTS[name]))

    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        side_by_side(check_job)


def test_invalid_messages_go_to_dead_letter_table(spark, tmp_path, warehouse):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"event_id":"e","event_type":"t","event_timestamp":"2025-06-01T10:00:00Z"}',
        "{",
        '{"event_id":"e"}',
    ]
    messages = [
        {"message_id": i, "publish_time": at("2025-06-02"), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    append_parquet_file(tmp_path, "event_messages", messages)
    ingested_df = event_stream_ingest(spark, str(tmp_path), warehouse.path)
    assert rows(ingested_df.select("event_id", "received_at")) == [
        ("e", at("2025-06-02"))
    ]
    assert rows(
        warehouse.table("dead_letters")
        .read()
        .select("message_id", "payload", "reject_reason")
    ) == [
        (1, payloads[1], "not_json_object"),
        (2, payloads[2], "missing_field"),
    ]


def test_hourly_revenue_limits_state_store_partitions(spark, tmp_path, warehouse):
    append_parquet_file(
        tmp_path, "live_events", [event("purchase", "2025-06-01 10:00")]
    )
    with changed_settings(spark, {SHUFFLE_PARTITIONS: "500"}):
        assert rows(stream_hourly_revenue(spark, str(tmp_path), warehouse.path)) == [
            (at("2025-06-01 10:00"), 10.0, 1)
        ]
        assert shuffle_partitions(spark) == 500
    assert (
        len(
            list(
                Path(warehouse.stream_checkpoint(HOURLY_REVENUE)).glob("state/0/[0-9]*")
            )
        )
        == 4
    )


def _count_stored_rows(spark, paths) -> int:
    return sum(spark.read.parquet(path).count() for path in paths)


@pytest.mark.parametrize(
    ("job", "table", "event_type", "changes"),
    [
        (stream_daily_product_views, DAILY_VIEWS, "product_view", 1),
        (stream_user_visits, USER_VISITS, "product_view", 2),
        (stream_cart_abandonment, CART_ALERTS, "add_to_cart", 1),
        (stream_price_drop_alerts, RECORD_LOWS, "purchase", 1),
    ],
)
def test_late_event_writes_only_changed_rows(
    spark, tmp_path, warehouse, job, table, event_type, changes
):
    initial_events = [
        event(event_type, "2025-06-01 10:00", product_id=f"P{i}", user_id=f"u{i}")
        for i in range(300)
    ]
    append_parquet_file(tmp_path, "live_events", initial_events)
    job(spark, str(tmp_path), warehouse.path)
    paths_before = set(warehouse.table(table).folders())
    late_event = event(
        event_type,
        "2025-06-01 10:05",
        "2025-06-21",
        product_id="P0",
        user_id="u0",
        sale_price=1.0,
    )
    append_parquet_file(tmp_path, "live_events", [late_event])
    job(spark, str(tmp_path), warehouse.path)
    assert (
        _count_stored_rows(spark, set(warehouse.table(table).folders()) - paths_before)
        == changes
    )


def test_rejects_new_checkpoint_for_existing_table(
    spark, tmp_path, warehouse, monkeypatch
):
    append_parquet_file(tmp_path, "live_events", [event("product_view", "2025-06-01")])
    stream_daily_product_views(spark, str(tmp_path), warehouse.path)
    monkeypatch.setattr(
        Warehouse,
        "stream_checkpoint",
        lambda self, name: f"{tmp_path}/elsewhere/{name}",
    )
    with pytest.raises(StreamingQueryException, match="has a new checkpoint"):
        stream_daily_product_views(spark, str(tmp_path), warehouse.path)


def test_report_stream_reads_appends_once_and_ignores_compaction(spark, warehouse):
    source_table = event_table(warehouse)

    def process_purchases(*timestamps: str) -> list[tuple]:
        for timestamp in timestamps:
            source_table.append(
                create_input_df(spark, "live_events", [event("purchase", timestamp)])
            )
        consolidate(source_table, min_folders=2)
        run_available_now(track_event_reports(warehouse))
        return rows(
            followed_reports(warehouse)
            .where("report = 'daily_revenue'")
            .select("period_start", "events")
        )

    assert process_purchases("2025-06-02 10:00", "2025-06-02 11:00") == [
        (at("2025-06-02"), 2)
    ]
    assert process_purchases("2025-06-02 12:00", "2024-01-01") == [
        (at("2024-01-01"), 1),
        (at("2025-06-02"), 3),
    ]


@pytest.mark.parametrize("name", sorted(STREAMING_JOBS.keys() - RAW_FEED_JOBS))
def test_accepts_warehouse_table_as_streaming_source(spark, tmp_path, side_by_side):
    tables = generate_edge_case_tables(seed=6)
    data_dir = write_data_folder(tmp_path / "data", **tables)

    def check_job(name: str) -> None:
        warehouse = Warehouse(spark, str(tmp_path / name))
        product_table(warehouse).replace(
            create_input_df(spark, "products", tables["products"])
        )
        for batch_index in (0, 1):
            warehouse.table("live_events").append(
                create_input_df(
                    spark, "live_events", tables["live_events"][batch_index::2]
                )
            )
            result_df = STREAMING_JOBS[name](spark, warehouse.path, warehouse.path)
        assert_same_rows(result_df, run_sql(data_dir, STATEMENTS[name]))

    side_by_side(check_job)


def test_cart_alert_fires_after_one_hour_and_is_retracted_by_late_purchase(
    spark, tmp_path, warehouse
):
    def process_events(*events: dict) -> list[str]:
        append_parquet_file(tmp_path, "live_events", events)
        run_available_now(watch_carts(stream_events(spark, str(tmp_path)), warehouse))
        return [row[0] for row in rows(warehouse.table(CART_ALERTS).read())]

    assert (
        process_events(event("add_to_cart", "2025-06-01 23:30", event_id="first")) == []
    )
    assert process_events(
        event("add_to_cart", "2025-06-02 02:00", event_id="second")
    ) == ["first"]
    assert (
        process_events(
            event("purchase", "2025-06-02 00:30", received="2025-06-02 02:10")
        )
        == []
    )
    flush_pending_carts(warehouse)
    assert process_events() == ["second"]
    assert (
        process_events(event("purchase", "2025-06-02 02:00", received="2025-06-09"))
        == []
    )


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path, warehouse):
    append_parquet_file(
        tmp_path,
        "live_events",
        [event("purchase", "2025-06-01 23:40"), event("purchase", "2025-06-02 00:40")],
    )
    assert stream_user_visits(spark, str(tmp_path), warehouse.path).count() == 2
    append_parquet_file(
        tmp_path, "live_events", [event("product_view", "2025-06-02 00:10")]
    )
    assert rows(stream_user_visits(spark, str(tmp_path), warehouse.path)) == [
        ("user-1", at("2025-06-01 23:40"), at("2025-06-02 00:40"), 3, 2, 20.0)
    ]


def test_late_price_retracts_and_updates_subsequent_alerts(spark, tmp_path, warehouse):
    def process_prices(prices_by_day: dict[str, float]) -> list[tuple]:
        append_parquet_file(
            tmp_path,
            "live_events",
            [
                event("purchase", day, sale_price=price)
                for day, price in prices_by_day.items()
            ],
        )
        return rows(
            stream_price_drop_alerts(spark, str(tmp_path), warehouse.path).select(
                "sale_price", "previous_low"
            )
        )

    assert process_prices(
        {"2025-04-01": 10.0, "2025-05-01": 8.0, "2025-06-01": 5.0}
    ) == [(5.0, 8.0), (8.0, 10.0)]
    assert process_prices({"2025-04-15": 7.0}) == [(5.0, 7.0), (7.0, 10.0)]
