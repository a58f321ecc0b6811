"""Tests that jobs rerun on the same warehouse load new data exactly once. The malformed lines are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    at,
    event,
    product,
    rows,
    run_sql,
    write_data_folder,
)
from tillwise.forecasting.revenue import daily_revenue_forecast
from tillwise.ingest.catalog import (
    catalog_history,
    catalog_upsert,
    update_product_versions,
    refresh_catalog,
)
from tillwise.ingest.events import (
    backfill_merge_new_events,
    event_backfill_load,
    load_history,
)
from tillwise.ingest.loads import Feed
from tillwise.plans.arrivals import hourly_revenue_restatement, product_kpis_merge
from tillwise.plans.incremental import (
    daily_revenue_incremental,
    hourly_revenue_incremental,
)
from tillwise.plans.refresh import models_scheduled_run
from tillwise.plans.replay import DEFAULT_CUTOFFS
from tillwise.plans.sql.incremental import HOURLY_REVENUE_INCREMENTAL
from tillwise.plans.sql.refresh import MODELS_FULL_REFRESH, MODELS_SCHEDULED_RUN
from tillwise.sources.catalog_csv import HEADER
from tillwise.sources.feeds import read_csv_exports, read_history_files
from tillwise.sources.inputs import create_source_tables, product_table
from tillwise.streaming.events import event_stream_ingest


def _build_purchase_json(event_id: str, session_id: str = "s") -> str:
    body = {
        "event_type": "purchase",
        "event_timestamp": "2025-06-01T10:00:00Z",
        "sale_price": 10,
        "quantity": 1,
    }
    return json.dumps(
        {"event_id": event_id, "session_id": session_id, "product_id": "A", **body}
    )


def _build_backfill_records(*lines: str) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "week.json", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _export(day: int, *lines: str) -> list[dict]:
    return [
        record | {"exported_on": date(2025, 7, day)}
        for record in _build_backfill_records(*lines)
    ]


def test_separate_runs_match_multi_cutoff_run_and_full_refresh_is_never_skipped(
    spark, tmp_path, warehouse
):
    data_dir = write_data_folder(tmp_path / "data", **generate_edge_case_tables(seed=8))
    for cutoff in (DEFAULT_CUTOFFS[0], *DEFAULT_CUTOFFS):
        run_log = models_scheduled_run(spark, data_dir, warehouse.path, [cutoff])
        hourly_revenue = hourly_revenue_incremental(
            spark, data_dir, str(tmp_path / "hours"), [cutoff]
        )
    assert_same_rows(run_log, run_sql(data_dir, MODELS_SCHEDULED_RUN))
    assert_same_rows(hourly_revenue, run_sql(data_dir, HOURLY_REVENUE_INCREMENTAL))
    refreshed = models_scheduled_run(
        spark, data_dir, warehouse.path, full_refresh=True
    ).where("run_number > 3")
    assert_same_rows(
        refreshed.drop("run_number"), run_sql(data_dir, MODELS_FULL_REFRESH)
    )


def test_only_same_run_id_is_treated_as_retry(spark, tmp_path, warehouse):
    def run_and_get_revenue(**options) -> float:
        return (
            hourly_revenue_incremental(
                spark, str(tmp_path), warehouse.path, [None], **options
            )
            .first()
            .total_revenue
        )

    append_parquet_file(
        tmp_path,
        "live_events",
        [event("purchase", "2025-06-01 10:00"), event("purchase", "2025-06-01 10:30")],
    )
    assert [
        run_and_get_revenue(run_id="ten"),
        run_and_get_revenue(run_id="ten"),
        run_and_get_revenue(run_id="eleven"),
    ] == [20, 20, 10]
    for expected in (20, 30):
        append_parquet_file(
            tmp_path, "live_events", [event("purchase", "2025-06-01 10:45")]
        )
        assert run_and_get_revenue() == expected
    assert run_and_get_revenue(full_refresh=True) == 40


def test_full_refresh_commits_once_and_forecast_does_not_modify_table(
    spark, sample_data, warehouse
):
    daily_revenue_incremental(
        spark, str(sample_data / "sf0.001"), warehouse.path, full_refresh=True
    )
    assert (
        daily_revenue_forecast(
            spark, str(sample_data / "sf0.001"), warehouse.path
        ).count()
        == 30
    )
    assert warehouse.table("daily_revenue").version() == 1


@pytest.mark.parametrize("load", [event_backfill_load, backfill_merge_new_events])
def test_new_file_is_loaded_once_across_equivalent_paths(
    spark, tmp_path, warehouse, load
):
    data_dir = write_data_folder(
        tmp_path / "raw data",
        backfill_lines=_build_backfill_records(_build_purchase_json("first"), "oops"),
    )
    load(spark, data_dir, warehouse.path)
    append_parquet_file(
        tmp_path / "raw data",
        "backfill_lines",
        _build_backfill_records(_build_purchase_json("second"), "oops again"),
    )
    for path_variant in (data_dir, f"{data_dir}/", f"file:{data_dir}/../raw data"):
        load(spark, path_variant, warehouse.path)
    assert rows(warehouse.table("live_events").read().select("event_id")) == [
        ("first",),
        ("second",),
    ]
    assert rows(warehouse.table("rejected_event_lines").read().select("line")) == [
        ("oops",),
        ("oops again",),
    ]


def test_loads_files_with_glob_characters_in_name(tmp_path, warehouse):
    (tmp_path / "raw").mkdir()
    for name in ("a[1].json", "100% {b}*.json"):
        (tmp_path / "raw" / name).write_text(_build_purchase_json(name))
    assert [
        load_history(Feed(str(tmp_path / "raw"), read_history_files), warehouse)
        for _ in range(2)
    ] == [2, 0]


def test_newer_export_is_upserted_into_catalog(spark, tmp_path, warehouse):
    data_dir = write_data_folder(
        tmp_path / "data",
        products=[product("A")],
        catalog_lines=_export(1, "A,,,2,,,", "bad"),
    )
    catalog_upsert(spark, data_dir, warehouse.path)
    append_parquet_file(
        tmp_path / "data", "catalog_lines", _export(2, "A,,,3,,,", "worse")
    )
    merged = catalog_upsert(spark, data_dir, warehouse.path)
    assert rows(merged.select("regular_price", "action")) == [(3.0, "updated")]
    assert_same_rows(merged.drop("action"), product_table(warehouse).read())
    assert rows(warehouse.table("rejected_catalog_lines").read().select("line")) == [
        ("bad",),
        ("worse",),
    ]


def test_latest_same_day_export_takes_precedence(tmp_path, warehouse):
    (tmp_path / "csv").mkdir()
    for name, time, lines in [
        ("b", "08:00", ["A,,,1,,,"]),
        ("a", "20:00", ["A,a longer line,,2,,,", "A,,,3,,,"]),
    ]:
        (file := tmp_path / "csv" / f"{name}.csv").write_text(
            "\n".join([HEADER, *lines])
        )
        os.utime(file, (at(f"2025-07-01 {time}").timestamp(),) * 2)
    feed = Feed(str(tmp_path / "csv"), read_csv_exports)
    create_source_tables(warehouse)
    assert refresh_catalog(feed, warehouse).first().regular_price == 3
    assert rows(
        update_product_versions(feed, warehouse).read().select("regular_price")
    ) == [(3.0,)]


def test_late_arriving_export_is_merged_into_history(spark, tmp_path, warehouse):
    def load_and_get_versions(*exports: list[dict]) -> list[tuple]:
        for lines in exports:
            append_parquet_file(tmp_path, "catalog_lines", lines)
        history = catalog_history(spark, str(tmp_path), warehouse.path)
        return rows(
            history.selectExpr(
                "version", "regular_price", "day(valid_from)", "day(valid_to)"
            )
        )

    assert load_and_get_versions(
        _export(1, "A,,,5,,,"), _export(9, "A,,,4,,,", "A,,,5.00,,,")
    ) == [(1, 5.0, 1, None)]
    late_export = _export(4, "A,,,6,,,", "A,,,n/a,,,")
    for _ in range(2):
        assert load_and_get_versions(late_export) == [
            (1, 5.0, 1, 3),
            (2, 6.0, 4, 8),
            (3, 5.0, 9, None),
        ]


def test_messages_published_before_backfill_are_still_processed(
    spark, tmp_path, warehouse
):
    publish_times = {"early": "2025-06-01 10:00", "late": "2025-06-25 10:00"}
    messages = [
        {
            "message_id": 1,
            "publish_time": at(time),
            "payload": _build_purchase_json(key, key),
        }
        for key, time in publish_times.items()
    ]
    backfill_records = _build_backfill_records(_build_purchase_json("loaded", "early"))
    data_dir = write_data_folder(
        tmp_path / "data", backfill_lines=backfill_records, event_messages=messages
    )

    def run_and_get_metrics(*cutoffs) -> tuple:
        hourly_row = hourly_revenue_restatement(
            spark, warehouse.path, warehouse.path, cutoffs
        ).first()
        kpis = product_kpis_merge(
            spark, warehouse.path, warehouse.path, cutoffs
        ).first()
        return hourly_row.total_revenue, kpis.total_revenue, kpis.number_of_orders

    event_backfill_load(spark, data_dir, warehouse.path)
    assert run_and_get_metrics(None) == (10, 10, 1)
    event_stream_ingest(spark, data_dir, warehouse.path)
    assert run_and_get_metrics(at("2025-06-10")) == (20, 20, 1)
    assert run_and_get_metrics(at("2025-06-10"), None) == (30, 30, 2)
