"""End-to-end CLI tests, from raw files to a forecast. The input files and their malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import date

import pytest

from tests.support import assert_same_rows, rows, run_sql
from tillwise.cli import main
from tillwise.jobs import discover_jobs
from tillwise.plans.sql.funnels import FUNNEL_BY_CATEGORY
from tillwise.sources.catalog_csv import HEADER


@pytest.fixture
def tillwise(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def _purchases(days: range) -> str:
    common = {
        "event_type": "purchase",
        "product_id": "A",
        "sale_price": 25.5,
        "quantity": 2,
    }
    events = [
        {
            "event_id": f"evt-{day}",
            "event_timestamp": f"2025-06-{day:02d}T10:30:00Z",
            **common,
        }
        for day in days
    ]
    return "".join(f"{json.dumps(event)}\n" for event in events)


def test_end_to_end_from_raw_files_to_forecast(spark, tmp_path, warehouse, tillwise):
    (tmp_path / "products.csv").write_text(
        f"{HEADER}\nA,Lamp,Toys,30,4.5,12,True\nB,Desk,Toys,n/a,4,1,False\n"
    )
    (tmp_path / "changes.csv").write_text(
        f"{HEADER}\nA,Bright lamp,Toys,30,4.5,12,False\n"
    )
    (tmp_path / "history.json.gz").write_bytes(
        gzip.compress(f"{_purchases(range(1, 15))}oops\n".encode())
    )
    (tmp_path / "overlap.json").write_text(_purchases(range(14, 16)))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "messages.json").write_text(_purchases(range(16, 21)))

    assert (
        tillwise("load-catalog", warehouse.path, tmp_path / "products.csv")
        == "loaded 1 products\n"
    )
    assert "updated" in tillwise(
        "load-catalog", warehouse.path, tmp_path / "changes.csv", "--merge"
    )
    assert (
        tillwise("load-history", warehouse.path, tmp_path / "history.json.gz")
        == "loaded 14 events\n"
    )
    assert (
        tillwise("load-history", warehouse.path, tmp_path / "history.json.gz")
        == "loaded 0 events\n"
    )
    assert (
        tillwise("load-history", warehouse.path, tmp_path / "overlap.json", "--merge")
        == "loaded 1 events\n"
    )
    assert "765.0" in tillwise("refresh", warehouse.path, "--full-refresh")
    for _ in range(2):
        tillwise("ingest", warehouse.path, tmp_path / "inbox")
    assert tillwise("consolidate", warehouse.path) == "rewrote 0 days\n"
    assert tillwise("refresh", warehouse.path).count("1020.0") == 3
    assert "Bright lamp" in tillwise(
        "sql", warehouse.path, "select * from product_kpis where units_sold = 40"
    )
    assert "history.json.gz" in tillwise(
        "sql", warehouse.path, "select file_name from rejected_event_lines"
    )

    tillwise("publish", warehouse.path, tmp_path / "dashboard")
    assert (
        spark.read.parquet(str(tmp_path / "dashboard" / "daily_revenue")).count() == 20
    )
    assert "153.0" in tillwise(
        "products", warehouse.path, "--first-day", "2025-06-18", "--category", "Toys"
    )
    tillwise("follow", warehouse.path)
    assert warehouse.table("followed_daily_revenue").read().count() == 20

    tillwise("train", warehouse.path)
    tillwise(
        "forecast", warehouse.path, "--horizon", 2, "--output", tmp_path / "forecast"
    )
    forecast_df = spark.read.parquet(str(tmp_path / "forecast")).select(
        "forecast_date", "forecast_value"
    )
    assert rows(forecast_df) == [
        (date(2025, 6, day), pytest.approx(51.0)) for day in (21, 22)
    ]
    assert "2025-06-20 11:00:00" in tillwise("forecast", warehouse.path, "--hourly")
    assert "1020.0" in tillwise("run", "discount_effectiveness", warehouse.path)


def test_watch_updates_live_tables_from_message_folder(tmp_path, warehouse, tillwise):
    (tmp_path / "inbox").mkdir()
    for days in (range(1, 3), range(2, 4)):
        (tmp_path / "inbox" / f"{days.start}.json").write_text(
            f"{_purchases(days)}oops\n"
        )
        for table in ("live_hourly_revenue", "clean_events"):
            tillwise("watch", warehouse.path, tmp_path / "inbox", table)
    assert [
        revenue for _, revenue, _ in rows(warehouse.table("live_hourly_revenue").read())
    ] == [51.0, 102.0, 51.0]
    assert [row[0] for row in rows(warehouse.table("clean_events").read())] == [
        "evt-1",
        "evt-2",
        "evt-3",
    ]


def test_run_writes_output_and_refuses_to_overwrite(
    spark, sample_data, tmp_path, tillwise
):
    command = [
        "run",
        "funnel_by_category",
        sample_data / "sf0.001",
        "--output",
        tmp_path / "funnel",
    ]
    tillwise(*command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        tillwise(*command)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "funnel")),
        run_sql(sample_data / "sf0.001", FUNNEL_BY_CATEGORY),
    )


def test_run_accepts_warehouse_and_cutoffs(sample_data, warehouse, tillwise):
    cutoff_args = ["--cutoffs", "2025-03-10", "2025-03-20T00:00+00:00"]
    tillwise(
        "run",
        "daily_revenue_lookback",
        sample_data / "sf0.01",
        "--warehouse",
        warehouse.path,
        *cutoff_args,
    )
    assert warehouse.table_names() == ["daily_revenue_lookback"]
    assert rows(warehouse.table("daily_revenue_lookback").read())[-1][0] == date(
        2025, 3, 19
    )
    (unreferenced_path,) = tillwise("leftovers", warehouse.path).splitlines()
    assert "write=00000001-" in unreferenced_path


def test_run_rejects_unsupported_job_option(sample_data, tillwise):
    with pytest.raises(SystemExit, match="takes no training_end"):
        tillwise(
            "run",
            "daily_revenue",
            sample_data / "sf0.001",
            "--training-end",
            "2025-05-01",
        )


def test_list_prints_every_job_with_description(tillwise):
    lines = tillwise("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
