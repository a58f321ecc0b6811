"""Tests for event compaction: stored rows, output file counts and shuffle counts."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import at, event, create_input_df, rows
from tillwise.functions.utc import utc_date
from tillwise.ingest.events import compact_events
from tillwise.schemas import EVENTS
from tillwise.session import changed_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def clean(warehouse):
    return warehouse.table("clean", partition_by=utc_date())


@pytest.fixture
def write_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def _purchases(day: date, count: int) -> list[dict]:
    timestamps = [at(str(day)) + timedelta(seconds=offset) for offset in range(count)]
    return [
        event("purchase", str(day), event_timestamp=timestamp)
        for timestamp in timestamps
    ]


def test_single_shuffle_deduplicates_and_splits_only_large_partitions(
    spark, clean, write_plans
):
    events = [*_purchases(MONDAY, 200) * 2, *_purchases(TUESDAY, 50)]
    with changed_settings(spark, {PARTITION_SIZE_KEY: "20k"}):
        report_df = compact_events(create_input_df(spark, "live_events", events), clean)
    assert rows(report_df) == [
        (MONDAY, 400, 200, 200, 2000.0),
        (TUESDAY, 50, 50, 0, 0.0),
    ]
    assert len(re.findall(r"\bExchange", write_plans[-1])) == 1
    assert [len(clean.read([str(day)]).inputFiles()) for day in (MONDAY, TUESDAY)] == [
        4,
        1,
    ]


@pytest.mark.parametrize("other_day", [MONDAY, TUESDAY])
def test_skewed_duplicates_are_partially_aggregated_before_shuffle(
    spark, clean, write_plans, other_day
):
    events = [*_purchases(MONDAY, 1) * 500, *_purchases(other_day, 50)]
    with changed_settings(spark, {PARTITION_SIZE_KEY: "20k"}):
        compact_events(create_input_df(spark, "live_events", events), clean)
    assert rows(clean.read().groupBy("deliveries").count()) == [(1, 50), (500, 1)]
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*partial_count", write_plans[-1]
    )


def test_deduplicates_only_identical_events_and_drops_null_timestamps(spark, clean):
    null_id = event(
        "purchase", f"{MONDAY} 10:00", event_id=None, session_id=None, sale_price=None
    )
    with_id = event("purchase", f"{MONDAY} 10:00", event_id="a")
    null_ts = with_id | {"event_timestamp": None}
    redelivered = with_id | {"received_at": at(str(TUESDAY))}
    events = [
        null_id,
        null_id,
        null_id | {"quantity": 2},
        redelivered,
        with_id,
        with_id | {"quantity": 2},
        null_ts,
    ]
    assert rows(
        compact_events(create_input_df(spark, "live_events", events), clean)
    ) == [(MONDAY, 6, 4, 2, 10.0)]
    assert clean.read().columns == [*EVENTS.names, "deliveries"]
    assert rows(clean.read().select("received_at").distinct()) == [
        (with_id["received_at"],)
    ]

    assert rows(compact_events(create_input_df(spark, "live_events", []), clean)) == []
    stored_rows = rows(clean.read().select("event_id", "quantity", "deliveries"))
    assert stored_rows == [(None, 1, 2), (None, 2, 1), ("a", 1, 2), ("a", 2, 1)]
