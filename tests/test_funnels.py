"""Tests for the ordered funnel: step counts, materialized rows and file scans."""

from __future__ import annotations

import itertools

import pytest

from tests.support import (
    assert_same_rows,
    event,
    create_input_df,
    rows,
    run_sql,
    write_data_folder,
)
from tillwise.plans.funnels import count_ordered_funnel, ordered_funnel_by_source
from tillwise.plans.sql.funnels import ORDERED_FUNNEL_BY_SOURCE
from tillwise.schemas import CART_ADD, PURCHASE, REVIEW, VIEW

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_materializes_one_row_per_session_and_scans_once(spark, tmp_path, capsys):
    events = [
        event(
            step,
            f"2025-06-01 10:0{minute}",
            session_id=session_id,
            product_id=product_id,
        )
        for session_id, product_id in itertools.product("st", "ABC")
        for minute, step in enumerate([VIEW, CART_ADD, CART_ADD, PURCHASE])
    ]
    funnel_df = ordered_funnel_by_source(
        spark, write_data_folder(tmp_path, live_events=events)
    )
    funnel_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert spark.read.parquet(*funnel_df.inputFiles()).count() == 2
    assert rows(funnel_df) == [("email", 2, 2, 2, 1.0, 1.0)]


@pytest.mark.parametrize(
    "hours", [(1, 2, 3, 4, 5), (1, 2, 2, 2, 3), (1, 2, 2, 3, 4), (1, 2, 3, 3, 4)]
)
def test_matches_sql_for_all_five_step_sequences(spark, tmp_path, hours):
    events = [
        event(
            step,
            f"2025-06-01 0{hour}:00:00.000001",
            session_id=" ".join(steps),
            source=" ".join(steps),
        )
        for steps in itertools.product([VIEW, CART_ADD, PURCHASE], repeat=5)
        for hour, step in zip(hours, steps, strict=True)
    ]
    data_dir = write_data_folder(tmp_path, live_events=events)
    assert_same_rows(
        ordered_funnel_by_source(spark, data_dir),
        run_sql(data_dir, ORDERED_FUNNEL_BY_SOURCE),
    )


def test_ignores_duplicates_and_steps_with_null_keys_or_timestamps(spark):
    def build_session_events(**columns) -> list[dict]:
        steps = [CART_ADD, VIEW, CART_ADD, PURCHASE, CART_ADD]
        return [
            event(step, f"2025-06-01 10:0{minute}", **columns)
            for minute, step in enumerate(steps)
        ]

    null_ts_session = build_session_events(session_id="undated add", source="social")
    null_ts_session[2]["event_timestamp"] = None
    events = [
        *build_session_events(session_id=None),
        *build_session_events(session_id="no product", product_id=None),
        *build_session_events(session_id="", product_id="", source="", event_id=None),
        *build_session_events(session_id="no source"),
        event(
            REVIEW,
            "2025-05-31 09:00",
            session_id="no source",
            product_id=None,
            source=None,
        ),
        *null_ts_session,
    ]
    expected = [
        (None, 1, 1, 1, 1.0, 1.0),
        ("", 1, 1, 1, 1.0, 1.0),
        ("social", 1, 1, 0, 1.0, 0.0),
    ]
    assert (
        rows(count_ordered_funnel(create_input_df(spark, "live_events", events * 2)))
        == expected
    )
