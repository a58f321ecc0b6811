"""Tests comparing the reports with pure-Python reference implementations on ties, nulls and boundary values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from numbers import Number

import pytest
from pyspark.sql import DataFrame

from tests import plain_reports
from tests.awkward_shop import generate_edge_case_tables
from tests.support import rows, write_data_folder
from tillwise.jobs import discover_jobs
from tillwise.plans.dashboard import DashboardFilter

JOBS = {
    name: job for name, job in discover_jobs().items() if hasattr(plain_reports, name)
}

SELECTIONS = {
    "one day": DashboardFilter(date(2025, 6, 18), date(2025, 6, 18), on_sale=True),
    "toys so far": DashboardFilter(last_day=date(2025, 6, 17), category="Toys"),
    "unnamed category since": DashboardFilter(
        first_day=date(2025, 6, 18), category="", on_sale=False
    ),
}


def _assert_matches_reference(result: DataFrame, expected: Iterable[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        numbers = [round(float(value), 5) for value in row if isinstance(value, Number)]
        return [repr(value) for value in row if not isinstance(value, Number)], numbers

    def approx_if_numeric(value):
        return (
            pytest.approx(float(value), rel=1e-9, abs=1e-7)
            if isinstance(value, Number)
            else value
        )

    expected_rows = [
        tuple(map(approx_if_numeric, row)) for row in sorted(expected, key=sort_key)
    ]
    actual_rows = [
        tuple(float(value) if isinstance(value, bool) else value for value in row)
        for row in rows(result)
    ]
    assert expected_rows and sorted(actual_rows, key=sort_key) == expected_rows


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_edge_cases(spark, tmp_path, side_by_side):
    tables = generate_edge_case_tables(seed=5)
    data_dir = write_data_folder(tmp_path, **tables)
    shop = plain_reports.Shop(tables)

    def check_job(name: str) -> None:
        if name == "dashboard_filtered_products":
            _assert_matches_reference(
                JOBS[name](spark, data_dir, SELECTIONS),
                getattr(plain_reports, name)(shop, **SELECTIONS),
            )
        else:
            _assert_matches_reference(
                JOBS[name](spark, data_dir), getattr(plain_reports, name)(shop)
            )

    side_by_side(check_job)
