"""Tests that every job with a SQL equivalent returns the same rows as its reference query."""

from __future__ import annotations

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    get_sql_statements,
    write_data_folder,
)
from tillwise.jobs import discover_jobs

JOBS = discover_jobs()
STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_data, side_by_side):
    data_dir = str(sample_data / "sf0.01")
    side_by_side(
        lambda name: assert_same_rows(
            JOBS[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, tmp_path, side_by_side):
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables(seed=1))

    def check_job(name: str) -> None:
        expected = run_sql(data_dir, STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_rows(JOBS[name](spark, data_dir), expected)

    side_by_side(check_job)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input(spark, tmp_path, side_by_side):
    data_dir = write_data_folder(tmp_path)

    def check_job(name: str) -> None:
        result = JOBS[name](spark, data_dir)
        if name in STATEMENTS:
            assert_same_rows(result, run_sql(data_dir, STATEMENTS[name]))
        else:
            assert result.collect() == []

    side_by_side(check_job)
