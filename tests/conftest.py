"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillwise.operators.slices import MIN_SLICE_ROWS_SETTING
from tillwise.session import build_session, changed_settings
from tillwise.sources.warehouse import Warehouse

_futures_cache: dict[Callable, dict[str, Future]] = {}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    small_job_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", small_job_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-input code paths and set a session time zone far from UTC."""
    conf_overrides = {
        MIN_SLICE_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with changed_settings(spark, conf_overrides):
        yield


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, name: str
) -> Callable[[Callable[[str], None]], None]:
    """Return a check runner for tests parametrized by ``name``. It raises if the check failed for the current case.

    Small jobs leave most cores idle, so the first case runs the check concurrently for all selected cases.
    """

    def run_check(check: Callable[[str], None]) -> None:
        test_func = request.function
        if test_func not in _futures_cache:
            case_names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.function is test_func
            ]
            with ThreadPoolExecutor(5) as pool:
                _futures_cache[test_func] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        _futures_cache[test_func][name].result()

    return run_check
