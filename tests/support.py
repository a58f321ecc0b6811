"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise import schemas
from tillwise.jobs import discover_jobs, iter_job_modules

TABLE_SCHEMAS = {
    "live_events": schemas.EVENTS,
    "products": schemas.PRODUCTS,
    "event_messages": schemas.EVENT_MESSAGES,
    "backfill_lines": schemas.BACKFILL_LINES,
    "catalog_lines": schemas.CATALOG_LINES,
    "discount_periods": schemas.DISCOUNT_PERIODS,
    "list_prices": schemas.LIST_PRICES,
}

_event_counter = itertools.count()


def at(text: str) -> datetime:
    """A UTC instant from text such as ``2025-06-18 14:20``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(
    event_type: str, event_time: str, received: str | None = None, **columns
) -> dict:
    """Build an event row with a unique ID and defaults for unspecified columns."""
    return {
        "event_id": f"evt-{next(_event_counter):06d}",
        "event_timestamp": at(event_time),
        "event_type": event_type,
        "user_id": "user-1",
        "session_id": "session-1",
        "product_id": "A",
        "on_sale": False,
        "sale_price": 10.0,
        "quantity": 1,
        "source": "email",
        "received_at": at(received or event_time),
    } | columns


def product(product_id: str, **columns) -> dict:
    """Build a catalog row with defaults for name, category and rating."""
    defaults = {
        "product_name": f"Item {product_id}",
        "category": "Toys",
        "avg_rating": 4.0,
    }
    return {"product_id": product_id, **defaults, **columns}


def create_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def create_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def append_parquet_file(folder: Path, name: str, records: Iterable[Mapping]) -> None:
    """Append records to an input table in a data folder as a new Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, records),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data folder and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each job that has one, looked up by the uppercased job name."""
    sql_modules = [
        module for module in iter_job_modules() if "sql" in module.__name__.split(".")
    ]
    constants = {
        name: value for module in sql_modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in discover_jobs()
        if name.upper() in constants
    }


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a statement in DuckDB against the tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            [value and value.astimezone(UTC) for value in column.to_pylist()]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _is_same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert actual.columns == expected.schema.names
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(rows(expected), key=_sort_key)
    diffs = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_is_same, *pair))
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not diffs
    ), f"{len(actual_rows)} rows for {len(expected_rows)}, first: {diffs[:2]}"
