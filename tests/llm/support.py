"""Test helpers for building and checking small DataFrames of synthetic text."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.tables import SCHEMAS

# The operators' temporary column names in varying case, plus one name that requires quoting.
CONFLICTING_COLUMNS = "_results _Found _cell _place _size _ORDER _stretch _plan _digest _verdict _site row digest node host a.b".split()


def table(spark: SparkSession, ddl: str, records: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from words unique to the seed, interspersed with a stop word."""
    rng = random.Random(seed)
    return " ".join(
        "the" if i % 7 == 3 else f"w{seed}x{rng.randrange(10**5)}"
        for i in range(num_words)
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    records = [
        (1, generate_text(40, 1), "a"),
        (1, generate_text(40, 1), "a"),
        (1, generate_text(40, 2), None),
        (None, generate_text(40, 3), "a"),
        (None, None, None),
        (2, "", "b"),
        (3, " \t\n", "b"),
        (4, generate_text(60_000, 4), "b"),
    ]
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string", records)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list[Row], expected_count: int) -> None:
    """Assert that the row count matches and the conflicting columns retain their original values."""
    assert len(rows) == expected_count
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in sorted(df.collect(), key=lambda row: row[key])}


def run_sql(data_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()
