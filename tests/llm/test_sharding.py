"""Tests that shards are balanced, co-locate duplicates and have contiguous slot numbers."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import length, lit

from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
)
from tillwise.llm.jobs import shard_manifest
from tillwise.llm.sharding import assign_shards, write_shards
from tillwise.llm.tables import read_table


def _collect_shards(assignments: list[Row]) -> list[list[Row]]:
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return list(shards.values())


def _compute_skew_ratio(shards: list[list[Row]], size_fn) -> float:
    totals = [sum(map(size_fn, rows)) for rows in shards]
    return max(totals) / min(totals)


def _generate_mixed_texts(count: int) -> list[str]:
    """Generate texts with varied word lengths and counts, so bytes, tokens and rows must each be balanced explicitly."""
    rng = random.Random(1)
    return [
        f"{n} " + ("x" * rng.choice([1, 30]) + " ") * int(rng.lognormvariate(2, 1))
        for n in range(count)
    ]


def test_assigns_group_to_shard_with_highest_dot_product(spark):
    # Shard 0 gets the text with the most bytes and shard 1 the text with the most tokens. The next token-heavy text
    # goes to shard 0 for its remaining token capacity, even though shard 1 has more byte capacity left.
    texts = ["x" * 60, "a " * 28, "b " * 10, "y" * 19, "z" * 18]
    assignments = collect_by_id(
        assign_shards(documents(spark, texts), 2, priorities=(1, 1, 1))
    )
    assert [row.shard for row in assignments.values()] == [0, 1, 0, 1, 1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_parallel_packing_balances_shards_and_colocates_duplicates(spark):
    texts = _generate_mixed_texts(4000)
    docs = documents(spark, [*texts, *texts[:300], *texts[:5] * 6])
    assignments = assign_shards(docs, 5, groups_per_lane=900).collect()
    shards = _collect_shards(assignments)
    assert _compute_skew_ratio(shards, lambda row: len(row.text) + 8) < 1.01
    assert _compute_skew_ratio(shards, lambda row: len(row.text.split())) < 1.03
    assert _compute_skew_ratio(shards, lambda row: 1) < 1.03
    assert len({(row.text, row.shard) for row in assignments}) == len(texts)
    assert sorted(
        assign_shards(docs.repartition(3), 5, groups_per_lane=900).collect()
    ) == sorted(assignments)


def test_splits_oversized_group_across_shards(spark):
    shards = _collect_shards(
        assign_shards(
            documents(spark, [*_generate_mixed_texts(1000), *["copy " * 40] * 500]), 6
        ).collect()
    )
    assert (
        len(shards) == 6
        and _compute_skew_ratio(shards, lambda row: len(row.text) + 8) < 1.02
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    docs = create_edge_case_documents(spark).withColumn("Slot", lit("replaced"))
    write_shards(
        assign_shards(docs, 24, tokens=length("text")), str(tmp_path / "shards")
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_columns_preserved(written_rows, 8)
    assert len(_collect_shards(written_rows)) == 6
    assert assign_shards(docs.limit(0), 24).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)


def test_manifest_matches_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    manifest = collect_by_id(shard_manifest(spark, data_dir))
    docs = collect_by_id(read_table(spark, data_dir, "documents"))
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in manifest.items()} == {
        doc_id: (len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for doc_id, row in docs.items()
    }
    shards = _collect_shards(list(manifest.values()))
    assert (
        len(shards) == 24 and _compute_skew_ratio(shards, lambda row: row.size) < 1.02
    )
