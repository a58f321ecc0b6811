"""Tests for curriculum-based source mixing: target sizes, upsampling and training order."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    table,
)
from tillwise.llm.jobs import CURRICULUM, training_mix
from tillwise.llm.mixing import (
    assign_schedules_round_robin,
    explode_in_training_order,
    mix_sources,
    plan_curriculum,
)


def _create_documents_df(spark, doc_sizes: list[tuple[str | None, int]]):
    records = [
        (doc_id, source, "word " * size)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    return table(spark, "doc_id bigint, source string, text string", records)


def _create_schedules_df(spark, records):
    return table(spark, "source string, weights array<double>", records)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_targets_and_sampled_sizes_match_brute_force(spark):
    # Sources are in code point order; the last two non-null values would swap in UTF-16 order.
    doc_counts = {
        "": 3,
        "B": 500,
        "a": 25,
        "b": 60,
        "～": 200,
        "\U0001f600": 1,
        None: 150,
    }
    rng = random.Random(0)
    docs = _create_documents_df(
        spark,
        [
            (source, rng.randrange(21))
            for source, count in doc_counts.items()
            for _ in range(count)
        ],
    )
    plan_rows = plan_curriculum(
        docs, assign_schedules_round_robin(docs, CURRICULUM)
    ).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * len(row.positions)
    expected = brute_force.targets(
        source_sizes, dict(zip(doc_counts, [5, 2, 1] * 3, strict=False))
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(expected)
    assert sampled_sizes == pytest.approx(expected, abs=10)
    assert all(
        len(row.positions) <= 3 and row.source_size == source_sizes[row.source]
        for row in plan_rows
    )


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    docs = _create_documents_df(
        spark,
        [(source, 5) for source in ("early", "late", "steady") for _ in range(400)],
    )
    schedules_df = _create_schedules_df(
        spark, [("early", [4.0, 0.0, 0.0]), ("late", [0.0, 2.0]), ("steady", [1.0])]
    )
    ordered_rows = explode_in_training_order(
        plan_curriculum(docs, schedules_df)
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for progress in (0.1, 0.25, 0.5, 0.9, 1):
        expected_shares = {
            "early": 1 - (1 - 2 * min(progress, 0.5)) ** 2,
            "late": progress**2,
            "steady": progress,
        }
        actual_counts = Counter(
            row.source for row in ordered_rows if row.position <= progress
        )
        assert actual_counts == pytest.approx(
            {source: 400 * share for source, share in expected_shares.items()}, abs=1
        )
    assert [
        row.doc_id for row in mix_sources(docs.repartition(5), schedules_df).collect()
    ] == [r.doc_id for r in ordered_rows]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_curriculum_shuffles_documents_once(spark, capsys):
    plan_curriculum(
        _create_documents_df(spark, [("a", 1)]),
        _create_schedules_df(spark, [("a", [1.0])]),
    ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_excludes_unweighted_sources_and_enforces_epoch_cap_when_under_budget(spark):
    docs = _create_documents_df(
        spark, [("a", 1), ("b", 10), ("c", 10), ("d", 10), ("e", 10)]
    )
    ignored_schedules = [
        ("a", [0.0]),
        ("b", [-1.0, None]),
        ("c", None),
        ("d", []),
        ("z", [9.0]),
    ]
    schedules_df = _create_schedules_df(spark, [("a", [1.0]), *ignored_schedules])
    assert [row.source for row in mix_sources(docs, schedules_df).collect()] == [
        "a"
    ] * 3


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark).withColumns(
        {"Size": lit("mine"), "position": lit("mine")}
    )
    schedules_df = assign_schedules_round_robin(docs, CURRICULUM)
    plan_rows = plan_curriculum(docs, schedules_df).collect()
    assert_columns_preserved(plan_rows, 8)
    assert sorted((row.size, len(row.positions)) for row in plan_rows) == [
        (0, 0)
    ] * 3 + [(40, 3)] * 4 + [(60_000, 1)]
    mixed_rows = mix_sources(docs, schedules_df).collect()
    assert len(mixed_rows) == 13 and set(mixed_rows) <= set(docs.collect())
    assert (
        mix_sources(
            docs.limit(0), assign_schedules_round_robin(docs.limit(0), CURRICULUM)
        ).collect()
        == []
    )


def test_sample_mix_preserves_corpus_size_without_python_udfs(
    spark, sample_data, capsys
):
    mix_df = training_mix(spark, str(sample_data / "sf0.01"))
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert mix_df.agg(F.sum("taken") / F.sum("size")).first()[0] == pytest.approx(
        1, abs=0.02
    )
