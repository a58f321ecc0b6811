"""Tests for benchmark decontamination against a brute-force reference. The benchmark items are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
    run_sql,
    table,
)
from tests.support import assert_same_rows
from tillwise.llm import texts as text_helpers
from tillwise.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillwise.llm.jobs import benchmark_contamination
from tillwise.llm.sql import BENCHMARK_CONTAMINATION
from tillwise.llm.tables import SCHEMAS


def _create_benchmark_df(spark, items):
    return table(spark, SCHEMAS["benchmark"], items)


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)

    def generate_random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAaaaab7éÉ") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_random_text(rng.choice([0, 4, 6, 12, 13, 14, 30])))
        for item_id in range(25)
    ]
    texts = [
        None,
        "",
        *(
            generate_random_text(rng.randrange(40))
            + rng.choice(items)[1]
            + generate_random_text(3)
            for _ in range(100)
        ),
    ]
    benchmark_df = _create_benchmark_df(spark, [*items, items[3], (99, None)])
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, block_bytes=block_bytes
        )
    )
    expected = brute_force.compute_contamination(dict(enumerate(texts)), items)
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in results.items()
    } == expected


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    docs = documents(
        spark,
        [f"{generate_text(num_words, 1)} Secret, answer!" for num_words in (38, 39)],
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, _create_benchmark_df(spark, [(1, "secret answer")])
        ).collect()
    ] == [1]


def test_removes_spans_by_code_point_offset(spark):
    docs = documents(
        spark, ["\U0001f600 é: One, TWO three. Keep one two", "untouched", None]
    )
    results = collect_by_id(
        remove_contaminated_spans(
            docs, _create_benchmark_df(spark, [(1, "one two"), (None, "two three")])
        )
    )
    assert [row.text for row in results.values()] == [
        "\U0001f600 é: . Keep ",
        "untouched",
        None,
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(text_helpers, "xxh3_64_intdigest", len)
    results = collect_by_id(
        find_contamination(
            documents(spark, ["one two", "two one"]),
            _create_benchmark_df(spark, [(1, "one two")]),
        )
    )
    assert [row.n_hit for row in results.values()] == [2, 0]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark).withColumn("N_HIT", lit("mine"))
    last_words = " ".join(generate_text(60_000, 4).split()[-13:])
    results = find_contamination(
        docs,
        _create_benchmark_df(spark, [(1, last_words), (None, generate_text(40, 1))]),
    ).collect()
    assert_columns_preserved(results, 8)
    assert sorted((row.n_hit, row.item_ids) for row in results if row.n_hit) == [
        (13, ["1"]),
        (40, []),
        (40, []),
    ]
    assert (
        drop_contaminated(docs, _create_benchmark_df(spark, [])).collect()
        == docs.collect()
    )
    assert (
        find_contamination(
            docs.limit(0), _create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_matches_reference_sql_on_sample_data(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    assert_same_rows(
        benchmark_contamination(spark, str(sf_dir)),
        run_sql(sf_dir, BENCHMARK_CONTAMINATION),
    )
