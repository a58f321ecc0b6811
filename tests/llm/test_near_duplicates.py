"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, upper

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows
from tillwise.llm import near_duplicates
from tillwise.llm.frames import BROADCAST_BYTES_SETTING
from tillwise.llm.jobs import near_duplicate_groups
from tillwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillwise.llm.sql import NEAR_DUPLICATE_GROUPS
from tillwise.session import changed_settings


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    near_threshold = [
        _apply_random_edits(generate_text(150, 1), rng.randrange(8), rng)
        for _ in range(80)
    ]
    overlapping_chain = [
        " ".join(generate_text(900, 2).split()[start : start + 200])
        for start in range(0, 700, 25)
    ]
    # These pairs share only high-frequency shingles, so neither document is the pivot of any posting list.
    passage = generate_text(120, 3).split()
    excerpt_pairs = [
        " ".join(passage[start : start + 40 + extra])
        for start in (0, 35, 70)
        for extra in (0, 3)
    ]
    with_passage = [
        " ".join([*passage, generate_text(size, 100 + size)])
        for size in range(5, 120, 4)
    ]
    at_threshold = [
        " ".join(generate_text(404, 4).split()[:length]) for length in (404, 304, 228)
    ]
    short_texts = [
        None,
        "",
        " ",
        "",
        "a",
        "A",
        "a b",
        "a\tB\n",
        "É",
        "é",
        "a b c d e",
        "a b c d e " * 2,
        "x " * 50,
        "x " * 5,
    ]
    texts = [
        *near_threshold,
        *overlapping_chain,
        *excerpt_pairs,
        *with_passage,
        *at_threshold,
        *short_texts,
        *[generate_text(30, 5)] * 150,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_components_match_brute_force(spark):
    texts = _generate_edge_case_texts()
    expected = brute_force.find_connected_components(dict(enumerate(texts)))
    with changed_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        rows_by_id = collect_by_id(find_near_duplicates(documents(spark, texts)))
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected
    assert [row.n_shingles for row in rows_by_id.values()] == [
        len(brute_force.shingles(text)) for text in texts
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(
        expected.values()
    )


def test_keeps_one_document_per_component(spark):
    texts = _generate_edge_case_texts()
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ]
    assert sorted(retained_ids) == sorted(
        set(brute_force.find_connected_components(dict(enumerate(texts))).values())
    )


def test_large_component_avoids_all_pairs_verification(spark, monkeypatch):
    # The original text is absent, so many variants do not match the pivot and link only to those edited at the same positions.
    rng = random.Random(1)
    texts = [
        _apply_random_edits(generate_text(120, 6), rng.randint(1, 4), rng)
        for _ in range(900)
    ]
    verified_pair_counts = []
    original_links_among = near_duplicates._links_among

    def links_among_spy(pairs, *args):
        verified_pair_counts.append(pairs.count())
        return original_links_among(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_links_among", links_among_spy)
    rows_by_id = collect_by_id(find_near_duplicates(documents(spark, texts)))
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == brute_force.find_connected_components(dict(enumerate(texts)))
    assert len(verified_pair_counts) > 2 and sum(verified_pair_counts) < 10 * len(texts)


def test_handles_edge_case_documents(spark):
    docs = create_edge_case_documents(spark).withColumn("Kept", lit("mine"))
    null_id_df = docs.where("doc_id is null and text is not null")
    near_duplicate_df = null_id_df.withColumns(
        {"doc_id": lit(9), "text": upper("text")}
    )
    docs = docs.unionByName(near_duplicate_df)
    rows = find_near_duplicates(docs).collect()
    assert_columns_preserved(rows, 9)
    assert [(row.doc_id, row.component_id) for row in rows if not row.kept] == [
        (None, 9)
    ]
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert len(deduplicated_rows) == len(set(deduplicated_rows)) == 7 and set(
        deduplicated_rows
    ) <= set(docs.collect())


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_matches_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_same_rows(
        near_duplicate_groups(spark, str(data_dir)),
        run_sql(data_dir, NEAR_DUPLICATE_GROUPS),
    )
