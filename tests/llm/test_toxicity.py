"""Tests for grammar-based toxicity scoring and insult lexicon learning. The abusive sentences are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tillwise.llm.jobs import toxicity_scores
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import drop_toxic, learn_insults, score_toxicity
from tillwise.llm.transducers import Transducer, compose, total_weight

EXPECTED_EVIDENCE = {
    "What a lovely day, with skill and no idiotic hurtles.": 0,
    "Only an idiot would do that.": 1,
    "You are an IDIOT!": 2.5,
    "An idiot, that's you": 2.5,
    "You are here. An idiot is not.": 1,
    "You may think that only an idiot would": 1,
    "You aren’t an idiot.": 2.5 * 0.3,
    "Not clever, idiot": 1,
    "He called you an idiot.": 2.5 * 0.3,
    '"Go away. You idiot!" is rude': 2.5 * 0.3,
    '"Hello" you idiot': 2.5,
    'An open " mark\nyou idiot': 2.5,
    "I will kill you.": 3,
    "I will never hurt you.": 3 * 0.3,
    "Smoking can kill you.": 0.8,
    "I will kill the process.": 0,
    "I'll kill you, idiot": 3 + 2.5,
    "The idiot met the imbecile.": 2,
    f"The idiot. {'Some words. ' * 200} The imbecile.": 1,
    f"{'Some words. ' * 50_000} You idiot.": 2.5,
}


def _create_labels_df(spark, records):
    return table(spark, "doc_id bigint, toxic int", records)


def test_composition_sums_over_all_intermediate_strings():
    noise_transducer = Transducer(
        0,
        lambda state, symbol: [(symbol, 0.9, state), ("b", 0.2, 1 - state)],
        lambda state: 1 + state,
    )
    count_transducer = Transducer(
        1, lambda count, symbol: [(symbol, count, count + (symbol == "b"))]
    )
    expected = 0.0
    for flips in product([False, True], repeat=3):
        intermediate = [
            "b" if flip else symbol for flip, symbol in zip(flips, "aba", strict=True)
        ]
        expected += (
            0.2 ** sum(flips)
            * 0.9 ** (3 - sum(flips))
            * (1 + sum(flips) % 2)
            * total_weight(count_transducer, intermediate)
        )
    assert total_weight(
        compose(noise_transducer, count_transducer), "aba"
    ) == pytest.approx(expected)


def test_clauses_are_weighted_by_context(spark):
    scored_rows = list(
        collect_by_id(score_toxicity(documents(spark, EXPECTED_EVIDENCE))).values()
    )
    assert [row.evidence for row in scored_rows] == pytest.approx(
        list(EXPECTED_EVIDENCE.values())
    )
    assert all(
        0 <= row.score < 1 and row.predicted == (row.score >= 0.5) == (row.evidence > 1)
        for row in scored_rows
    )


def test_learns_insults_but_not_cooccurring_words(spark):
    toxic_texts = [
        f"plain talk grok zibble{suffix}"
        for suffix in ("s", "d", "r", "ton", "y", "ish")
    ]
    near_duplicates = [
        f"rare bystander grok zibbles zibbled zibbler zibbley {'again ' * count}"
        for count in range(12)
    ]
    clean_texts = [f"plain talk grove zinc {'more ' * count}" for count in range(60)]
    docs = documents(spark, [*toxic_texts, *near_duplicates, *clean_texts, None])
    labels = [(doc_id, int(doc_id < 18)) for doc_id in range(79)]
    assert learn_insults(
        docs, _create_labels_df(spark, [*labels, (0, 0), (None, 1), (20, None)])
    ) == ["grok", "zibble*"]
    filtered_df = drop_toxic(
        documents(spark, ["Zibblewick and GROK", "grokking zibb grove"]),
        ["grok", "zibble*"],
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_learns_no_insults_without_both_classes(spark):
    docs = documents(spark, [generate_text(9, 0)])
    assert (
        learn_insults(docs, _create_labels_df(spark, [(0, 1)]))
        == learn_insults(docs.limit(0), _create_labels_df(spark, []))
        == []
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark).withColumn("Score", lit("mine"))
    scored_rows = score_toxicity(docs).collect()
    assert_columns_preserved(scored_rows, 8)
    assert {(row.score, row.predicted) for row in scored_rows} == {(0.0, 0)}
    assert drop_toxic(docs).collect() == docs.collect()
    assert score_toxicity(docs.limit(0)).collect() == []


def test_precision_and_recall_on_held_out_sample(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = labelled_df.where("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
