"""Tests for language identification and proportion estimates, using synthetic languages and the sample documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
    table,
)
from tillwise.llm.jobs import document_languages
from tillwise.llm.language_id import fit_language_model, identify_languages
from tillwise.llm.tables import read_table

SYLLABLES = {"aa": "ka lo mi ne ta", "bb": "sch ung ber ein ta", "cc": "да не по ли ко"}


def _generate_language_text(language: str, num_bytes: int, seed: int = 0) -> str:
    """Generate approximately ``num_bytes`` bytes of text in a synthetic language."""
    rng = random.Random(seed)
    text = " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_bytes // 2)
    )
    return text.encode()[:num_bytes].decode(errors="ignore") + " "


def _fit_language_model(spark, examples):
    return fit_language_model(table(spark, "lang string, text string", examples))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (language, _generate_language_text(language, 3000, seed=1))
        for language in SYLLABLES
    ]
    return _fit_language_model(
        spark, [*examples, (None, "ignored"), ("dd", None), ("ee", "123")]
    )


def test_detects_languages_and_their_proportions(spark, model):
    mixtures = [
        {"aa": 1.0},
        {"cc": 1.0},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "aa": 0.35, "bb": 0.15},
    ]
    texts = [
        "".join(
            _generate_language_text(language, int(share * 4000))
            for language, share in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, [text.upper() for text in texts]), model)
    )
    for row, mixture in zip(predictions.values(), mixtures, strict=True):
        assert dict(map(tuple, row.languages)) == pytest.approx(mixture, abs=0.02)
        assert row.lang_pred == next(iter(mixture)) and row.score == pytest.approx(
            max(mixture.values()), abs=0.02
        )


def test_penalty_controls_secondary_language_detection(spark, model):
    docs = documents(
        spark, [_generate_language_text("aa", 2000) + _generate_language_text("bb", 50)]
    )
    assert [
        len(identify_languages(docs, model, penalty=penalty).first().languages)
        for penalty in (1, 30)
    ] == [2, 1]


def test_long_text_is_not_truncated(spark, model):
    docs = documents(
        spark,
        [
            _generate_language_text("aa", 300_000)
            + _generate_language_text("bb", 400_000),
            "ka",
        ],
    )
    assert [
        row.lang_pred for row in collect_by_id(identify_languages(docs, model)).values()
    ] == ["bb", "aa"]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_examples = [("yy", "same text"), ("xx", "same text")]
    row = identify_languages(
        documents(spark, ["same"]), _fit_language_model(spark, tied_examples)
    ).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            table(spark, "lang string, text string", tied_examples), max_languages=1
        )


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = create_edge_case_documents(spark).withColumn("SCORE", lit("replaced"))
    predictions = identify_languages(docs, model).collect()
    assert_columns_preserved(predictions, 8)
    assert all(
        (row.lang_pred == "und") == (row.score == 0) == (not (row.text or "").strip())
        for row in predictions
    )
    assert (
        identify_languages(documents(spark, ["12 € — 3"]), model).first().lang_pred
        == "und"
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs, _fit_language_model(spark, [])).collect()
    } == {"und"}
    assert identify_languages(docs.limit(0), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    held_out_df = (
        document_languages(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, "documents"), "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] >= 0.98
