"""Tests that operators processing text in Python tolerate invalid UTF-8. The input is intentionally corrupted."""

from __future__ import annotations

from tillwise.llm.decontamination import find_contamination
from tillwise.llm.language_id import fit_language_model, identify_languages
from tillwise.llm.main_text import extract_main_text
from tillwise.llm.toxicity import score_toxicity


def test_operators_process_decodable_part_of_invalid_utf8(spark):
    df = spark.range(1).selectExpr("id as item_id", "'en' as lang", "'//a/' as url")
    df = df.selectExpr(
        "*",
        "concat('you idiot ', string(unhex(concat('FF2', item_id)))) as text",
        "text as html",
    )
    assert score_toxicity(df).select("predicted").first() == (1,)
    assert identify_languages(df, fit_language_model(df)).select(
        "lang_pred"
    ).first() == ("en",)
    assert extract_main_text(df).select("text").first() == ("you idiot \ufffd",)
    assert find_contamination(df, df.selectExpr("item_id", "'idiot' as text")).select(
        "n_hit"
    ).first() == (1,)
