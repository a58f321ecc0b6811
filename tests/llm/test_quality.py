"""Tests for quality metrics against a pure-Python reference, and for quality rule thresholds."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
)
from tillwise.llm.jobs import document_quality
from tillwise.llm.quality import QualityRule, apply_rules
from tillwise.llm.tables import read_table


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        "#|",
        "é ",
        "\U0001f600 ",
        "\x1c",
    ]
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)),
    ]
    for doc_id, row in collect_by_id(apply_rules(documents(spark, texts))).items():
        expected = brute_force.compute_text_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == expected


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(70, 0)
    lines = [generate_text(10, seed) for seed in range(6)]
    failing_text_by_rule = {
        "too_short": generate_text(19, 0),
        "repeated_passages": f"{clean_text} {clean_text}",
        "word_length": clean_text.replace("x", "x" * 20),
        "symbols": clean_text.replace("x", "#"),
        "capitals": clean_text.replace("x", "XXXXX"),
        "stop_words": clean_text.replace("the", "teh"),
        "repeated_lines": "".join(
            f"w{i} the\nclick here to continue\n" for i in range(9)
        ),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    rows_by_id = collect_by_id(
        apply_rules(
            documents(
                spark,
                [clean_text, generate_text(20, 0), *failing_text_by_rule.values()],
            )
        )
    )
    assert [row.failed_rules for row in rows_by_id.values()] == [
        [],
        [],
        *([name] for name in failing_text_by_rule),
    ]
    assert [row.kept for row in rows_by_id.values()] == [True, True] + [False] * len(
        failing_text_by_rule
    )


def test_ratio_thresholds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", at_least=0.1, at_most=0.3)]
    texts = ["# " * num_symbols + "a " * (10 - num_symbols) for num_symbols in range(5)]
    rows_by_id = collect_by_id(apply_rules(documents(spark, [*texts, None]), rules))
    assert [row.kept for row in rows_by_id.values()] == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark).withColumn("KEPT", lit("replaced"))
    rows = apply_rules(docs).collect()
    assert_columns_preserved(rows, 8)
    assert [row.kept for row in rows] == [row.n_words > 0 for row in rows]
    assert apply_rules(docs.limit(0)).collect() == []


def test_plan_has_no_shuffle_explode_or_python_udf(spark, sample_data, capsys):
    document_quality(spark, str(sample_data / "sf0.001")).explain()
    assert not re.search("Exchange|Generate|Python", capsys.readouterr().out)


def test_results_match_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labelled_rows = (
        document_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    base_passed_rows = [row for row in labelled_rows if not row.base_failed]
    assert sum(row.kept == row.quality for row in base_passed_rows) >= 0.98 * len(
        base_passed_rows
    )
