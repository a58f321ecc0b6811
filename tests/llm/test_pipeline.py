"""End-to-end pipeline tests on a corpus with known bad records. All texts, including the abusive one, are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    create_edge_case_documents,
    generate_text,
    table,
)
from tillwise.llm.tables import SCHEMAS
from tillwise.sources.scratch import materialize


def _write_input_tables(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_records = [
        (doc_id, generate_text(50, doc_id), "small" if doc_id < 3 else "wide")
        for doc_id in range(33)
    ]
    bad_records = [
        (40, f"{generate_text(50, 40)}. You are an idiot.", "small"),
        (41, generate_text(50, 1), "small"),
        (42, f"{generate_text(50, 2)} and more", "small"),
        (43, f"{generate_text(50, 43)} {generate_text(15, 99)}", "small"),
    ]
    docs = [
        (doc_id, text, "en", source, len(text))
        for doc_id, text, source in clean_records + bad_records
    ]
    result = corpus_pipeline.run(
        spark,
        _write_input_tables(
            spark, tmp_path, documents=docs, benchmark=[(1, generate_text(20, 99))]
        ),
    )
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]

    rows = result.collect()
    assert Counter(row.doc_id for row in rows if row.source == "small") == {
        0: 3,
        1: 3,
        2: 3,
    }
    assert len({row.doc_id for row in rows if row.source == "wide"}) == 24
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) == 33


def test_all_stages_handle_edge_case_documents(spark, tmp_path):
    data_dir = _write_input_tables(spark, tmp_path)
    docs = create_edge_case_documents(spark)
    input_columns = docs.columns
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, [8, 7, 7, 10, 10], strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        assert_columns_preserved(docs.collect(), expected_count)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_input_tables(spark, tmp_path)).collect() == []
    )
