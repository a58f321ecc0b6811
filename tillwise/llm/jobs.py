"""Jobs that run the operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from tillwise.llm.decontamination import find_contamination
from tillwise.llm.language_id import fit_language_model, identify_languages
from tillwise.llm.main_text import extract_main_text
from tillwise.llm.mixing import assign_schedules_round_robin, plan_curriculum
from tillwise.llm.near_duplicates import find_near_duplicates
from tillwise.llm.quality import BASE_RULES, apply_rules
from tillwise.llm.sharding import assign_shards, stored_bytes
from tillwise.llm.tables import read_table
from tillwise.llm.texts import null_to_empty
from tillwise.llm.toxicity import learn_insults, score_toxicity

NUM_SHARDS = 24

# Mixing weights at the start, middle and end of training. They average 5, 2 and 1, increasingly favouring the first.
CURRICULUM = ((4.0, 5.0, 6.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules. ``base_failed`` flags short or repetitive documents."""
    evaluated_docs = apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",")
    return evaluated_docs.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        failed_rules.alias("failed_rules"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and text checksum.

    The ``law`` column names the sharding guarantee: shards are roughly balanced by byte size. Adding a shard would
    require a full repack, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    docs_with_metadata = docs.withColumns(
        {"size": stored_bytes(), "text_crc32": crc32(null_to_empty("text"))}
    )
    return assign_shards(docs_with_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_pages.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def learned_insults(spark: SparkSession, data_dir: str) -> list[str]:
    """Learn insults from the labelled documents, holding out one of five folds for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_in_fold(0, 5))
    return learn_insults(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was ``held_out`` from training."""
    scored_docs = score_toxicity(
        read_table(spark, data_dir, "documents"), learned_insults(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id", _is_in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, language count and whether it was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    n_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document (``taken``), ordered by first position in the mix."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_curriculum(
        docs, assign_schedules_round_robin(docs, CURRICULUM)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) taken",
        "get(positions, 0) first_position",
    )
    return mix_plan.orderBy(asc_nulls_last("first_position"), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    clustered_docs = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with the count and a digest of the matching item IDs."""
    annotated_docs = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
    ]
    return annotated_docs.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
