"""Build training shards from raw documents: remove toxic, duplicate and contaminated documents, then mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the auxiliary tables.
All stages preserve extra columns and return empty output for empty input. Nulls, empty texts and duplicate rows are
handled as documented by each stage's operator: the filters keep null and empty texts, while mixing excludes them
because it samples by word count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.jobs import CURRICULUM, NUM_SHARDS, learned_insults
from tillwise.llm.mixing import assign_schedules_round_robin, mix_sources
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.sharding import assign_shards
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import drop_toxic
from tillwise.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using insults learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, learned_insults(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words overlapping the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_sources(docs, assign_schedules_round_robin(docs, CURRICULUM))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark).path
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
