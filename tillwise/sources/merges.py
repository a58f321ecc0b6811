"""Key-based merges into warehouse tables. Each reads and rewrites only the affected partitions.

The keys must determine a row's partition, and key comparison is null-safe. Missing tables are created.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize_with_metrics, scratch_scope
from tillwise.sources.warehouse import WriteStep, Table


def _materialize_with_partitions(
    table: Table, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and return it with the table partitions it affects."""
    df, metrics = materialize_with_metrics(df, partitions=table.partitions_touched())
    return df, metrics["partitions"]


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    step: WriteStep | None = None,
    delete: DataFrame | None = None,
) -> None:
    """Upsert ``df``, replacing all existing rows with matching keys, and remove rows whose keys are in ``delete``."""
    if not table.exists():
        table.replace(df, step)
    elif not table.has_taken(step):
        changes = df.withColumn("_kept", lit(True))
        if delete is not None:
            changes = changes.unionByName(delete.withColumn("_kept", lit(False)))
        with scratch_scope(table.spark):
            changes, partitions = _materialize_with_partitions(table, changes)
            unchanged = lookup_join(
                table.read(partitions), changes.select(*keys), keys, "left_anti"
            )
            table.replace_partitions(
                unchanged.unionByName(changes.where("_kept").drop("_kept")),
                step,
                also=partitions,
            )


def merge_aggregates(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    step: WriteStep | None = None,
) -> None:
    """Merge ``updates`` (one row per key) with the existing rows by re-aggregating with ``agg_exprs``."""
    if not table.exists():
        table.replace(updates, step)
    elif not table.has_taken(step):
        with scratch_scope(table.spark):
            updates, partitions = _materialize_with_partitions(table, updates)
            table.replace_partitions(
                table.read(partitions)
                .unionByName(updates)
                .groupBy(*keys)
                .agg(*agg_exprs),
                step,
            )


def union_with_existing(
    df: DataFrame, table: Table, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Union ``df`` with the table's rows, or return it unchanged if the table doesn't exist."""
    return df.unionByName(table.read(partitions)) if table.exists() else df


def anti_join_existing(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of the materialized ``incoming`` DataFrame whose keys are not in ``existing``.

    Running a semi join first avoids shuffling the large ``existing`` side when ``incoming`` is small.
    """
    matched_keys = lookup_join(
        existing.select(*keys), incoming.select(*keys), keys, "left_semi"
    ).distinct()
    return lookup_join(incoming, matched_keys, keys, "left_anti")


def filter_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the table. Expects one row per key."""
    if not table.exists():
        return df
    df, partitions = _materialize_with_partitions(table, df)
    return anti_join_existing(table.read(partitions), df, keys)


def insert_missing(
    table: Table, df: DataFrame, keys: Sequence[str], step: WriteStep | None = None
) -> None:
    """Append the rows of ``df`` whose keys are not in the table. Expects one row per key."""
    if not table.has_taken(step):
        with scratch_scope(table.spark):
            table.append(filter_new_rows(table, df, keys), step)


def consolidate(
    table: Table,
    min_folders: int = 16,
    as_stored: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Compact partitions fragmented by small appends, without changing their data, and return their names."""
    if fragmented_partitions := table.partitions(min_folders):
        table.rewrite(fragmented_partitions, as_stored)
    return fragmented_partitions
