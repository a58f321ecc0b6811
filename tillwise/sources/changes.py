"""Merge-on-read tables for streaming, where write cost is proportional to micro-batch size.

Each batch only appends its changes, which are merged at read time. Once a partition accumulates many batches, they are
compacted into one, which keeps reads cheap and amortizes the rewrite cost across those batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.sources.merges import consolidate
from tillwise.sources.warehouse import WriteStep, Table

# Resolves a change log to its current set of rows. _change is 2 * commit version, plus 1 for an insert.
CURRENT_ROWS_VIEW = """
    select * except (last_change)
    from (select * except (_change), max(_change) as last_change from {rows} group by all)
    where last_change % 2 = 1"""


def build_sum_by_key_view(keys: Sequence[str], sum_cols: Sequence[str]) -> str:
    """Build the SQL template for a view that sums ``sum_cols`` by ``keys``."""
    return f"select {', '.join([*keys, *(f'sum({name}) as {name}' for name in sum_cols)])} from {{rows}} group by all"


def append_increments(
    table: Table, increments: DataFrame, step: WriteStep | None = None
) -> None:
    """Append increments to a table that uses a :func:`build_sum_by_key_view` view."""
    table.append(increments, step)
    consolidate(table)


def apply_row_changes(
    table: Table,
    inserts: DataFrame,
    deletes: DataFrame | None = None,
    step: WriteStep | None = None,
) -> None:
    """Apply inserts and deletes to a table that uses :data:`CURRENT_ROWS_VIEW`. A row present in both is kept."""
    change_sequence = lit(2 * table.version() + 2).cast("bigint")
    changes = inserts.withColumn("_change", change_sequence + 1)
    if deletes is not None:
        changes = changes.unionByName(deletes.withColumn("_change", change_sequence))
    table.append(changes, step)
    consolidate(
        table, as_stored=lambda df: df.withColumn("_change", lit(1).cast("bigint"))
    )
