"""Tests for warehouse tables: atomic writes, idempotent write steps and merges by key."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import rows
from tillwise.functions.measures import sum_columns
from tillwise.session import changed_settings
from tillwise.sources.changes import (
    CURRENT_ROWS_VIEW,
    append_increments,
    apply_row_changes,
    build_sum_by_key_view,
)
from tillwise.sources.exports import export
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.merges import (
    merge_aggregates,
    consolidate,
    insert_missing,
    upsert,
)
from tillwise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tillwise.sources.warehouse import WriteStep

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
KEYS = ["day", "key"]


@pytest.fixture
def counts(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "day date, key string, n bigint"
    )


@pytest.fixture
def table(warehouse, counts):
    table = warehouse.table("counts", partition_by=col("day"))
    table.replace(counts((MONDAY, None, 1), (MONDAY, "a", 2), (TUESDAY, "a", 3)))
    return table


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("nothing").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()


def test_empty_table_exists_and_preserves_columns(table, counts):
    assert table.replace(counts()).rows == 0
    assert (
        table.exists()
        and table.read().columns == ["day", "key", "n"]
        and table.read().isEmpty()
    )


@pytest.mark.parametrize("write", ["replace", "append", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(table, counts, write):
    rows_before = rows(table.read())
    failing_df = counts((MONDAY, "b", 1), (TUESDAY, "b", 2)).withColumn(
        "n", expr("if(n = 2, raise_error('boom'), n)")
    )
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(failing_df, WriteStep("job", 1))
    assert rows(table.read()) == rows_before and not table.has_taken(
        WriteStep("job", 1)
    )


def test_reads_use_snapshot_isolation(table, counts):
    snapshot_df = table.read()
    table.replace(counts((MONDAY, "z", 9)))
    assert snapshot_df.count() == 3 and table.read().count() == 1


def test_write_steps_are_idempotent_per_writer(table, counts):
    steps = [
        WriteStep("first", 0),
        WriteStep("first", 0),
        WriteStep("second", 0),
        WriteStep("first", 1),
        WriteStep("first", 0),
    ]
    assert [table.append(counts((MONDAY, "b", 1)), step).rows for step in steps] == [
        1,
        0,
        1,
        1,
        0,
    ]
    assert table.read().count() == 6


def test_append_rejects_schema_mismatch(table, counts):
    with pytest.raises(ValueError, match="do not fit"):
        table.append(counts((MONDAY, "b", 1)).drop("n"))


def test_create_initializes_empty_table_with_schema_only_if_missing(
    warehouse, table, counts
):
    new_table = warehouse.table("fresh")
    for target_table in (new_table, table):
        target_table.create(counts().schema)
    assert new_table.read().isEmpty() and table.read().count() == 3
    with pytest.raises(ValueError, match="do not fit"):
        new_table.append(counts((MONDAY, "b", 1)).drop("n"))


def test_publish_does_not_overwrite_existing_commit(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.publish("a", f"{tmp_path}/commits/1")
    with pytest.raises(FileExistsError):
        fs.publish("b", f"{tmp_path}/commits/1")
    assert fs.read_text(f"{tmp_path}/commits/1") == "a"


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, counts):
    tuesday_files = table.read([str(TUESDAY)]).inputFiles()
    upsert(table, counts((MONDAY, None, 10), (MONDAY, "b", 20)), KEYS)
    assert rows(table.read()) == [
        (MONDAY, None, 10),
        (MONDAY, "a", 2),
        (MONDAY, "b", 20),
        (TUESDAY, "a", 3),
    ]
    assert table.read([str(TUESDAY)]).inputFiles() == tuesday_files


def test_upsert_can_delete_entire_partition(table, counts):
    upsert(
        table,
        counts((MONDAY, "a", 5)),
        KEYS,
        delete=counts((MONDAY, "a", 2), (TUESDAY, "a", 3)),
    )
    assert rows(table.read()) == [(MONDAY, None, 1), (MONDAY, "a", 5)]
    assert table.partitions() == [str(MONDAY)]


def test_merge_aggregates_is_idempotent_per_step(table, counts):
    for _ in range(2):
        merge_aggregates(
            table,
            counts((MONDAY, None, 10), (TUESDAY, "b", 1)),
            KEYS,
            sum_columns("n"),
            WriteStep("stream", 4),
        )
    assert rows(table.read()) == [
        (MONDAY, None, 11),
        (MONDAY, "a", 2),
        (TUESDAY, "a", 3),
        (TUESDAY, "b", 1),
    ]


def test_insert_missing_preserves_existing_rows(table, counts):
    insert_missing(table, counts((MONDAY, None, 10), (MONDAY, "b", 20)), KEYS)
    assert rows(table.read([str(MONDAY)])) == [
        (MONDAY, None, 1),
        (MONDAY, "a", 2),
        (MONDAY, "b", 20),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_progress(
    table, counts
):
    for batch_id in range(3):
        table.append(counts((MONDAY, "b", batch_id)), WriteStep("stream", batch_id))
    rows_before = rows(table.read())
    assert consolidate(table, min_folders=4) == [str(MONDAY)]
    assert (
        rows(table.read()) == rows_before
        and len(table.folders()) == 2
        and table.has_taken(WriteStep("stream", 2))
    )


def test_leftovers_lists_superseded_writes_but_not_in_progress_writes(table, counts):
    first_write_dir = str(Path(table.folders()[0]).parent)
    upsert(table, counts((MONDAY, "a", 5)), KEYS)
    assert table.leftovers() == []
    upsert(table, counts((TUESDAY, "a", 5)), KEYS)
    Path(table.path, "write=00000004-unfinished").mkdir()
    assert table.leftovers() == [first_write_dir]


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(tmp_path) for file in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df, metrics = materialize_with_metrics(
            spark.range(5), largest=F.max("id")
        )
        assert metrics == {"rows": 5, "largest": 4}
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_concurrent_appends_and_compaction_preserve_all_rows(warehouse, table, counts):
    def append_and_compact(writer_id: int) -> None:
        writer_table = warehouse.table("counts", partition_by=col("day"))
        for batch_id in range(3):
            writer_table.append(
                counts((MONDAY, f"writer {writer_id}", batch_id)),
                WriteStep(f"writer {writer_id}", batch_id),
            )
            consolidate(writer_table, min_folders=4)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_and_compact, range(4)))
    appended_rows = [
        (MONDAY, f"writer {writer_id}", batch_id)
        for writer_id in range(4)
        for batch_id in range(3)
    ]
    assert rows(table.read()) == [
        (MONDAY, None, 1),
        (MONDAY, "a", 2),
        *appended_rows,
        (TUESDAY, "a", 3),
    ]


def test_read_appended_reads_version_range_and_rejects_overwrites(table, counts):
    table.append(counts((MONDAY, "b", 1)))
    table.append(counts((TUESDAY, "c", 1)))
    assert rows(table.read_appended(after=2, through=3)) == [(TUESDAY, "c", 1)]
    upsert(table, counts((MONDAY, "a", 5)), KEYS)
    with pytest.raises(ValueError, match="were replaced"):
        table.read_appended(after=3, through=4)


def test_merge_on_read_is_consistent_across_compaction(warehouse, counts):
    totals_table = warehouse.table(
        "totals", col("day"), build_sum_by_key_view(KEYS, ["n"])
    )
    current_rows_table = warehouse.table("standing", col("day"), CURRENT_ROWS_VIEW)
    for batch_id in range(17):
        append_increments(totals_table, counts((MONDAY, None, batch_id)))
        apply_row_changes(
            current_rows_table,
            counts((MONDAY, None, batch_id), (MONDAY, "kept", 0)),
            counts((MONDAY, None, batch_id - 1)),
        )
    assert len(totals_table.folders()) == len(current_rows_table.folders()) == 2
    assert rows(warehouse.table("totals").read()) == [(MONDAY, None, sum(range(17)))]
    assert rows(warehouse.table("standing").read()) == [
        (MONDAY, None, 16),
        (MONDAY, "kept", 0),
    ]


def test_export_preserves_previous_output_on_failure_and_rejects_unmanaged_directory(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    export({path: spark.range(3)})
    with pytest.raises(Exception, match="boom"):
        export(
            {
                path: spark.range(9),
                str(tmp_path / "other"): spark.range(1).selectExpr(
                    "int(raise_error('boom'))"
                ),
            }
        )
    assert spark.read.parquet(path).count() == 3
    assert export({path: spark.range(0)}) == 0 and spark.read.parquet(path).columns == [
        "id"
    ]
    with pytest.raises(FileExistsError, match="no earlier export"):
        export({str(tmp_path): spark.range(1)})
