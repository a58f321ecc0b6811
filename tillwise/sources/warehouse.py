"""Output tables with atomic writes, backed by a commit log.

Spark's built-in overwrite deletes the old files before the new ones are in place, and a retried append duplicates rows.
Instead, each write is staged in a new folder and committed by publishing a small numbered JSON file that lists the
table's current folders. Until then readers see the previous snapshot. Committed files are never modified or deleted::

    daily_revenue/_commits/00000002.json
    daily_revenue/write=00000001-3f9a.../partition_date=2025-05-01/*.parquet
    daily_revenue/write=00000002-c41b.../partition_date=2025-06-01/*.parquet

Writers use optimistic concurrency control. Appends and compactions can run concurrently and retry with the next version
on a commit conflict. An overwrite fails if the table was modified concurrently.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_set,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.sources.filesystem import FileSystem
from tillwise.sources.scratch import NO_SUCCESS_MARKER, create_scratch_folder

PARTITION_DATE = "partition_date"
_UNPARTITIONED_KEY = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteStep(NamedTuple):
    """Idempotency key for a write, such as batch 7 of a stream. Steps already committed are skipped on retry.

    A writer's latest ``note`` is stored with the table, for progress that must be committed atomically with the data.
    """

    writer: str
    number: int = 0
    note: str | None = None


class WriteResult(NamedTuple):
    """The row count and partitions written; empty if the write was skipped."""

    rows: int = 0
    partitions: Sequence[str] = ()


class StagedWrite(NamedTuple):
    """Files that are written but not yet committed. ``unplaced`` holds the rows with a null partition value."""

    rows: int
    folders: dict[str, str]
    unplaced: DataFrame


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    # Folders containing the rows this commit appended, or None if it also removed rows.
    appended: list[str] | None = None
    view: str | None = None

    def includes(self, step: WriteStep | None) -> bool:
        return (
            step is not None
            and step.writer in self.progress
            and step.number <= self.progress[step.writer]
        )

    def after(self, step: WriteStep | None) -> dict[str, dict]:
        """Return the ``progress`` and ``notes`` fields updated with ``step``."""
        progress = (
            {**self.progress, step.writer: step.number} if step else self.progress
        )
        return {
            "progress": progress,
            "notes": self.notes
            | ({step.writer: step.note} if step and step.note else {}),
        }

    def folders_of(self, partitions: Iterable[str] | None) -> list[str]:
        selected_partitions = sorted(
            self.folders if partitions is None else set(partitions)
        )
        return [
            folder
            for partition in selected_partitions
            for folder in self.folders.get(partition, [])
        ]


class Table:
    """A warehouse table. ``partition_by`` is a non-null partition expression; merges rewrite whole partitions.

    A table stored as a changelog has a ``view``, a SQL query over ``{rows}`` that merges the changes on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        partition_col: str = PARTITION_DATE,
        view: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.commit_folder = f"{path}/_commits"
        self._partition_by = partition_by
        self._partition_name = partition_col
        self._view = view
        self._files = FileSystem(spark, path)
        self._last_seen = _Commit()

    def partitions_touched(self) -> Column:
        """Return an aggregate expression that collects the affected partition names, at most one per calendar day."""
        if self._partition_by is None:
            return array_compact(array(when(count("*") > 0, _UNPARTITIONED_KEY)))
        return collect_set(self._partition_by).cast("array<string>")

    def exists(self) -> bool:
        return self._has_commit(1)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._latest().number

    def partitions(self, min_folders: int = 1) -> list[str]:
        """List the partitions with data in at least ``min_folders`` folders, sorted by name (oldest date first)."""
        return sorted(
            name
            for name, folders in self._latest().folders.items()
            if len(folders) >= min_folders
        )

    def has_taken(self, step: WriteStep | None) -> bool:
        return step is not None and self._latest().includes(step)

    def last_step(self, writer: str) -> WriteStep:
        """Return the writer's last committed step, or step 0 with no note if it has none."""
        commit = self._latest()
        return WriteStep(
            writer, commit.progress.get(writer, 0), commit.notes.get(writer)
        )

    def folders(self) -> list[str]:
        """List the data folders in the current snapshot."""
        return [f"{self.path}/{folder}" for folder in self._latest().folders_of(None)]

    def leftovers(self) -> list[str]:
        """List the folders of superseded writes. Only in-flight or lagging readers may still need them."""

        def get_write_folders(commit: _Commit) -> set[str]:
            return {folder.partition("/")[0] for folder in commit.folders_of(None)}

        latest, historical_folders = self._latest(), set()
        for version in range(1, latest.number):
            historical_folders |= get_write_folders(self._commit(version))
        return [
            f"{self.path}/{name}"
            for name in sorted(historical_folders - get_write_folders(latest))
        ]

    def read(
        self, partitions: Iterable[str] | None = None, with_date: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect the DataFrame.

        ``with_date`` adds the ``partition_date`` column, which can be filtered on for partition pruning.
        """
        commit = self._latest()
        return self._load(commit, commit.folders_of(partitions), with_date)

    def read_appended(self, after: int, through: int) -> DataFrame:
        """Read the rows appended in versions ``(after, through]``, failing if any of those commits removed rows.

        If ``after`` is 0, read the full snapshot at version ``through`` instead.
        """
        if not after:
            commit = self._commit(through)
            return self._load(commit, commit.folders_of(None))
        appended = [
            self._commit(version).appended for version in range(after + 1, through + 1)
        ]
        if None in appended:
            raise ValueError(
                f"rows of {self.path} were replaced after version {after}; rebuild what follows it"
            )
        return self._load(
            self._latest(), [folder for folders in appended for folder in folders]
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            with suppress(FileExistsError):
                self._publish(_Commit(1, schema.jsonValue(), appended=[]))

    def note(self, step: WriteStep) -> None:
        """Record ``step`` in a metadata-only commit."""
        base = self._latest()
        self._publish(
            replace(base, number=base.number + 1, appended=[], **base.after(step))
        )

    def replace(self, rows: DataFrame, step: WriteStep | None = None) -> WriteResult:
        """Overwrite the entire table."""
        return self._replace(rows, step, lambda written: None)

    def replace_partitions(
        self,
        rows: DataFrame,
        step: WriteStep | None = None,
        also: Sequence[str] = (),
        rebalance: bool = True,
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, and truncate any other partitions listed in ``also``.

        See :meth:`stage` for ``rebalance``.
        """
        self._check_fit(rows.schema)
        return self._replace(rows, step, lambda written: [*written, *also], rebalance)

    def append(self, rows: DataFrame, step: WriteStep | None = None) -> WriteResult:
        """Append rows to the table."""
        self._check_fit(rows.schema)
        return (
            WriteResult()
            if self.has_taken(step)
            else self.append_staged(self.stage(rows), rows.schema, step)
        )

    def stage(self, rows: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write rows to a new folder under the table path without committing them.

        Disable ``rebalance`` to avoid a shuffle when the rows are already distributed by the partition key.
        """
        folder = f"write={self.version() + 1:08d}-{uuid4().hex}"
        schema = rows.schema
        col_name = self._partition_name
        columns = [] if self._partition_by is None else [col_name]
        if columns:
            rows = rows.withColumn(col_name, self._partition_by)
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            rows = rows.hint("rebalance", col_name) if rebalance else rows
        observation = Observation()
        writer = rows.observe(
            observation, count(col_name if columns else "*").alias("rows")
        ).write.partitionBy(columns)
        writer.options(**NO_SUCCESS_MARKER).parquet(f"{self.path}/{folder}")
        row_count = observation.get["rows"]
        if columns:
            entries = [
                entry
                for entry in self._files.names(f"{self.path}/{folder}")
                if entry.startswith(col_name)
            ]
            folders = {
                entry.removeprefix(f"{col_name}="): f"{folder}/{entry}"
                for entry in entries
            }
        else:
            folders = {_UNPARTITIONED_KEY: folder} if row_count else {}
        null_partition_paths = (
            [f"{self.path}/{folders.pop(_NULL_PARTITION)}"]
            if _NULL_PARTITION in folders
            else []
        )
        return StagedWrite(
            row_count,
            folders,
            self.spark.read.load(null_partition_paths, "parquet", schema),
        )

    def append_staged(
        self, staged: StagedWrite, schema: StructType, step: WriteStep | None = None
    ) -> WriteResult:
        """Commit a staged write as an append. Only the columns in ``schema`` are visible to readers."""
        while not (base := self._latest()).includes(step):
            self._check_fit(schema)
            with suppress(FileExistsError):
                self._advance(
                    base,
                    schema,
                    staged,
                    [],
                    step,
                    appended=list(staged.folders.values()),
                )
                return WriteResult(staged.rows, sorted(staged.folders))
        return WriteResult()

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each of the given partitions into a single folder. Safe to run concurrently with appends."""
        snapshot = self._latest()
        replaced_folders = snapshot.folders_of(partitions)
        rows = self._load(snapshot, replaced_folders)
        staged = self.stage(transform(rows) if transform else rows)
        while set(replaced_folders) <= set(
            (base := self._latest()).folders_of(partitions)
        ):
            with suppress(FileExistsError):
                self._advance(
                    base,
                    StructType.fromJson(base.schema),
                    staged,
                    replaced_folders,
                    None,
                    appended=[],
                )
                return

    def _load(
        self, commit: _Commit, folders: Sequence[str], with_date: bool = False
    ) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(commit.schema)
        options = {}
        if with_date:
            schema = schema.add(PARTITION_DATE, "date")
            options = {"basePath": self.path}
        paths = [f"{self.path}/{folder}" for folder in folders]
        rows = self.spark.read.load(paths, "parquet", schema, **options).select(
            *schema.names
        )
        return self.spark.sql(commit.view, rows=rows) if commit.view else rows

    def _check_fit(self, schema: StructType) -> None:
        table_schema = self._latest().schema
        if (
            table_schema
            and StructType.fromJson(table_schema).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"rows of type {schema.simpleString()} do not fit the table at {self.path}"
            )

    def _replace(
        self,
        rows: DataFrame,
        step: WriteStep | None,
        select_partitions: Callable[[list], list | None],
        rebalance: bool = True,
    ) -> WriteResult:
        base = self._latest()
        if base.includes(step):
            return WriteResult()
        staged = self.stage(rows, rebalance)
        replaced_folders = base.folders_of(select_partitions(list(staged.folders)))
        self._advance(
            base,
            rows.schema,
            staged,
            replaced_folders,
            step,
            None if replaced_folders else list(staged.folders.values()),
        )
        return WriteResult(staged.rows, sorted(staged.folders))

    def _advance(
        self,
        base: _Commit,
        schema: StructType,
        staged: StagedWrite,
        replaced_folders: Sequence[str],
        step: WriteStep | None,
        appended: list[str] | None,
    ) -> None:
        """Publish the next commit after ``base``. Raises FileExistsError if another writer committed first."""
        removed = set(replaced_folders)
        folders = {
            name: retained
            for name, paths in base.folders.items()
            if (retained := [f for f in paths if f not in removed])
        }
        for partition, new_folder in staged.folders.items():
            folders[partition] = [*folders.get(partition, []), new_folder]
        commit = _Commit(
            base.number + 1,
            schema.jsonValue(),
            folders,
            appended=appended,
            view=self._view,
        )
        self._publish(replace(commit, **base.after(step)))

    def _publish(self, commit: _Commit) -> None:
        self._files.publish(
            json.dumps(asdict(commit)), self._commit_path(commit.number)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.commit_folder}/{version:08d}.json"

    def _has_commit(self, version: int) -> bool:
        return self._files.exists(self._commit_path(version))

    def _commit(self, version: int) -> _Commit:
        if version == (cached_commit := self._last_seen).number:
            return cached_commit
        return _Commit(**json.loads(self._files.read_text(self._commit_path(version))))

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search.

        This relies on contiguous version numbers and avoids listing the thousands of commits a stream can produce.
        """
        cached_version, offset = self._last_seen.number, 1
        while self._has_commit(cached_version + offset):
            offset *= 2
        first_missing = bisect_left(
            range(offset),
            True,
            lo=offset // 2 + 1,
            key=lambda n: not self._has_commit(cached_version + n),
        )
        self._last_seen = latest = self._commit(cached_version + first_missing - 1)
        return latest


class Warehouse:
    """A directory of tables and streaming checkpoints. Without a path, it is temporary and deleted on exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            path.removesuffix("/") if path else create_scratch_folder(spark).path
        )

    def table(
        self, name: str, partition_by: Column | None = None, view: str | None = None
    ) -> Table:
        """Return a date-partitioned or unpartitioned table."""
        return Table(self.spark, f"{self.path}/{name}", partition_by, view=view)

    def keyed_table(
        self, name: str, keys: Sequence[str], num_buckets: int, view: str | None = None
    ) -> Table:
        """Return a table hash-partitioned on ``keys`` for key lookups. The number of buckets must not change."""
        bucket = pmod(xxhash64(*keys), lit(num_buckets))
        return Table(
            self.spark, f"{self.path}/{name}", bucket, "partition_bucket", view
        )

    def export_path(self, name: str) -> str:
        """Return the stable path of an export for external systems, separate from the warehouse tables."""
        return f"{self.path}/exports/{name}"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.path}/_streams/{name}"

    def table_names(self) -> list[str]:
        return [
            name
            for name in FileSystem(self.spark, self.path).names(self.path)
            if self.table(name).exists()
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)


def overwrite_and_read(table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite the entire table and read it back."""
    table.replace(rows)
    return table.read()
