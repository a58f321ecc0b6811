"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they survive lost executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwise.sources.filesystem import FileSystem, TemporaryFolder

# Write options that skip the _SUCCESS marker, for folders that are only exposed to readers once complete.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder under the shared scratch root. It is deleted when the application exits."""
    scratch_root = _get_scratch_root(spark)
    return FileSystem(spark, scratch_root).make_temporary_folder(
        scratch_root, f"tillwise-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs don't accumulate scratch files."""
    with closing(create_scratch_folder(spark)) as folder, _use_scratch_folder(folder):
        yield


@contextmanager
def _use_scratch_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and gives Spark accurate size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = (
        f"{(_scratch_scope.get() or create_scratch_folder(spark)).path}/{uuid4().hex}"
    )
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute global aggregates in the same pass, always including a ``rows`` count."""
    observation = Observation()
    metrics = [
        aggregate.alias(name)
        for name, aggregate in {"rows": count("*"), **aggregates}.items()
    ]
    return materialize(rows.observe(observation, *metrics)), observation.get


class RollingScratch:
    """Scratch storage for iterative algorithms in which each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run :func:`materialize_with_metrics`, then delete the previous iteration's scratch table."""
        folder = create_scratch_folder(self._spark)
        with _use_scratch_folder(folder):
            result = materialize_with_metrics(rows, **aggregates)
        self.close()
        self._folder = folder
        return result

    def close(self) -> None:
        if self._folder:
            self._folder.close()
