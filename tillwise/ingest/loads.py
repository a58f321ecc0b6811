"""Idempotent file ingestion: load each file of a feed once, across reruns and equivalent forms of its path.

A file is identified by its full path, size and modification time, so a rewritten file counts as new. Each load first
records its files in a manifest, and they count as loaded once the target table has committed that load's write step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillwise.sources.filesystem import FileSystem, escape_glob_path
from tillwise.sources.warehouse import WriteStep, Table


class Feed(NamedTuple):
    """A source of raw lines: a file, directory or glob pattern, and a function that reads lines from given paths."""

    path: str
    read: Callable[[SparkSession, str | list[str]], DataFrame]

    def lines(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.path)


def table_feed(data_dir: str, name: str, schema: StructType) -> Feed:
    """Return a feed backed by a Parquet input table in a data directory."""
    return Feed(
        f"{data_dir}/{name}.parquet",
        lambda spark, paths: spark.read.load(paths, "parquet", schema),
    )


def pending_loads(feed: Feed, target: Table) -> Iterator[tuple[DataFrame, WriteStep]]:
    """Yield ``(lines, step)`` for each batch of files not yet loaded into ``target``.

    The caller must commit the step to ``target`` as the batch's last write. Interrupted loads are yielded first with
    their original step, so that completed writes are not repeated. Only the file listing, which any scan also needs,
    is collected to the driver.
    """
    spark = target.spark
    fs = FileSystem(target.spark, target.path)
    manifest_dir = f"{target.path}/_loads"
    file_id = expr(
        "concat_ws(' ', _metadata.file_path, length, unix_millis(modificationTime))"
    )
    new_files = {
        file
        for (file,) in spark.read.format("binaryFile")
        .load(feed.path)
        .select(file_id)
        .collect()
    }

    def read_lines(files: set[str]) -> DataFrame:
        return feed.read(
            spark,
            [
                escape_glob_path(unquote(file.rsplit(" ", 2)[0]))
                for file in sorted(files)
            ],
        )

    steps = (
        [WriteStep(name) for name in fs.names(manifest_dir) if name.startswith("load-")]
        if fs.exists(manifest_dir)
        else []
    )
    for step in sorted(steps, key=target.has_taken, reverse=True):
        files = set(fs.read_text(f"{manifest_dir}/{step.writer}").splitlines())
        if target.has_taken(step):
            new_files -= files
        elif files <= new_files:
            new_files -= files
            yield read_lines(files), step
    if new_files:
        manifest = "\n".join(sorted(new_files))
        step = WriteStep(f"load-{sha256(manifest.encode()).hexdigest()[:24]}")
        fs.publish(manifest, f"{manifest_dir}/{step.writer}")
        yield read_lines(new_files), step
