"""File exports at fixed paths, for tools that cannot read warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwise.sources.filesystem import FileSystem

# Sibling directory where previous versions of an export are archived until their owner deletes them.
SUPERSEDED = "_superseded"

_EXPORT_MARKER = "_tillwise_export"


class FileFormat(NamedTuple):
    """A Spark data source with its options for both reading and writing."""

    name: str
    options: Mapping[str, str]

    def read(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> DataFrame:
        return spark.read.load(path, self.name, schema, **self.options)


PARQUET = FileFormat("parquet", {})


def export(
    dfs_by_path: Mapping[str, DataFrame], file_format: FileFormat = PARQUET
) -> int:
    """Overwrite each path with its DataFrame and return the total row count.

    All data is written to staging directories first, so a failed write leaves existing exports intact. Each directory
    is then swapped in with two renames. A non-empty target that is not a previous export raises ``FileExistsError``.
    """
    staging_paths, row_count = {}, 0
    for path, df in dfs_by_path.items():
        fs = FileSystem(df.sparkSession, path)
        observation = Observation()
        if (
            fs.exists(path)
            and fs.names(path)
            and not fs.exists(f"{path}/{_EXPORT_MARKER}")
        ):
            raise FileExistsError(f"{path} holds files that are no earlier export")
        staging_paths[path] = staging_path = (
            f"{path.rpartition('/')[0]}/_drafts/{uuid4().hex}"
        )
        df.observe(observation, count("*").alias("rows")).write.save(
            staging_path, file_format.name, **file_format.options
        )
        fs.write_text(f"{staging_path}/{_EXPORT_MARKER}", "")
        row_count += observation.get["rows"]
    for path, staging_path in staging_paths.items():
        fs, (parent, _, name) = FileSystem(
            dfs_by_path[path].sparkSession, path
        ), path.rpartition("/")
        if fs.exists(path):
            fs.move(path, f"{parent}/{SUPERSEDED}/{name}-{uuid4().hex}")
        fs.move(staging_path, path)
    return row_count
