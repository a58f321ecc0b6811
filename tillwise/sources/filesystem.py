"""Basic file operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import os
import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(source), target):
            raise FileExistsError(f"{destination} was published by another writer")

    def publish(self, text: str, path: str) -> None:
        """Atomically create a file containing ``text``. Only one concurrent writer to a path succeeds."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        self.write_text(staging_path, text)
        if self._fs.getUri().getScheme() != "file":
            return self.move(staging_path, path)
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
        source, target = (
            self._fs.pathToFile(self._path(name)).getPath()
            for name in (staging_path, path)
        )
        os.makedirs(os.path.dirname(target), exist_ok=True)
        try:
            os.link(source, target)
        finally:
            self._fs.delete(self._path(staging_path), False)

    def make_temporary_folder(self, parent: str, name: str) -> TemporaryFolder:
        """Create a temporary directory that is deleted on close or when the application exits."""
        path = self._path(parent, name)
        if self._fs.exists(path) or not self._fs.mkdirs(path):
            raise FileExistsError(f"cannot create {name} in {parent}")
        self._fs.deleteOnExit(path)
        return TemporaryFolder(self._fs, path)


class TemporaryFolder:
    """A temporary directory created by this application. The library never deletes any other directories."""

    def __init__(self, hadoop_fs, hadoop_path):
        self._fs = hadoop_fs
        self._path = hadoop_path
        self.path: str = hadoop_path.toString()

    def close(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
