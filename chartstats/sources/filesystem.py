"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        with closing(self._system.open(self._child(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically."""
        with self.draft() as staging_name:
            with closing(
                self._system.create(self._child(staging_name), False)
            ) as stream:
                stream.write(json.dumps(content).encode())
            self.rename(staging_name, name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name, and delete anything left under it on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._child(name), True)

    def scratch(self) -> str:
        """Create a temporary subdirectory that is deleted on program exit, and return its path."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        dst_path = self._child(dst)
        if self.has(dst):
            raise FileExistsError(f"Another run has created {self.path_of(dst)}")
        if "/" in dst:
            self._system.mkdirs(dst_path.getParent())
        if not self._system.rename(self._child(src), dst_path):
            raise OSError(
                f"Could not rename {self.path_of(src)} to {self.path_of(dst)}"
            )

    def path_of(self, name: str) -> str:
        """Return the path of an entry in the directory."""
        return self._child(name).toString()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


class Journal:
    """An append-only log of versioned JSON files. The highest version holds the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty.

        Versions are contiguous, so a binary search avoids an expensive directory listing.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._name(version))

        bound = 1
        while not is_missing(bound):
            bound *= 2
        latest_version = (
            bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_missing) - 1
        )
        return (
            self._folder.read_json(self._name(latest_version))
            if latest_version
            else None
        )

    def append(self, content: dict, after: dict | None) -> dict:
        """Append the version following ``after``, failing if another run has already written it."""
        entry = {**content, "version": after["version"] + 1 if after else 1}
        self._folder.create_json(self._name(entry["version"]), entry)
        return entry

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
