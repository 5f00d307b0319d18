"""Paths on any Hadoop-compatible file system, for file operations the DataFrame API lacks."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.session import configure

STAGING_PREFIX = "_staging-"


@dataclass(frozen=True)
class Location:
    """A file or directory path. Create one with ``Location.of`` and join child paths with ``/``."""

    uri: str
    spark: SparkSession = field(compare=False, repr=False)
    _file_system: Any = field(compare=False, repr=False)
    _path_class: Any = field(compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve a path or URI. All data access starts here, so this also configures Spark."""
        configure(spark)
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        uri = file_system.makeQualified(hadoop_path).toString().rstrip("/")
        return cls(uri, spark, file_system, path_class)

    def __truediv__(self, name: str) -> Location:
        return replace(self, uri=f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return replace(self, uri=self.uri.rpartition("/")[0])

    @property
    def _path(self) -> Any:
        return self._path_class(self.uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self, pattern: str = "[^.]*") -> list[str]:
        """Return sorted relative paths matching a glob, or ``[]`` if this directory is missing."""
        matches = self._file_system.globStatus((self / pattern)._path)
        if matches is None:
            return []
        # Fetch all paths as one "{path,path}" string to avoid a JVM round trip per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        joined_paths = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(entry[:-1] for entry in joined_paths.split(f"{self.uri}/")[1:])

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must be an unused name in an existing directory."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_note(self) -> Any:
        """Parse a small JSON file. Return None if it is missing or truncated by a failed write."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, value: Any) -> None:
        """Write a small JSON file. New files appear atomically, so streams can read them safely."""
        write_path = (
            self if self.exists() else self.parent / f".draft-{uuid.uuid4().hex}"
        )
        write_path.write_bytes(json.dumps(value).encode())
        if write_path is not self:
            write_path.move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Write or overwrite this file, creating parent directories as needed."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new staging subdirectory that Spark readers ignore, and delete it on success."""
        staging_dir = self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        staging_dir.create_folder()
        yield staging_dir
        self._file_system.delete(staging_dir._path, True)
