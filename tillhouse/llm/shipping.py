"""Distribute files to every executor: this library's code, and read-only arrays to memory-map.

Files are written to shared storage and registered with Spark, so that replacement executors
also fetch them after an executor is lost.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

import tillhouse
from tillhouse.llm import arrays
from tillhouse.session import new_checkpoint_path
from tillhouse.sources.location import Location


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers even if it is not installed."""
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        str(_write_artifact(spark, "library", "zip", buffer.getvalue()))
    )


@dataclass(frozen=True)
class MappedArrays:
    """Named one-dimensional arrays in an Arrow file, with one memory-mapped copy per machine."""

    file_name: str

    @classmethod
    def ship(
        cls, spark: SparkSession, label: str, named_arrays: Mapping[str, np.ndarray]
    ) -> MappedArrays:
        """Write the arrays to an Arrow file and distribute it to every executor."""
        table = pa.table(
            {
                name: arrays.lists(values, np.array([0, len(values)]))
                for name, values in named_arrays.items()
            }
        )
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_file(buffer, table.schema) as writer:
            writer.write_table(table)
        location = _write_artifact(
            spark, label, "arrow", buffer.getvalue().to_pybytes()
        )
        spark.sparkContext.addFile(str(location))
        return cls(location.name)

    def open(self) -> dict[str, np.ndarray]:
        """Return the arrays as read-only views of the memory-mapped file."""
        return _memory_map_arrays(SparkFiles.get(self.file_name))


@lru_cache(maxsize=8)
def _memory_map_arrays(path: str) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _write_artifact(
    spark: SparkSession, label: str, extension: str, content: bytes
) -> Location:
    # Spark keeps an application's files in one directory, so file names must be unique.
    location = (
        Location.of(spark, new_checkpoint_path(spark, label))
        / f"{label}-{uuid.uuid4().hex}.{extension}"
    )
    location.write_bytes(content)
    return location
