"""A table stored as plain columnar files in one directory. Concurrent writers are not supported."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.operators.frames import is_large, empty_dataframe
from tillhouse.operators.joins import find_new_rows
from tillhouse.sources.location import Location

log = logging.getLogger(__name__)

RETIRED = "_retired"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet (or ORC) files, optionally partitioned.

    The schema is stored in a sidecar file, so that an empty table can still be read and partition
    columns keep their types. Every batch write logs and returns the number of rows written.
    """

    location: Location
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    gathers_partitions: bool = True

    def fed_by(self, source_df: DataFrame) -> Table:
        """Return a copy tuned for writing rows derived from single-day files without a shuffle.

        Such rows are already clustered by date, so large inputs are written without rebalancing.
        """
        return replace(self, gathers_partitions=not is_large(source_df))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.location.exists()

    def has_files(self) -> bool:
        """Return whether any data has been committed to the table."""
        return bool(self.location.names("*=*" if self.partition_by else "[^_.]*"))

    def declare(self, schema: StructType) -> None:
        """Create the table if needed and add any new columns, which are null for existing rows."""
        stored_schema = self._schema() or StructType()
        for column in schema:
            if column.name in stored_schema.names:
                old_type, new_type = (
                    field.dataType.simpleString()
                    for field in (stored_schema[column.name], column)
                )
                if old_type != new_type:
                    raise ValueError(
                        f"{self.location} holds {column.name} as {old_type}, not {new_type}"
                    )
        if new_columns := [
            column for column in schema if column.name not in stored_schema.names
        ]:
            (self.location / _SCHEMA_FILE).write_note(
                StructType(stored_schema.fields + new_columns).jsonValue()
            )

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later appends are not visible in the result."""
        reader = self.location.spark.read.format(self.file_format)
        schema = self._schema()
        if schema is None:
            return reader.load(str(self.location))
        return reader.schema(schema).load(str(self.location)).select(*schema.names)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given values of the first partition column without listing other partitions."""
        spark = self.location.spark
        schema = self._schema()
        partition_dirs = (
            self.location / f"{self.partition_by[0]}={value}" for value in values
        )
        paths = [str(directory) for directory in partition_dirs if directory.exists()]
        if not paths:
            return empty_dataframe(spark, schema)
        rows = spark.read.load(
            paths, self.file_format, schema, basePath=str(self.location)
        )
        return rows.select(*schema.names)

    def read_stream(self) -> DataFrame:
        """Stream the existing rows and all later appends."""
        reader = self.location.spark.readStream.format(self.file_format)
        return reader.schema(self._schema() or self.read().schema).load(
            str(self.location)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table, including its metadata. On failure, the old rows stay readable.

        The rows are written to a staging directory and then swapped in. The previous version moves
        to ``_retired``, from where it can be restored until a retention policy removes it.
        """
        layer_dir = self.location.parent
        name = self.location.name
        with layer_dir.staging() as staging:
            row_count = self._write(rows, staging / name, "errorifexists")
            (staging / name / _SCHEMA_FILE).write_note(rows.schema.jsonValue())
            self._swap_in(staging / name)
        return row_count

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.declare(rows.schema)
        return self._write(
            rows, self.location, "overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows to the table."""
        self.declare(rows.schema)
        # Jobs with the same attempt ID share a temp directory and commit every finished task in it.
        # With the default ID, that would include output left by an earlier job that was killed.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        return self._write(rows, self.location, "append", **attempt_options)

    def append_stream(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends exactly once. It must be the table's only writer."""
        self.declare(rows.schema)
        writer = rows.writeStream.format(self.file_format).option(
            "path", str(self.location)
        )
        return writer.partitionBy(*self.partition_by)

    def append_in_order(self, rows: DataFrame) -> int:
        """Append sorted rows to an unpartitioned table; an interruption leaves a prefix of them."""
        self.declare(rows.schema)
        with self.location.staging() as staging:
            row_count = self._write(rows, staging, "append")
            part_files = staging.names("part-*") if row_count else []
            for name in sorted(part_files, key=lambda part: int(part.split("-")[1])):
                (staging / name).move_to(self.location / name)
        return row_count

    def insert_new(self, rows: DataFrame, key_cols: Sequence[str]) -> int:
        """Insert only rows whose key is not yet in the table, so reruns are idempotent."""
        return self.append(
            find_new_rows(rows, self.read(), key_cols) if self.has_files() else rows
        )

    def _swap_in(self, staged_dir: Location) -> None:
        """Back up the current table and swap in the staged one, rolling back on failure."""
        versions_dir = self.location.parent / RETIRED / self.location.name
        backup_dir = versions_dir / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        try:
            if self.exists():
                versions_dir.create_folder()
                self.location.move_to(backup_dir)
            staged_dir.move_to(self.location)
        finally:
            if not self.exists() and backup_dir.exists():
                backup_dir.move_to(self.location)

    def _schema(self) -> StructType | None:
        schema_json = (self.location / _SCHEMA_FILE).read_note()
        return StructType.fromJson(schema_json) if schema_json else None

    def _write(
        self, rows: DataFrame, target: Location, mode: str, **options: str
    ) -> int:
        if self.partition_by and self.gathers_partitions:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        codec = rows.sparkSession.conf.get(
            f"spark.sql.{self.file_format}.compression.codec", None
        )
        writer = writer.option("compression", codec or "zstd")
        writer.save(
            str(target),
            self.file_format,
            mode,
            list(self.partition_by) or None,
            **options,
        )
        row_count = observation.get["rows"]
        log.info("Wrote %d rows to %s", row_count, self.location)
        return row_count
