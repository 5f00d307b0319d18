"""A table with one current row per key, for results maintained by upserts."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillhouse.operators.frames import empty_dataframe
from tillhouse.operators.joins import apply_bloom_filter
from tillhouse.sources.location import Location

log = logging.getLogger(__name__)

_REVISION_COLUMN = "_revision"
_TOMBSTONE_COLUMN = "_deleted"
_LAYOUT_FILE = "_layout.json"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts on plain Parquet, which has no ``MERGE``.

    Each upsert writes only the changed rows to a new revision directory, and reads take the latest
    revision of each key. Upsert cost therefore scales with the changes, and an interrupted write
    cannot corrupt existing rows. After ``snapshot_every`` upserts, the table is compacted into a
    snapshot. Reads then skip all older directories, which a retention policy may remove.
    """

    location: Location
    key: tuple[str, ...]
    schema: str
    snapshot_every: int = 100

    @classmethod
    def find(cls, location: Location) -> KeyedTable | None:
        """Return the keyed table stored at ``location``, or None if there is none."""
        metadata = (location / _LAYOUT_FILE).read_note()
        return (
            cls(location, tuple(metadata["key"]), metadata["schema"])
            if metadata
            else None
        )

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if nothing has been written.

        Both filters apply at scan time, before deduplication by revision. ``matching`` holds the
        values to look up for a subset of the key columns. ``where`` must not accept an older row
        of a key while rejecting a newer one; predicates on key columns are always safe.
        """
        stored = self._stored_rows()
        value_cols = [
            name for name in stored.columns if name not in (*self.key, _REVISION_COLUMN)
        ]
        output_cols = [
            name
            for name in stored.columns
            if name not in (_REVISION_COLUMN, _TOMBSTONE_COLUMN)
        ]
        if where is not None:
            stored = stored.filter(where)
        if matching is not None:
            candidates = apply_bloom_filter(stored, matching, matching.columns)
            stored = candidates.join(matching, matching.columns, "left_semi")
        latest = stored.groupBy(*self.key).agg(
            max_by(struct(*value_cols), _REVISION_COLUMN).alias("row")
        )
        return (
            latest.select(*self.key, "row.*")
            .filter(~col(_TOMBSTONE_COLUMN))
            .select(*output_cols)
        )

    def upsert(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        revision: int | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the stored rows given in ``delete``.

        Keys must be unique across both inputs. Streaming jobs pass their batch ID as ``revision``
        for idempotency: if it equals the latest stored revision, the replayed batch is skipped.
        """
        folders = self._live_folders()
        latest_revision = int(folders[0].partition("-")[0]) if folders else -1
        if revision is None:
            revision = latest_revision + 1
        elif revision == latest_revision:
            return
        elif revision < latest_revision:
            raise ValueError(
                f"{self.location} is at revision {latest_revision}, past {revision}"
            )
        if not folders:
            (self.location / _LAYOUT_FILE).write_note(
                {"key": self.key, "schema": self.schema}
            )
        changes = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.withColumn(_TOMBSTONE_COLUMN, lit(True))
            )
        self._write(changes, revision, "changes")
        if len(folders) >= self.snapshot_every:
            self._write(
                self.read().withColumn(_TOMBSTONE_COLUMN, lit(False)),
                revision,
                "snapshot",
            )

    def _live_folders(self) -> list[str]:
        """List committed directories, newest first, back to and including the latest snapshot."""
        committed = []
        for name in reversed(self.location.names("[0-9]*")):
            if (self.location / name / "_SUCCESS").exists():
                committed.append(name)
                if "-snapshot-" in name:
                    break
        return committed

    def _stored_rows(self) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromDDL(
            f"{self.schema}, {_TOMBSTONE_COLUMN} boolean, {_REVISION_COLUMN} bigint"
        )
        paths = [str(self.location / name) for name in self._live_folders()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _write(self, rows: DataFrame, revision: int, kind: str) -> None:
        output_dir = self.location / f"{revision:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = rows.withColumn(_REVISION_COLUMN, lit(revision).cast("long")).write
        writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(str(output_dir))
        log.info("Stored %s", output_dir)
