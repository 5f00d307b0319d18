"""Data lake layout: one root, with a directory per layer and a subdirectory per table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.feeds import Feed
from tillhouse.functions.dates import as_utc
from tillhouse.session import new_checkpoint_path
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.location import Location
from tillhouse.sources.raw_zone import RawZone
from tillhouse.sources.table import Table

INGESTED_AT = "_ingested_at"
INGESTION_DATE = "_ingestion_date"
UPDATED_AT = "_updated_at"
FILE_FORMATS = ("parquet", "orc")

_FORMAT_FILE = "_format.json"
_LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Access to a data lake for a single pipeline run.

    If ``root`` is omitted, a new, empty lake under the checkpoint directory is used. ``run_at`` is
    the audit timestamp for the run's writes; it defaults to now, and naive values are read as UTC.
    ``file_format`` is needed only to create a lake in a format other than Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_at: datetime | None = None,
        file_format: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location.of(spark, root or new_checkpoint_path(spark, "lake"))
        self.run_at = as_utc(run_at or datetime.now(timezone.utc))
        self._chosen_format = file_format

    @cached_property
    def file_format(self) -> str:
        """The file format of the lake's bronze, silver and gold tables."""
        stored_format = (self.root / _FORMAT_FILE).read_note()
        if stored_format and self._chosen_format not in (None, stored_format):
            raise ValueError(
                f"{self.root} holds {stored_format} tables, not {self._chosen_format}"
            )
        return stored_format or self._chosen_format or "parquet"

    def note_format(self) -> None:
        """Save the file format in the lake's metadata so later runs and readers can detect it."""
        metadata_file = self.root / _FORMAT_FILE
        if metadata_file.read_note() != self.file_format:
            if self.file_format != "parquet" and self.root.names(
                "bronze/*/*/*.parquet"
            ):
                raise ValueError(
                    f"{self.root} holds parquet tables, not {self.file_format}"
                )
            metadata_file.write_note(self.file_format)

    @property
    def run_name(self) -> str:
        """The run timestamp as a directory name that sorts chronologically."""
        return f"{self.run_at.astimezone(timezone.utc):%Y%m%dT%H%M%S.%fZ}"

    @property
    def raw(self) -> RawZone:
        """The raw zone at its default location, ``<root>/raw``."""
        return RawZone(self.root / "raw")

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the table at ``<root>/<layer>/<name>``. Non-medallion layers use Parquet."""
        file_format = self.file_format if layer in _LAYERS else "parquet"
        return Table(self.root / layer / name, tuple(partition_by), file_format)

    def bronze(self, feed: Feed) -> Table:
        """Return the feed's append-only bronze table of raw strings."""
        return self.table("bronze", feed.table, [INGESTION_DATE])

    def silver(self, feed: Feed) -> Table:
        """Return the feed's cleaned and typed silver table."""
        return self.table("silver", feed.table, [INGESTION_DATE])

    def gold(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a gold table for analytics: a dimension, fact or materialized report."""
        return self.table("gold", name, partition_by)

    def current(self, name: str, key_cols: Sequence[str], schema: str) -> KeyedTable:
        """Return a current-state table maintained by upserts."""
        return KeyedTable(self.root / "current" / name, tuple(key_cols), schema)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Set the ``_updated_at`` audit column to this run's timestamp."""
        return df.withColumn(UPDATED_AT, lit(self.run_at))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table``, adding ``_updated_at``, and read it back without that column."""
        table.replace(self.stamped(df))
        return table.read().drop(UPDATED_AT)
