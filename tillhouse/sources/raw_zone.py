"""The raw zone: immutable files under ``<root>/<route>/<feed>/<landing date>/``."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.feeds import Feed, IngestionRoute
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.sources import foreign_files, raw_files
from tillhouse.sources.foreign_files import ERROR_COLUMN, ERROR_SCHEMA
from tillhouse.sources.location import STAGING_PREFIX, Location

log = logging.getLogger(__name__)

_DAY_FOLDER_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")
_RECORDS = "records"
_RECEIPTS = "_receipts"
_ACCEPTED_FILE = "accepted.json"
# By default a file source skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class LandingError(RuntimeError):
    """Raised when the staged record count does not match the expected count."""


@dataclass(frozen=True)
class RawZone:
    """Raw storage that holds batch feeds as CSV with a header and all other feeds as JSON.

    Landing writes a feed's fields in their declared order, followed by ``landed_at``, so that one
    file can hold many deliveries. Each write gets its own subdirectory per date and never
    overwrites existing data. Any other files in a date directory are read by ``foreign_files``.
    """

    root: Location

    def folder(self, feed: Feed) -> Location:
        """Return the parent of the feed's date directories."""
        return self.root / feed.route.value / feed.table

    def days(self, feed: Feed) -> list[date]:
        """List the feed's landing dates in ascending order."""
        names = self.folder(feed).names()
        return [
            date.fromisoformat(name)
            for name in names
            if _DAY_FOLDER_PATTERN.fullmatch(name)
        ]

    def read(
        self, feed: Feed, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read loadable records in an inclusive landing date range, scanning only those dates."""
        records = self.read_with_faults(feed, first_day, last_day)
        return records.filter(foreign_files.is_loadable()).drop(ERROR_COLUMN)

    def read_with_faults(
        self, feed: Feed, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Like ``read``, but include malformed records and the ``fault`` error column."""
        spark = self.root.spark
        feed_dir = self.folder(feed)
        first_day, last_day = first_day or date.min, last_day or date.max
        days = [str(day) for day in self.days(feed) if first_day <= day <= last_day]
        landed_paths, foreign_paths = set(), set()
        for entry in feed_dir.names(f"{{{','.join(days)}}}/[^_.]*") if days else []:
            day, _, name = entry.partition("/")
            paths = (
                landed_paths
                if name.startswith(raw_files.get_landing_prefix(feed))
                else foreign_paths
            )
            paths.add(str(feed_dir / day))
        records = empty_dataframe(spark, feed.delivery_schema)
        if landed_paths:
            records = raw_files.read_landed(spark.read, feed, sorted(landed_paths))
        records = records.withColumn(ERROR_COLUMN, lit(None).cast(ERROR_SCHEMA))
        if foreign_paths:
            read_fn = (
                foreign_files.read_csv
                if feed.route is IngestionRoute.BATCH
                else foreign_files.read_json
            )
            records = records.unionByName(
                read_fn(spark.read, feed, sorted(foreign_paths))
            )
        return records

    def read_stream(self, feed: Feed) -> DataFrame:
        """Stream a JSON feed's records as files arrive, including the ``fault`` error column."""
        spark = self.root.spark
        path_glob = f"{self.folder(feed)}/[0-9]*"
        return union_all(
            read_fn(spark.readStream.options(**_MAX_FILE_AGE_OPTIONS), feed, path_glob)
            for read_fn in (raw_files.read_landed, foreign_files.read_json)
        )

    def land(self, feed: Feed, records: DataFrame) -> None:
        """Append records, partitioned by landing date."""
        self._add(feed, partial(raw_files.write_by_day, records, feed))

    def land_history(self, feed: Feed, records: DataFrame) -> None:
        """Like ``land``, but backfill many days from a stored table. Output is compressed, and the
        shuffle is skipped if the records are already clustered by date."""
        needs_shuffle = not raw_files.is_clustered_by_day(records)
        self._add(
            feed,
            partial(
                raw_files.write_by_day,
                records,
                feed,
                codec="gzip",
                gather=needs_shuffle,
            ),
        )

    def keep_uploads(self, feed: Feed, uploads: DataFrame) -> None:
        """Store a batch feed's uploaded files unchanged, deferring validation to the load."""
        self._add(feed, partial(raw_files.write_uploads, uploads))

    def keep_messages(self, feed: Feed, messages: DataFrame) -> None:
        """Store an event feed's pushed messages unchanged, deferring validation to the load."""
        self._add(feed, partial(raw_files.write_messages, messages))

    def land_once(self, feed: Feed, records: DataFrame, source_col: str) -> int:
        """Idempotently land records from uploads or pulls and return the number written.

        ``source_col`` identifies the upload or pull. Records are staged with one receipt per
        source, and are marked accepted and published only after their count is verified. After an
        interruption, the next call publishes accepted staging directories and ignores the rest.
        """
        spark = self.root.spark
        feed_dir = self.folder(feed)
        for marker_path in feed_dir.names(f"{STAGING_PREFIX}*/{_ACCEPTED_FILE}"):
            self._publish(feed, (feed_dir / marker_path).parent)
        records = self.not_landed(feed, records, source_col)
        expected_count = records.count()
        if expected_count:
            with feed_dir.staging() as staging:
                raw_files.write_by_day(records, feed, str(staging / _RECORDS))
                actual_count = raw_files.count_records(
                    spark, feed, str(staging / _RECORDS)
                )
                if actual_count != expected_count:
                    raise LandingError(
                        f"{feed.name}: wrote {actual_count} of {expected_count} records"
                    )
                records.select(source_col).distinct().write.parquet(
                    str(staging / _RECEIPTS)
                )
                (staging / _ACCEPTED_FILE).write_note({"records": actual_count})
                self._publish(feed, staging)
        log.info("Landed %d records of %s", expected_count, feed.name)
        return expected_count

    def not_landed(self, feed: Feed, df: DataFrame, source_col: str) -> DataFrame:
        """Return rows whose upload or pull has no receipt. Apply to payloads to avoid reparsing."""
        receipts_dir = self.folder(feed) / _RECEIPTS
        if not receipts_dir.names():
            return df
        receipts = self.root.spark.read.schema(df.select(source_col).schema).parquet(
            f"{receipts_dir}/*"
        )
        return df.join(receipts, source_col, "left_anti")

    def _add(self, feed: Feed, write_fn: Callable[[str], None]) -> None:
        with self.folder(feed).staging() as staging:
            write_fn(str(staging / _RECORDS))
            self._publish(feed, staging)

    def _publish(self, feed: Feed, staging: Location) -> None:
        """Move staged directories into place in date order, followed by the receipts."""
        feed_dir = self.folder(feed)
        records_dir = staging / _RECORDS
        existing = set(feed_dir.names())
        for name in records_dir.names("day=*"):
            staged_dir = records_dir / name
            day = name.removeprefix("day=")
            if day in existing:
                for entry in staged_dir.names():
                    (staged_dir / entry).move_to(feed_dir / day / entry)
            else:
                staged_dir.move_to(feed_dir / day)
        if (staging / _RECEIPTS).exists():
            (feed_dir / _RECEIPTS).create_folder()
            (staging / _RECEIPTS).move_to(feed_dir / _RECEIPTS / uuid.uuid4().hex)
