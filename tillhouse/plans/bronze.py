"""Bronze layer: one append-only table per feed, with first-write-wins semantics per key.

Source fields are stored as strings, exactly as delivered. Deduplication keeps the record that
landed earliest; ties go to the smallest field values in column order, so the result never depends
on input partitioning. A row with a null in its key never matches another and is always kept.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse import feeds
from tillhouse.feeds import LANDED_AT, Feed, FieldType
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.parsing import read_date
from tillhouse.operators.dedupe import (
    DIGEST,
    first_per_key,
    first_per_key_except,
    find_duplicate_digests,
)
from tillhouse.operators.frames import is_large
from tillhouse.operators.joins import (
    BLOOM_FILTER_CAPACITY,
    fits_a_broadcast,
    find_new_rows,
    apply_bloom_filter,
)
from tillhouse.sources.archive import read_deliveries
from tillhouse.sources.foreign_files import ERROR_COLUMN, ERROR_SCHEMA, is_loadable
from tillhouse.sources.lake import INGESTED_AT, INGESTION_DATE, Lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

LOAD_ID = "_load_id"

_LAST_LOAD_FILE = "_last_load.json"
_BAD_RECORDS_SCHEMA = (
    f"file string, reason string, record string, {LANDED_AT} timestamp, copies bigint"
)


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one load. ``landed_until`` is the input's latest landing time, as a UTC string.

    ``offered_rows`` includes ragged records but excludes rejected ones.
    """

    load_id: str
    offered_rows: int
    inserted_rows: int
    stored_rows: int
    landed_until: str | None
    ragged_records: int = 0
    rejected_records: int = 0


def bronze_schema(feed: Feed) -> StructType:
    """Return the schema of the feed's bronze table."""
    schema = feed.record_schema.add(INGESTED_AT, "timestamp").add(
        INGESTION_DATE, "date"
    )
    return schema.add(LOAD_ID, "string")


def normalised_key_fields(feed: Feed) -> dict[str, Column]:
    """Return a string expression per key field, normalising dates so their formats match."""
    key_exprs = {name: col(name) for name in feed.key}
    for name, raw_value in key_exprs.items():
        if feed.field(name).kind is FieldType.DATE:
            # Strings no longer than a plain date are used as is, valid or not, and skip parsing.
            parsed_date = when(length(raw_value) > len("yyyy-MM-dd"), read_date(name))
            key_exprs[name] = coalesce(parsed_date.cast("string"), raw_value)
    return key_exprs


def deduplicate_deliveries(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest record for each key, dropping rows with a null key field."""
    keyed = deliveries.filter(all_not_null(*feed.key))
    return first_per_key(
        keyed, list(normalised_key_fields(feed).values()), [LANDED_AT, *feed.columns]
    )


def with_audit_columns(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Select the source fields, followed by the landing timestamp and date as audit columns."""
    return deliveries.select(
        *feed.columns,
        col(LANDED_AT).alias(INGESTED_AT),
        to_date(LANDED_AT).alias(INGESTION_DATE),
    )


def load_log_dir(lake: Lake, feed: Feed) -> Location:
    """Return the directory that holds a JSON log entry for each completed load of the feed."""
    return lake.root / "loads" / feed.table


def bad_records_table(lake: Lake, feed: Feed) -> Table:
    """Return the table of ragged and rejected raw records and their occurrence counts."""
    table = lake.table("rejects", f"damaged_{feed.table}")
    table.declare(StructType.fromDDL(_BAD_RECORDS_SCHEMA))
    return table


def read_last_load(table: Table) -> tuple[str | None, int | None]:
    """Return the id of the last load started, and the table's row count if that load completed."""
    load_id, row_count = (table.location / _LAST_LOAD_FILE).read_note() or (None, None)
    return load_id, row_count


def key_columns(feed: Feed) -> dict[str, Column]:
    """Return ``normalised_key_fields`` under names that do not collide with any feed's columns."""
    return {f"_key_{name}": expr for name, expr in normalised_key_fields(feed).items()}


def merge_deliveries(
    lake: Lake,
    feed: Feed,
    deliveries: DataFrame,
    load_id: str | None = None,
    dedupe: bool = True,
    new_keys: DataFrame | None = None,
    from_raw_zone: bool = False,
) -> LoadResult:
    """Insert rows with new or null keys into bronze, creating the table if needed.

    Loading keyed rows is idempotent. Stored rows carry their ``load_id``, so retrying a load with
    the same id, even after a partial write, does not duplicate null-key rows either.
    With ``dedupe`` off, all records for a new key are inserted, not only the first.

    Records with a ``fault`` are written once to ``bad_records_table``. On the first attempt at a
    load, a caller can pass ``new_keys``, in ``key_columns`` form, to skip reading bronze entirely.

    Deliveries ``from_raw_zone`` are partitioned by day and can be re-read. For large batches, the
    keys are scanned first, and only rows with duplicate keys are shuffled.
    """
    load_id = load_id or uuid.uuid4().hex
    table = lake.bronze(feed)
    table.declare(bronze_schema(feed))
    if ERROR_COLUMN not in deliveries.columns:
        deliveries = deliveries.withColumn(ERROR_COLUMN, lit(None).cast(ERROR_SCHEMA))
    merge = _BronzeMerge(
        lake, feed, load_id, dedupe, from_raw_zone and new_keys is None
    )
    if table.has_files():
        # Cache the batch: parsing raw files is expensive, and a merge reads it several times.
        try:
            result = merge.into_stored(deliveries.persist(), new_keys)
        finally:
            deliveries.unpersist()
    else:
        result = merge.into_empty(deliveries)
    (load_log_dir(lake, feed) / f"{uuid.uuid4().hex}.json").write_note(asdict(result))
    log.info("Loaded %s: %s", feed.name, result)
    return result


@dataclass(frozen=True)
class _BronzeMerge:
    """An insert-only merge of one batch into bronze. Records must have a ``fault`` column."""

    lake: Lake
    feed: Feed
    load_id: str
    dedupe: bool
    sifts: bool

    def into_empty(self, records: DataFrame) -> LoadResult:
        """Run the initial load without caching, since it may hold the feed's entire history."""
        observation = Observation()
        observed = records.observe(observation, *_batch_metrics())
        with self._sifted(records, observed) as (candidates, unique_rows):
            written, row_count = self._append(self._rows(candidates), unique_rows)
        # Spark drops the observation along with a stage that turns out to be empty.
        metrics = (
            observation.get
            if written
            else records.agg(*_batch_metrics()).first().asDict()
        )
        return self._finish(records, metrics, written, row_count)

    def into_stored(self, records: DataFrame, new_keys: DataFrame | None) -> LoadResult:
        metrics = records.agg(*_batch_metrics()).first().asDict()
        with self._sifted(records, records) as (candidates, unique_rows):
            new_rows, already_inserted = self._missing(candidates, new_keys, metrics)
            written, row_count = self._append(new_rows, unique_rows)
        return self._finish(records, metrics, already_inserted + written, row_count)

    @contextmanager
    def _sifted(
        self, records: DataFrame, observed: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Yield the records that need a duplicate check, and bronze rows for those with a unique
        key (None if the batch is not split). Together they scan ``observed`` once."""
        if not (self.sifts and is_large(records)):
            yield observed, None
            return
        table = self.lake.bronze(self.feed)
        key = key_columns(self.feed)
        has_key = all_not_null(*self.feed.key)
        keys = records.filter(is_loadable() & has_key).withColumns(key).select(*key)
        if table.has_files():
            existing_keys = table.read().withColumns(key).select(*key)
            keys = keys.unionByName(apply_bloom_filter(existing_keys, keys, list(key)))
        duplicate_digests = find_duplicate_digests(keys, list(key)).persist()

        def filter_records(df: DataFrame, condition: Column) -> DataFrame:
            hash_match = xxhash64(*key.values()) == col(DIGEST)
            joined = df.filter(is_loadable()).join(
                broadcast(duplicate_digests), hash_match, "left"
            )
            return joined.filter(condition).drop(DIGEST)

        try:
            if fits_a_broadcast(duplicate_digests):
                is_unique = has_key & col(DIGEST).isNull()
                unique_rows = with_audit_columns(
                    filter_records(observed, is_unique), self.feed
                )
                yield filter_records(records, ~is_unique), unique_rows
            else:
                yield observed, None
        finally:
            duplicate_digests.unpersist()

    def _missing(
        self, records: DataFrame, new_keys: DataFrame | None, metrics: dict
    ) -> tuple[DataFrame, int]:
        """Return the rows not yet in bronze and the number inserted by a previous attempt."""
        key = key_columns(self.feed)
        has_key = all_not_null(*self.feed.key)
        keyed = self._rows(records.filter(has_key)).withColumns(key)
        keyless = with_audit_columns(
            records.filter(is_loadable() & ~has_key), self.feed
        )
        already_inserted = 0
        if new_keys is not None:
            keyed = keyed.join(new_keys, list(key), "left_semi")
        else:
            existing = self.lake.bronze(self.feed).read().withColumns(key)
            if metrics["offered"] <= BLOOM_FILTER_CAPACITY:
                keyed = find_new_rows(
                    keyed, existing, list(key), batch_keys=records.withColumns(key)
                )
            else:
                keyed = keyed.join(existing, list(key), "left_anti")
            is_recent = col(INGESTION_DATE) >= lit(metrics["first_day"]).cast("date")
            prior_attempt = existing.filter(is_recent & (col(LOAD_ID) == self.load_id))
            if already_inserted := prior_attempt.count():
                keyless = keyless.exceptAll(
                    prior_attempt.filter(~has_key).select(keyless.columns)
                )
        return keyed.select(keyless.columns).unionByName(keyless), already_inserted

    def _rows(self, records: DataFrame) -> DataFrame:
        """Build bronze rows in one scan, deduplicating if enabled and keeping all null-key rows."""
        df, feed = records.filter(is_loadable()), self.feed
        if self.dedupe:
            key = list(normalised_key_fields(feed).values())
            order = [LANDED_AT, *feed.columns]
            df = first_per_key_except(df, key, order, exempt=~all_not_null(*feed.key))
        return with_audit_columns(df, feed)

    def _append(self, df: DataFrame, unique_rows: DataFrame | None) -> tuple[int, int]:
        """Append to bronze and return the number of rows written and the table's new row count."""
        table = self.lake.bronze(self.feed)
        if unique_rows is not None:
            df = unique_rows.unionByName(df.hint("rebalance", INGESTION_DATE))
            table = replace(table, gathers_partitions=False)
        state_file = table.location / _LAST_LOAD_FILE
        row_count = read_last_load(table)[1]
        if row_count is None:
            row_count = table.read().count() if table.has_files() else 0
        state_file.write_note([self.load_id, None])
        written = table.append(df.withColumn(LOAD_ID, lit(self.load_id)))
        state_file.write_note([self.load_id, row_count + written])
        return written, row_count + written

    def _finish(
        self, records: DataFrame, metrics: dict, inserted: int, row_count: int
    ) -> LoadResult:
        ragged = metrics["ragged"]
        rejected = metrics["rejected"]
        if ragged or rejected:
            errors = records.filter(col(ERROR_COLUMN).isNotNull()).select(
                f"{ERROR_COLUMN}.*", LANDED_AT
            )
            error_counts = errors.groupBy(*errors.columns).agg(
                count("*").alias("copies")
            )
            bad_records_table(self.lake, self.feed).insert_new(
                error_counts, errors.columns
            )
        input_count = metrics["offered"]
        watermark = metrics["landed_until"]
        return LoadResult(
            self.load_id, input_count, inserted, row_count, watermark, ragged, rejected
        )


def _batch_metrics() -> list[Column]:
    return [
        count_if(is_loadable()).alias("offered"),
        count_if(is_loadable() & col(ERROR_COLUMN).isNotNull()).alias("ragged"),
        count_if(~is_loadable()).alias("rejected"),
        to_date(F.min(LANDED_AT)).cast("string").alias("first_day"),
        F.max(LANDED_AT).cast("string").alias("landed_until"),
    ]


def load_day(lake: Lake, feed: Feed, day: date) -> DataFrame:
    """Load one day's raw partition into bronze and return the inserted rows.

    Existing rows are never updated, even if the day has an earlier record with the same key.
    """
    result = merge_deliveries(
        lake, feed, lake.raw.read_with_faults(feed, day, day), f"day-{day}"
    )
    is_inserted = (col(INGESTION_DATE) == day) & (col(LOAD_ID) == result.load_id)
    return lake.bronze(feed).read().filter(is_inserted).drop(LOAD_ID)


def backfill_feed_day(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = feeds.ORDER_EVENTS,
    day: date = date(2025, 11, 29),
) -> DataFrame:
    """Backfill one day into a bronze table holding all other days and return the inserted rows."""
    lake = Lake(spark)
    deliveries = read_deliveries(spark, data_dir, feed)
    is_backfill_day = to_date(LANDED_AT) == day
    merge_deliveries(lake, feed, deliveries.filter(~is_backfill_day))
    lake.raw.land(feed, deliveries.filter(is_backfill_day))
    return load_day(lake, feed, day).drop(INGESTION_DATE)


def ingest_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Land an archived feed as raw files in a new lake, load them and return the bronze table."""
    lake = Lake(spark)
    lake.raw.land(feed, read_deliveries(spark, data_dir, feed))
    merge_deliveries(lake, feed, lake.raw.read_with_faults(feed))
    return lake.bronze(feed).read().drop(LOAD_ID)


def bronze_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sale lines from daily CSV files, one per ``transaction_id``."""
    return ingest_archive(spark, data_dir, feeds.SALES)


def bronze_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers from daily CSV files, keeping the first record for each."""
    return ingest_archive(spark, data_dir, feeds.CUSTOMERS)


def bronze_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest products from daily CSV files; later price changes are ignored."""
    return ingest_archive(spark, data_dir, feeds.PRODUCTS)


def bronze_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventory snapshots from daily CSV files, one per product, store and day."""
    return ingest_archive(spark, data_dir, feeds.INVENTORY)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest online orders from hourly JSON extracts; later status changes are ignored."""
    return ingest_archive(spark, data_dir, feeds.ORDERS)


def bronze_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest marketing campaigns from hourly JSON extracts, keeping the first record for each."""
    return ingest_archive(spark, data_dir, feeds.CAMPAIGNS)


def bronze_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest online order events from JSON extracts, including all late-arriving events."""
    return ingest_archive(spark, data_dir, feeds.ORDER_EVENTS)


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest web and app events from JSON extracts, including all late-arriving events."""
    return ingest_archive(spark, data_dir, feeds.CLICKS)


def bronze_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest door sensor events from JSON extracts, including all late-arriving events."""
    return ingest_archive(spark, data_dir, feeds.FOOTFALL)
