"""Fault-tolerance scenarios that replay an archive with corrupt files and failed writes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from tillhouse.feeds import (
    BATCH_FEEDS,
    EVENT_FEEDS,
    FEEDS,
    LANDED_AT,
    Feed,
    IngestionRoute,
)
from tillhouse.functions.columns import coalesce_zero
from tillhouse.operators.frames import literal_dataframe, union_all
from tillhouse.plans.bronze import bad_records_table, merge_deliveries
from tillhouse.plans.dimensions import DATE_DIMENSION, DIMENSIONS
from tillhouse.plans.facts import FACTS
from tillhouse.plans.lakehouse import BuildError, build_lake, land_archive
from tillhouse.plans.silver import rebuild_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import DEFAULT_CUTOFF, read_messages, read_uploads
from tillhouse.sources.foreign_files import RAGGED
from tillhouse.sources.lake import INGESTED_AT, Lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

_FAILING_TABLES = {("silver", "orders"), ("gold", "fact_sales")}
_RECORD_COUNT_COLUMNS = (
    "offered_records ragged_records rejected_records bronze_rows silver_rows".split()
)


def load_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads and messages as unvalidated raw files and return daily counts per feed.

    Ragged CSV records are loaded and also copied to the bad records table. JSON that is not a
    single complete object is quarantined without being loaded. Bronze and silver counts are read
    from the stored tables.
    """
    lake = Lake(spark)

    def ingest_and_count(feed: Feed) -> DataFrame:
        feed_filter = col("feed") == feed.name
        if feed.route is IngestionRoute.BATCH:
            lake.raw.keep_uploads(
                feed, read_uploads(spark, data_dir).filter(feed_filter)
            )
        else:
            lake.raw.keep_messages(
                feed, read_messages(spark, data_dir).filter(feed_filter)
            )
        records = lake.raw.read_with_faults(feed)
        merge_deliveries(lake, feed, records)
        rebuild_silver(lake, feed)
        one = lit(1)
        is_ragged = col("reason") == RAGGED
        copies = col("copies")
        landed_at = col(INGESTED_AT).alias(LANDED_AT)
        count_dfs = [
            records.select(LANDED_AT, one.alias("offered_records")),
            bad_records_table(lake, feed)
            .read()
            .withColumn("ragged_records", when(is_ragged, copies))
            .withColumn("rejected_records", when(~is_ragged, copies)),
            lake.bronze(feed).read().select(landed_at, one.alias("bronze_rows")),
            lake.silver(feed).read().select(landed_at, one.alias("silver_rows")),
        ]
        return union_all(count_dfs).withColumn("feed", lit(feed.name))

    return (
        union_all(run_in_parallel(spark, ingest_and_count, BATCH_FEEDS + EVENT_FEEDS))
        .groupBy("feed", to_date(LANDED_AT).alias("landing_date"))
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in _RECORD_COUNT_COLUMNS)
        )
    )


class _FailingTable(Table):
    """A table that simulates a write failure after writing about half of the rows."""

    def _write(
        self, rows: DataFrame, target: Location, mode: str, **options: str
    ) -> int:
        row_count = super()._write(
            rows.filter(F.hash("*") % 2 == 0), target, mode, **options
        )
        raise OSError(
            f"The drill broke off writing {self.location} after {row_count} rows"
        )


class _FailingLake(Lake):
    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        table = super().table(layer, name, partition_by)
        return (
            _FailingTable(**vars(table)) if (layer, name) in _FAILING_TABLES else table
        )


def rebuild_after_failed_write(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    file_format: str = "orc",
) -> DataFrame:
    """Return silver and gold row counts after an initial run, a failed run and a retry.

    The first run loads the days before the cutoff. The second loads the rest, but fails partway
    through writing silver orders and the sales fact. The third ingests no new data. A table is
    ``stale`` if its run reported it as failed or blocked by an upstream failure.
    """
    lake = Lake(spark, file_format=file_format)
    land_archive(spark, data_dir, lake.raw)
    tables = {f"silver_{feed.table}": lake.silver(feed) for feed in FEEDS}
    for name in (DATE_DIMENSION, *(spec.name for spec in (*DIMENSIONS, *FACTS))):
        tables[name] = lake.gold(name)
    runs = [
        (Lake, {"last_day": cutoff - timedelta(days=1)}),
        (_FailingLake, {"first_day": cutoff}),
        (Lake, {"skip": ["bronze_*"]}),
    ]
    rows = []
    for run_number, (lake_cls, scope) in enumerate(runs, start=1):
        run_at = lake.run_at + timedelta(seconds=run_number)
        stale_tables = []
        try:
            build_lake(lake_cls(spark, str(lake.root), run_at, file_format), **scope)
        except BuildError as error:
            if lake_cls is Lake:
                raise
            log.warning("Run %d: %s", run_number, error)
            stale_tables = [*error.failed, *error.blocked]
        row_counts = run_in_parallel(
            spark, lambda table: table.read().count(), tables.values()
        )
        for name, row_count in zip(tables, row_counts, strict=True):
            rows.append((run_number, name, row_count, name in stale_tables))
    schema = "run_number int, table_name string, row_count bigint, stale boolean"
    return literal_dataframe(spark, schema, rows)
