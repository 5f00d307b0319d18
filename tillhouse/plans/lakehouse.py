"""Orchestrate a lakehouse run from raw files to nine bronze, nine silver and ten gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import BATCH_FEEDS, FEEDS, Feed
from tillhouse.operators.frames import literal_dataframe
from tillhouse.plans.bronze import merge_deliveries
from tillhouse.plans.dimensions import DATE_DIMENSION, DIMENSIONS, Dimension, calendar
from tillhouse.plans.facts import FACTS, Fact
from tillhouse.plans.refresh import rebuild_fact, refresh_fact
from tillhouse.plans.silver import rebuild_silver, refresh_silver
from tillhouse.session import run_when_ready, run_in_parallel, with_defaults
from tillhouse.sources.archive import DEFAULT_CUTOFF, read_deliveries
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location
from tillhouse.sources.raw_zone import RawZone

log = logging.getLogger(__name__)

# Metrics recorded for each completed table: "stored_rows", and for bronze also "offered_rows",
# "inserted_rows", "ragged_records" and "rejected_records".
Counts = dict[str, int]

# Keep input partitions small: each task sorts its rows by day, and archived text expands to about
# ten times its stored size in memory.
_LANDING_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "32m"}


class BuildError(RuntimeError):
    """Raised when tables fail to build. All tables that do not depend on them are still built."""

    def __init__(self, failed: dict[str, Exception], blocked: list[str]) -> None:
        super().__init__(
            f"Failed: {', '.join(failed)}. Blocked: {', '.join(blocked) or 'none'}."
        )
        self.failed = failed
        self.blocked = blocked


def build_lakehouse(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    run_at: datetime | None = None,
    file_format: str | None = None,
    **scope: Any,
) -> dict[str, Counts]:
    """Run ``build_lake`` on the given paths. ``file_format`` sets a new lake's storage format."""
    lake = Lake(spark, lake_root, run_at, file_format)
    return build_lake(lake, RawZone(Location.of(spark, raw_root)), **scope)


def build_lake(
    lake: Lake,
    raw: RawZone | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    incremental: bool = False,
    only: Collection[str] = ("*",),
    skip: Collection[str] = (),
) -> dict[str, Counts]:
    """Load raw files into bronze, update silver and gold, and return each table's counts.

    ``first_day`` and ``last_day`` set the inclusive range of landing dates to load. Ranges of
    successive runs may overlap, in which case only rows without a key are inserted again.

    By default silver and gold are overwritten. An ``incremental`` run rewrites only the partitions
    that changed, and preserves existing dimension keys.

    ``only`` and ``skip`` filter tables by name or by a glob pattern such as ``fact_*``. Unselected
    tables are used as currently stored.

    The lake's ``run_at`` identifies the run and must not precede that of an earlier run. Each
    completed table is checkpointed under it, so retrying a failed or interrupted run with the same
    timestamp builds only the remaining tables. A table starts as soon as its dependencies complete.
    """

    def is_selected(table: str) -> bool:
        matches = partial(fnmatchcase, table)
        return any(map(matches, only)) and not any(map(matches, skip))

    builder = _LakeBuilder(raw or lake.raw, lake, first_day, last_day, incremental)
    steps = [step for step in builder.steps() if is_selected(step.table)]
    if not steps:
        raise ValueError(f"No table matches {list(only)} and not {list(skip)}")
    lake.note_format()
    return _execute_steps(lake, steps)


@dataclass(frozen=True)
class _Step:
    table: str
    build: Callable[[], Counts]
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class _LakeBuilder:
    """Table builders for a single run. Each layer reads the previous layer's stored tables."""

    raw: RawZone
    lake: Lake
    first_day: date | None
    last_day: date | None
    incremental: bool

    def steps(self) -> list[_Step]:
        """Return the build steps for all tables in dependency order."""
        bronze = [
            _Step(_bronze_name(feed), partial(self.bronze, feed)) for feed in FEEDS
        ]
        silver = [
            _Step(_silver_name(feed), partial(self.silver, feed), (_bronze_name(feed),))
            for feed in FEEDS
        ]
        dimensions = [
            _Step(dim.name, partial(self.dimension, dim), (_silver_name(dim.feed),))
            for dim in DIMENSIONS
        ]
        facts = [
            _Step(
                fact.name,
                partial(self.fact, fact),
                (
                    _silver_name(fact.feed),
                    *(dimension.name for dimension in fact.dimensions),
                ),
            )
            for fact in FACTS
        ]
        return [
            *bronze,
            *silver,
            *dimensions,
            _Step(DATE_DIMENSION, self.calendar),
            *facts,
        ]

    def bronze(self, feed: Feed) -> Counts:
        if not self.raw.root.exists():
            raise FileNotFoundError(f"There is no raw zone at {self.raw.root}")
        raw_df = self.raw.read_with_faults(feed, self.first_day, self.last_day)
        load_id = f"run-{self.lake.run_name}"
        result = merge_deliveries(self.lake, feed, raw_df, load_id, from_raw_zone=True)
        return {
            "offered_rows": result.offered_rows,
            "inserted_rows": result.inserted_rows,
            "stored_rows": result.stored_rows,
            "ragged_records": result.ragged_records,
            "rejected_records": result.rejected_records,
        }

    def silver(self, feed: Feed) -> Counts:
        update = refresh_silver if self.incremental else rebuild_silver
        return {"stored_rows": update(self.lake, feed)}

    def dimension(self, dimension: Dimension) -> Counts:
        update = dimension.extend if self.incremental else dimension.rebuild
        return {
            "stored_rows": update(self.lake, self.lake.silver(dimension.feed).read())
        }

    def calendar(self) -> Counts:
        return {
            "stored_rows": self.lake.gold(DATE_DIMENSION).replace(
                calendar(self.lake.spark)
            )
        }

    def fact(self, fact: Fact) -> Counts:
        update = refresh_fact if self.incremental else rebuild_fact
        return {
            "stored_rows": update(self.lake, fact, self.lake.silver(fact.feed).read())
        }


def _execute_steps(lake: Lake, steps: list[_Step]) -> dict[str, Counts]:
    run_log = _open_run_log(lake)
    counts = {step.table: (run_log / step.table).read_note() for step in steps}
    failed: dict[str, Exception] = {}

    def is_pending(table: str) -> bool:
        return table in counts and counts[table] is None

    def run_step(step: _Step) -> None:
        try:
            step_counts = step.build()
            (run_log / step.table).write_note(step_counts)
            counts[step.table] = step_counts
        except Exception as error:
            log.exception("Building %s failed", step.table)
            failed[step.table] = error

    pending = [step for step in steps if is_pending(step.table)]
    run_when_ready(
        lake.spark, run_step, pending, lambda step: not any(map(is_pending, step.needs))
    )
    if failed:
        blocked = [
            table for table in counts if is_pending(table) and table not in failed
        ]
        raise BuildError(failed, blocked) from next(iter(failed.values()))
    return counts


def _open_run_log(lake: Lake) -> Location:
    """Return the directory where this run records its completed tables."""
    runs_dir = lake.root / "runs"
    run_name = lake.run_name
    latest_run = max(runs_dir.names(), default=run_name)
    if latest_run > run_name:
        raise ValueError(
            f"Run {run_name} would precede run {latest_run}, which has already begun"
        )
    return runs_dir / run_name


def _bronze_name(feed: Feed) -> str:
    return f"bronze_{feed.table}"


def _silver_name(feed: Feed) -> str:
    return f"silver_{feed.table}"


def land_archive(spark: SparkSession, data_dir: str, raw: RawZone) -> None:
    """Write all nine feeds of an archive into a raw zone."""

    def land_feed(feed: Feed) -> None:
        raw.land_history(feed, read_deliveries(spark, data_dir, feed))

    with with_defaults(spark, _LANDING_DEFAULTS):
        run_in_parallel(spark, land_feed, FEEDS)


def table_counts(spark: SparkSession, finished: dict[str, Counts]) -> DataFrame:
    """Return a complete run's row counts per layer and table, including the raw input."""
    rows = [
        ("raw", feed.name, finished[_bronze_name(feed)]["offered_rows"])
        for feed in FEEDS
    ]
    for table, counts in sorted(finished.items()):
        prefix = table.partition("_")[0]
        layer = prefix if prefix in ("bronze", "silver") else "gold"
        rows.append((layer, table, counts["stored_rows"]))
    return literal_dataframe(
        spark, "layer string, table_name string, row_count bigint", rows
    )


def lakehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land an archive as raw files, build a new lake from them and return row counts per table."""
    lake = Lake(spark)
    land_archive(spark, data_dir, lake.raw)
    return table_counts(
        spark, build_lakehouse(spark, str(lake.raw.root), str(lake.root))
    )


def lakehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    overlap_days: int = 7,
) -> DataFrame:
    """Load an archive in two overlapping runs and return row counts per run and feed.

    The first run loads the days before the cutoff. The second starts ``overlap_days`` before the
    cutoff, stops after the batch feeds' bronze and silver tables, and is then resumed.
    """
    lake = Lake(spark)
    land_archive(spark, data_dir, lake.raw)
    run = partial(
        build_lakehouse, spark, str(lake.raw.root), str(lake.root), incremental=True
    )
    first_counts = run(lake.run_at, last_day=cutoff - timedelta(days=1))
    run_second_load = partial(
        run,
        lake.run_at + timedelta(seconds=1),
        first_day=cutoff - timedelta(days=overlap_days),
    )
    run_second_load(
        only=[fn(feed) for feed in BATCH_FEEDS for fn in (_bronze_name, _silver_name)]
    )
    second_counts = run_second_load()
    rows = [
        (
            run_number,
            feed.name,
            counts[_bronze_name(feed)]["offered_rows"],
            counts[_bronze_name(feed)]["inserted_rows"],
            counts[_bronze_name(feed)]["stored_rows"],
            counts[_silver_name(feed)]["stored_rows"],
        )
        for run_number, counts in enumerate((first_counts, second_counts), start=1)
        for feed in FEEDS
    ]
    schema = (
        "run_number int, feed string, offered_rows bigint, inserted_rows bigint, "
        "bronze_rows bigint, silver_rows bigint"
    )
    return literal_dataframe(spark, schema, rows)
