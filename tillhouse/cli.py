"""The command line, which a scheduler calls: land payloads, build the lake, stream and query it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, ORDERS, PRODUCTS, Feed, IngestionRoute
from tillhouse.jobs import JOBS
from tillhouse.plans.changes import merge_product_history, upsert_orders
from tillhouse.plans.lakehouse import build_lakehouse, land_archive
from tillhouse.plans.pulls import land_pulls
from tillhouse.plans.serving import register_current_views, register_gold_views
from tillhouse.plans.uploads import land_uploads
from tillhouse.session import LOCAL_MODE_LAUNCH_CONF, build_session, run_in_parallel
from tillhouse.sources.archive import read_responses, read_uploads
from tillhouse.sources.lake import FILE_FORMATS, Lake
from tillhouse.streaming.catalog import STREAMS
from tillhouse.streaming.runner import DEFAULT_TRIGGER_INTERVAL


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if spark is None:
        spark = (
            build_session("local[*]", LOCAL_MODE_LAUNCH_CONF)
            if args.local
            else build_session()
        )
    return args.command(spark, args)


def _list_jobs() -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    if args.lake and "lake_root" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} does not write to a lake of your choice; use --output"
        )
    _write_or_show(
        job(spark, args.data, **({"lake_root": args.lake} if args.lake else {})), args
    )


def _land_data(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)

    def land_payloads(feed: Feed) -> None:
        if feed.route is IngestionRoute.BATCH:
            uploads_df = read_uploads(spark, args.data)
            land_uploads(lake, feed, lake.raw.not_landed(feed, uploads_df, "file_id"))
        else:
            responses_df = read_responses(spark, args.data)
            land_pulls(lake, feed, lake.raw.not_landed(feed, responses_df, "pull_id"))

    if args.source == "feeds":
        land_archive(spark, args.data, lake.raw)
    else:
        run_in_parallel(
            spark,
            land_payloads,
            [f for f in FEEDS if f.route is IngestionRoute(args.source)],
        )


def _build_lakehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = build_lakehouse(
        spark,
        args.raw or str(Lake(spark, args.lake).raw.root),
        args.lake,
        args.run_at,
        args.format,
        first_day=args.first_day,
        last_day=args.last_day,
        incremental=args.incremental,
        only=args.only,
        skip=args.skip,
    )
    print(json.dumps(counts, indent=2, sort_keys=True))


def _track_product_history(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    upsert_orders(lake, lake.raw.read(ORDERS, args.first_day, args.last_day))
    merge_product_history(lake, lake.raw.read(PRODUCTS, args.first_day, args.last_day))


def _run_streams(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    for name in args.streams:
        query = STREAMS[name](
            lake, None if args.catch_up else timedelta(seconds=args.interval)
        )
        if args.catch_up:
            query.awaitTermination()
    if not args.catch_up:
        spark.streams.awaitAnyTermination()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    register_gold_views(lake)
    register_current_views(lake)
    _write_or_show(spark.sql(args.query), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(required=True)

    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument("--lake", required=True, help="the lake's root folder")
    date_range_options = argparse.ArgumentParser(add_help=False, parents=[lake_options])
    date_range_options.add_argument(
        "--first-day", type=date.fromisoformat, help="first landing day to load"
    )
    date_range_options.add_argument(
        "--last-day", type=date.fromisoformat, help="last landing day to load"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_options], help="run a ready-made job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="an archive, or a lake that has been built"
    )
    run_parser.add_argument(
        "--lake", help="where to store tables and models; default: a new lake"
    )
    run_parser.set_defaults(command=_run_job)

    land_parser = subparsers.add_parser(
        "land", parents=[lake_options], help="put deliveries in the raw zone"
    )
    land_parser.add_argument(
        "source",
        choices=[*(route.value for route in IngestionRoute), "feeds"],
        help="the uploads or responses of one route, or the archive's nine feed tables",
    )
    land_parser.add_argument("--data", required=True, help="the archive")
    land_parser.set_defaults(command=_land_data)

    build_parser = subparsers.add_parser(
        "build", parents=[date_range_options], help="build bronze, silver and gold"
    )
    build_parser.add_argument("--raw", help="the raw zone; default: <lake>/raw")
    build_parser.add_argument(
        "--run-at", type=datetime.fromisoformat, help="repeat it to resume a run"
    )
    build_parser.add_argument(
        "--format", choices=FILE_FORMATS, help="table format of a new lake"
    )
    build_parser.add_argument(
        "--incremental", action="store_true", help="rewrite only what changed"
    )
    build_parser.add_argument(
        "--only", nargs="+", default=["*"], help="tables to build, such as 'fact_*'"
    )
    build_parser.add_argument(
        "--skip", nargs="+", default=[], help="tables to leave as they are"
    )
    build_parser.set_defaults(command=_build_lakehouse)

    track_parser = subparsers.add_parser(
        "track", parents=[date_range_options], help="follow order and price changes"
    )
    track_parser.set_defaults(command=_track_product_history)

    stream_parser = subparsers.add_parser(
        "stream", parents=[lake_options], help="start or resume streams"
    )
    stream_parser.add_argument("streams", nargs="+", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_TRIGGER_INTERVAL.seconds,
        help="seconds",
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="run each until caught up, in turn"
    )
    stream_parser.set_defaults(command=_run_streams)

    sql_parser = subparsers.add_parser(
        "sql", parents=[lake_options, output_options], help="query the lake in SQL"
    )
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_run_sql)
    return parser
