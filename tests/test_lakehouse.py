"""End-to-end CLI tests covering failures, restarts, reruns and serving."""

import json
import shutil
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    local_path,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse.cli import main
from tillhouse.feeds import EVENT_FEEDS, FEEDS, ORDERS, PRODUCTS
from tillhouse.jobs import JOBS
from tillhouse.plans import lakehouse, serving, silver
from tillhouse.plans.facts import FACTS
from tillhouse.sources.lake import Lake

FIRST_RUN = "2026-04-01T07:00"
SECOND_RUN = "2026-04-02T07:00"


def command(spark, lake, *args):
    main([*args, "--lake", str(lake.root)], spark)


@pytest.fixture(scope="module")
def built(spark, archives, tmp_path_factory):
    """Build a lake by failing the first run on one table, resuming it, then running again."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    command(spark, lake, "land", "feeds", "--data", archives["awkward"])

    def fail_on_products(lake, feed):
        if feed is PRODUCTS:
            raise OSError("disk full")
        return silver.rebuild_silver(lake, feed)

    with patch.object(lakehouse, "rebuild_silver", fail_on_products):
        with pytest.raises(lakehouse.BuildError) as exc_info:
            command(spark, lake, "build", "--run-at", FIRST_RUN)
    files_after_failure = list_data_files(lake.root)
    command(spark, lake, "build", "--run-at", FIRST_RUN)
    files_after_restart = list_data_files(lake.root)
    command(spark, lake, "build", "--run-at", SECOND_RUN)
    return lake, exc_info.value, files_after_failure, files_after_restart


def test_failed_table_blocks_only_downstream_tables(built):
    _, error, files, _ = built
    assert list(error.failed) == ["silver_product_catalog"]
    assert error.blocked == [
        "dim_product",
        "fact_sales",
        "fact_inventory",
        "fact_clickstream",
    ]
    fact_tables = {name.split("/")[1] for name in files if name.startswith("gold/fact")}
    assert fact_tables == {"fact_orders", "fact_footfall"}


def test_restart_does_not_rewrite_completed_tables(built):
    *_, files_after_failure, files_after_restart = built
    assert files_after_failure < files_after_restart


def test_build_fails_on_missing_raw_zone_or_unknown_table(spark, lake):
    with pytest.raises(lakehouse.BuildError, match="Blocked: silver_orders"):
        command(spark, lake, "build", "--only", "bronze_orders", "silver_orders")
    with pytest.raises(ValueError, match="No table matches"):
        command(spark, lake, "build", "--only", "fact_sale")


def test_existing_orc_lake_does_not_require_format_flag(spark, lake, archives, capsys):
    command(spark, lake, "land", "api", "--data", archives["awkward"])
    command(spark, lake, "build", "--format", "orc", "--only", "*_campaign*")
    command(spark, lake, "land", "api", "--data", archives["awkward"])
    command(spark, lake, "sql", "SELECT max(campaign_key) > 0 FROM dim_campaign")
    layers = {
        name.split("/")[0]
        for name in list_data_files(lake.root)
        if name.endswith(".orc")
    }
    assert layers == {"bronze", "silver", "gold"} and "true" in capsys.readouterr().out


def test_build_rejects_run_timestamp_before_latest_run(spark, built):
    with pytest.raises(ValueError, match="would precede"):
        command(spark, built[0], "build", "--run-at", FIRST_RUN)


@pytest.mark.parametrize(
    "job", ["sales_by_channel", "gold_sql_month_report", "customer_history_scd2"]
)
def test_jobs_accept_built_lake_as_input(spark, built, archives, tmp_path, job):
    output = str(tmp_path / "result")
    main(["run", job, "--data", str(built[0].root), "--output", output], spark)
    assert_same_rows(
        spark.read.parquet(output), run_reference_sql(job, archives["awkward"])
    )


def test_month_report_prunes_to_one_partition(built, capsys):
    serving.month_report(built[0], 2026, 2).explain("formatted")
    (filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2026)" in filters and "= 2)" in filters


def test_gold_tables_are_queryable_with_sql(spark, built, capsys):
    command(spark, built[0], "sql", "SELECT count(*) FROM dim_date")
    assert "4018" in capsys.readouterr().out


def test_change_tracking_views_return_one_row_per_key(spark, built, archives, tmp_path):
    command(spark, built[0], "track", "--last-day", "2026-02-28")
    command(spark, built[0], "track", "--first-day", "2026-02-22")
    for view, job in {
        "current_orders": "orders_latest_upsert",
        "current_product_history": "product_history_merge",
    }.items():
        output = str(tmp_path / view)
        command(spark, built[0], "sql", f"SELECT * FROM {view}", "--output", output)
        assert_same_rows(
            spark.read.parquet(output), run_reference_sql(job, archives["awkward"])
        )


def test_landing_api_pulls_is_idempotent(spark, lake, archives):
    for _ in range(2):
        command(spark, lake, "land", "api", "--data", archives["awkward"])
    expected = run_reference_sql("land_order_pages", archives["awkward"])
    assert collect_sorted_rows(
        lake.raw.read(ORDERS), "order_id"
    ) == collect_sorted_rows(expected, "order_id")


def test_incremental_and_streaming_facts_match_full_build(spark, lake, built, capsys):
    shutil.copytree(local_path(built[0].raw.root), local_path(lake.raw.root))
    command(spark, lake, "build", "--incremental", "--last-day", "2026-01-31")
    command(
        spark,
        lake,
        "stream",
        "--catch-up",
        *(f"ingest_{feed.table}" for feed in EVENT_FEEDS),
    )
    capsys.readouterr()
    streamed_tables = [f"bronze_{feed.table}" for feed in EVENT_FEEDS]
    command(
        spark,
        lake,
        "build",
        "--incremental",
        "--skip",
        *streamed_tables,
        "--first-day",
        "2026-01-01",
    )
    counts = json.loads(capsys.readouterr().out)

    def collect_with_natural_keys(lake, fact):
        df = fact.table(lake).read().drop("_updated_at")
        for dimension in fact.dimensions:
            lookup_df = (
                lake.gold(dimension.name).read().select(dimension.key, dimension.id)
            )
            df = df.join(lookup_df, dimension.key, "left").drop(dimension.key)
        return collect_sorted_rows(df)

    for fact in FACTS:
        expected = collect_with_natural_keys(built[0], fact)
        assert collect_with_natural_keys(lake, fact) == expected
        assert counts[fact.name]["stored_rows"] == len(expected)


def test_every_job_is_listed_with_a_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
