"""Test shuffle and write behaviour of large loads using small inputs and lowered thresholds."""

from datetime import date

import pytest

from tests.support import (
    make_silver_df,
    list_data_files,
    make_dataframe,
    measured_work,
    make_record,
    collect_sorted_rows,
    settings,
    write_archive,
)
from tillhouse.feeds import CUSTOMERS, FEEDS, ORDERS
from tillhouse.operators import frames, joins
from tillhouse.plans import bronze, dimensions, facts, lakehouse, refresh, silver
from tillhouse.sources.lake import Lake

ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(frames, "_LARGE_BYTES", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def make_orders(day, ids, **fields):
    return [
        make_record(ORDERS, f"{date(2026, 1, day)}", order_id=f"{n}", **fields)
        for n in ids
    ]


def test_silver_and_fact_rebuilds_avoid_full_shuffle(spark, lake, monkeypatch):
    dimensions.CUSTOMER.rebuild(
        lake, make_silver_df(spark, CUSTOMERS, make_record(CUSTOMERS))
    )
    bronze.merge_deliveries(
        lake, ORDERS, make_dataframe(spark, ORDERS, make_orders(1, range(ROW_COUNT)))
    )

    def rebuild_and_collect_fact():
        assert (
            refresh.rebuild_fact(lake, facts.ORDERS, lake.silver(ORDERS).read())
            == ROW_COUNT
        )
        return collect_sorted_rows(facts.ORDERS.table(lake).read())

    with measured_work(spark) as metrics:
        assert silver.rebuild_silver(lake, ORDERS) == ROW_COUNT
        broadcast_result = rebuild_and_collect_fact()
    assert metrics["shuffled"] < 100
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)
    with measured_work(spark) as metrics:
        assert rebuild_and_collect_fact() == broadcast_result
    assert metrics["shuffled"] >= ROW_COUNT


def test_load_shuffles_only_rows_with_duplicate_keys(spark, lake):
    null_key_row = make_record(ORDERS, "2026-01-02", order_id=None)
    first_batch = [
        *make_orders(1, range(ROW_COUNT), currency="b"),
        *make_orders(1, [0], currency="a"),
        null_key_row,
        null_key_row,
    ]
    second_batch = make_orders(3, range(ROW_COUNT - 5, 2 * ROW_COUNT), currency="c")
    lake.raw.land(ORDERS, make_dataframe(spark, ORDERS, first_batch + second_batch))
    with measured_work(spark) as metrics:
        for date_range in (
            {"last_day": date(2026, 1, 2)},
            {"first_day": date(2026, 1, 2)},
        ):
            lakehouse.build_lake(
                Lake(spark, str(lake.root)), only=["bronze_orders"], **date_range
            )
    assert metrics["shuffled"] < 1.75 * 2 * ROW_COUNT
    bronze_rows = collect_sorted_rows(
        lake.bronze(ORDERS).read(), "order_id", "currency"
    )
    first_per_key = [
        ("0", "a"),
        *((f"{n}", "b" if n < ROW_COUNT else "c") for n in range(1, 2 * ROW_COUNT)),
    ]
    assert bronze_rows == [(None, None)] * 4 + sorted(first_per_key)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_raw_file_load_is_idempotent(spark, lake, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    lake.raw.land(
        ORDERS,
        make_dataframe(
            spark, ORDERS, [*make_orders(1, "aab"), make_record(ORDERS, order_id=None)]
        ),
    )
    for _ in range(2):
        raw_df = lake.raw.read_with_faults(ORDERS)
        metrics = bronze.merge_deliveries(
            lake, ORDERS, raw_df, "once", from_raw_zone=True
        )
        assert (metrics.offered_rows, metrics.inserted_rows, metrics.stored_rows) == (
            4,
            3,
            3,
        )
    assert collect_sorted_rows(lake.bronze(ORDERS).read(), "order_id") == [
        (None,),
        ("a",),
        ("b",),
    ]


def test_date_sorted_archive_lands_compressed_without_full_shuffle(
    spark, lake, tmp_path
):
    rows = [row for day in (1, 2, 3) for row in make_orders(day, range(ROW_COUNT // 3))]
    with measured_work(spark) as metrics:
        lakehouse.land_archive(
            spark, write_archive(tmp_path, ecommerce_orders=rows), lake.raw
        )
    assert metrics["shuffled"] < 100
    assert [name[-8:] for name in list_data_files(lake.raw.folder(ORDERS))] == [
        ".json.gz"
    ] * 3
    assert collect_sorted_rows(lake.raw.read(ORDERS)) == collect_sorted_rows(
        make_dataframe(spark, ORDERS, rows)
    )


def test_unsorted_history_lands_as_one_file_per_day(spark, lake):
    rows = [row for day in range(1, 21) for row in make_orders(day, range(100))]
    lake.raw.land_history(
        ORDERS, make_dataframe(spark, ORDERS, rows).repartition(8, "order_id")
    )
    assert len(list_data_files(lake.raw.folder(ORDERS))) == 20
