"""Bronze, silver and gold tests: hand-computed results, incremental loads and failure recovery."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    make_silver_df,
    list_data_files,
    make_dataframe,
    local_path,
    measured_work,
    make_record,
    collect_sorted_rows,
    run_reference_sql,
    stop_at_call,
    write_archive,
)
from tillhouse.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SALES,
    Field,
    FieldType,
)
from tillhouse.plans import bronze, changes, dimensions, facts, refresh, silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table


def make_orders(spark, *rows):
    """Build an orders DataFrame from (landing day in January, order ID, status) tuples."""
    records = [
        make_record(ORDERS, f"2026-01-0{d}", order_id=i, order_status=s)
        for d, i, s in rows
    ]
    return make_dataframe(spark, ORDERS, records)


def make_customers(spark, *ids):
    return make_silver_df(
        spark,
        CUSTOMERS,
        *(make_record(CUSTOMERS, customer_id=customer_id) for customer_id in ids),
    )


def read_order_statuses(table):
    return collect_sorted_rows(table.read(), "order_id", "order_status")


def test_bronze_keeps_first_write_per_key_and_all_null_key_rows(spark, lake):
    bronze.merge_deliveries(
        lake, ORDERS, make_orders(spark, (2, "a", "old"), (2, None, "x"))
    )
    second_batch_df = make_orders(
        spark,
        (1, "a", "new"),
        (3, "b", "z"),
        (3, "b", None),
        (4, "b", ""),
        (2, None, "x"),
    )
    metrics = bronze.merge_deliveries(lake, ORDERS, second_batch_df)
    assert (metrics.offered_rows, metrics.inserted_rows) == (5, 2)
    assert read_order_statuses(lake.bronze(ORDERS)) == [
        (None, "x"),
        (None, "x"),
        ("a", "old"),
        ("b", None),
    ]
    assert silver.rebuild_silver(lake, ORDERS) == 1
    assert read_order_statuses(lake.silver(ORDERS)) == [("a", "OLD")]


def test_duplicates_within_batch_are_kept_when_dedupe_is_disabled(spark, lake):
    bronze.merge_deliveries(
        lake, ORDERS, make_orders(spark, (1, "a", "x"), (1, "a", "y")), dedupe=False
    )
    assert read_order_statuses(lake.bronze(ORDERS)) == [("a", "x"), ("a", "y")]


def test_equivalent_snapshot_dates_are_deduplicated_across_loads(spark, lake):
    for days in (
        ["2026-03-25", "n/a"],
        ["2026-03-24T22:00:00-05:00", "n/a", "n/a ", "2026-03-24"],
    ):
        rows = [make_record(INVENTORY, snapshot_date=day) for day in days]
        bronze.merge_deliveries(lake, INVENTORY, make_dataframe(spark, INVENTORY, rows))
    bronze_rows = collect_sorted_rows(lake.bronze(INVENTORY).read(), "snapshot_date")
    assert bronze_rows == [("2026-03-24",), ("2026-03-25",), ("n/a",), ("n/a ",)]


def test_retry_completes_partially_committed_load_without_duplicates(spark, lake):
    batch_df = make_orders(
        spark, *((day, key, "x") for day in (1, 2) for key in (f"k{day}", None, None))
    )
    table = lake.bronze(ORDERS)
    bronze.merge_deliveries(lake, ORDERS, batch_df, "load")
    expected = collect_sorted_rows(table.read())
    # Simulate a job that failed before committing its last file.
    (local_path(table.location) / max(list_data_files(table.location))).unlink()
    assert bronze.merge_deliveries(lake, ORDERS, batch_df, "load").inserted_rows == 6
    assert collect_sorted_rows(table.read()) == expected


def test_backfill_updates_silver_without_rewriting_other_partitions(spark, lake):
    lake.raw.land(
        ORDERS,
        make_orders(
            spark, (1, "a", "x"), (2, "b", "x"), (2, "c", "early"), (3, "c", "x")
        ),
    )
    for day in (1, 3):
        bronze.load_day(lake, ORDERS, date(2026, 1, day))
    assert silver.refresh_silver(lake, ORDERS) == 2
    files_before = list_data_files(lake.root)
    assert collect_sorted_rows(bronze.load_day(lake, ORDERS, date(2026, 1, 9))) == []
    assert collect_sorted_rows(
        bronze.load_day(lake, ORDERS, date(2026, 1, 2)), "order_id"
    ) == [("b",)]
    assert silver.refresh_silver(lake, ORDERS) == 3
    assert files_before < list_data_files(lake.root)


def test_field_added_to_schema_is_null_in_existing_rows(spark, lake):
    fields = (
        CUSTOMERS.fields[0],
        Field("points", FieldType.INT),
        *CUSTOMERS.fields[1:],
    )
    evolved_feed = replace(CUSTOMERS, fields=fields)
    for feed, day in ((CUSTOMERS, "2026-01-01"), (evolved_feed, "2026-01-02")):
        batch_df = make_dataframe(
            spark, CUSTOMERS, [make_record(feed, day, customer_id=day)]
        )
        lake.raw.land(feed, batch_df.withColumn("points", lit("7")))
        bronze.merge_deliveries(lake, feed, lake.raw.read(feed))
        silver.refresh_silver(lake, feed)
    silver_rows = collect_sorted_rows(
        lake.silver(evolved_feed).read(), "customer_id", "first_name", "points"
    )
    assert silver_rows == [("2026-01-01", "x", None), ("2026-01-02", "x", 7)]


def test_star_schema_matches_hand_computed_values(spark, tmp_path):
    stock = [
        ("STORE_1", "60", "40.0", "50"),
        ("STORE_2", "50", None, "50"),
        ("STORE_10", "0", None, None),
    ]
    amounts = [
        ("a", "149.99", "10", "5.99"),
        ("b", "10", "50", "5"),
        ("c", "20", None, None),
    ]
    data_dir = write_archive(
        tmp_path,
        product_catalog=[make_record(PRODUCTS, price="999.99", cost="700")],
        inventory_snapshot=[
            make_record(
                INVENTORY,
                store_id=store,
                stock_on_hand=on_hand,
                stock_reserved=reserved,
                reorder_level=level,
            )
            for store, on_hand, reserved, level in stock
        ],
        sales_transactions=[
            make_record(
                SALES,
                transaction_id="t1",
                quantity="2",
                unit_price="50",
                store_id="STORE_2",
            ),
            make_record(
                SALES,
                transaction_id="t2",
                product_id="X",
                transaction_date="2026-03-31T23:30:00-02:00",
            ),
        ],
        ecommerce_orders=[
            make_record(
                ORDERS,
                order_id=order_id,
                total_amount=total,
                discount_amount=discount,
                shipping_cost=shipping,
            )
            for order_id, total, discount, shipping in amounts
        ],
    )
    sales_df = facts.fact_sales(spark, data_dir)
    assert collect_sorted_rows(
        sales_df, "product_key", "store_key", "date_key", "gross_profit"
    ) == [
        (None, None, 20260401, None),
        (1, 3, None, 599.98),
    ]
    inventory_df = facts.fact_inventory(spark, data_dir)
    assert collect_sorted_rows(
        inventory_df, "store_key", "stock_available", "needs_reorder"
    ) == [
        (1, 20, False),
        (2, 0, False),
        (3, 50, True),
    ]
    orders_df = facts.fact_orders(spark, data_dir)
    assert collect_sorted_rows(orders_df, "net_revenue") == [
        (-45.0,),
        (20.0,),
        (134.0,),
    ]


def test_date_dimension_matches_reference_sql(spark, archives):
    calendar_df = dimensions.calendar(spark)
    assert_same_rows(calendar_df, run_reference_sql("dim_date", archives["empty"]))
    new_year_df = calendar_df.filter(col("date_key") == 20210101)
    assert collect_sorted_rows(new_year_df, "day_name", "year", "week_of_year") == [
        ("Friday", 2021, 53)
    ]


def test_interrupted_dimension_load_assigns_same_surrogate_keys_on_retry(
    spark, lake, many_slices
):
    dimensions.CUSTOMER.rebuild(lake, make_customers(spark, "m", "z"))
    new_ids = [f"c{number:04}" for number in range(3000)]
    customers_df = make_customers(spark, *new_ids, "m", "z")
    with stop_at_call(Location, "move_to", 1):
        dimensions.CUSTOMER.extend(lake, customers_df)
    assert [dimensions.CUSTOMER.extend(lake, customers_df) for _ in range(2)] == [
        3002,
        3002,
    ]
    keys = collect_sorted_rows(
        lake.gold("dim_customer").read(), "customer_key", "customer_id"
    )
    assert keys == list(enumerate(["m", "z", *new_ids], start=1))


def test_fact_refresh_rewrites_only_stale_partitions_and_can_be_retried(spark, lake):
    def make_order(order_id, customer_id, order_date):
        return make_record(
            ORDERS, order_id=order_id, customer_id=customer_id, order_date=order_date
        )

    dimensions.CUSTOMER.extend(lake, make_customers(spark, "old"))
    initial_orders = [
        make_order("jan", "old", "2026-01-05"),
        make_order("feb", "old", "2026-02-05"),
        make_order("n/a", "late", "?"),
    ]
    initial_df = lake.stamped(make_silver_df(spark, ORDERS, *initial_orders))
    refresh.refresh_fact(lake, facts.ORDERS, initial_df)
    table = facts.ORDERS.table(lake)
    files_before = list_data_files(table.location)

    next_run_lake = Lake(spark, str(lake.root), lake.run_at + timedelta(days=1))
    dimensions.CUSTOMER.extend(next_run_lake, make_customers(spark, "late"))
    updated_df = initial_df.union(
        next_run_lake.stamped(
            make_silver_df(spark, ORDERS, make_order("jan 2", "x", "2026-01-01"))
        )
    )
    with stop_at_call(Table, "replace_partitions"):
        refresh.refresh_fact(next_run_lake, facts.ORDERS, updated_df)
    assert refresh.refresh_fact(next_run_lake, facts.ORDERS, updated_df) == 4
    keys = collect_sorted_rows(table.read(), "order_id", "customer_key")
    assert keys == [("feb", 1), ("jan", 1), ("jan 2", None), ("n/a", 2)]
    assert [
        name.split("/")[1] for name in files_before & list_data_files(table.location)
    ] == ["order_month=2"]


def test_refresh_scan_with_outlier_date_does_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(num_months):
        first_run_lake = Lake(spark, str(tmp_path / f"{num_months}"))
        next_run_lake = Lake(
            spark, str(first_run_lake.root), first_run_lake.run_at + timedelta(days=1)
        )
        days = [
            f"{date(2025, 12, 15) - timedelta(31 * month)}"
            for month in range(num_months)
        ]
        historical_dates = [(day, day) for day in days for _ in range(50)]
        new_dates = [("2026-01-02", "2026-01-01"), ("2026-01-02", "2000-01-01")]
        dimensions.CUSTOMER.extend(first_run_lake, make_customers(spark, "x"))
        for lake, dates in (
            (first_run_lake, historical_dates),
            (next_run_lake, new_dates),
        ):
            rows = [
                make_record(
                    ORDERS,
                    landed_at,
                    order_id=f"{landed_at}-{n}",
                    order_date=order_date,
                )
                for n, (landed_at, order_date) in enumerate(dates)
            ]
            lake.silver(ORDERS).append(
                lake.stamped(make_silver_df(spark, ORDERS, *rows))
            )
            with measured_work(spark) as metrics:
                refresh.refresh_fact(lake, facts.ORDERS, lake.silver(ORDERS).read())
        return metrics["read"]

    assert measure_rows_read(30) <= measure_rows_read(3) < 100


def test_tie_breaking_is_independent_of_upsert_order(spark, lake):
    changes.upsert_orders(lake, make_orders(spark, (1, "a", "z"), (1, "b", "a")))
    changes.upsert_orders(lake, make_orders(spark, (1, "a", "a"), (1, "b", "z")))
    assert read_order_statuses(changes.current_orders(lake)) == [("a", "A"), ("b", "A")]


def test_backfill_inserts_product_version_in_chronological_order(spark, lake):
    for day, price in ((1, "5"), (3, "5"), (2, "6")):
        batch_df = make_dataframe(
            spark, PRODUCTS, [make_record(PRODUCTS, f"2026-01-0{day}", price=price)]
        )
        changes.merge_product_history(lake, batch_df)
    history = collect_sorted_rows(
        changes.product_history_table(lake).read(), "version", "price", "is_current"
    )
    assert history == [(1, 5.0, False), (2, 6.0, False), (3, 5.0, True)]


def test_upsert_orders_handles_replayed_and_out_of_order_batches(spark, lake):
    earlier_df = make_orders(spark, (1, "a", "pending"))
    later_df = make_orders(spark, (3, "a", "z"), (3, "a", "shipped"))
    for batch_df in (
        later_df,
        earlier_df,
        earlier_df,
        make_orders(spark, (4, "a", None)),
    ):
        changes.upsert_orders(lake, batch_df)
    ((status, first_landed_at, last_landed_at),) = collect_sorted_rows(
        changes.current_orders(lake).read(),
        "order_status",
        "first_landed_at",
        "last_landed_at",
    )
    assert (status, first_landed_at.day, last_landed_at.day) == ("SHIPPED", 1, 3)


def test_merge_product_history_is_idempotent(spark, lake):
    records = [
        make_record(PRODUCTS, f"2026-01-0{d}", price=p)
        for d, p in enumerate(["5", "5.0", "6", "5"], 1)
    ]
    for batch in (records[:1], records[1:], records):
        changes.merge_product_history(lake, make_dataframe(spark, PRODUCTS, batch))
    history_df = changes.product_history_table(lake).read()
    versions_df = history_df.select(
        "version", "price", F.day("valid_from"), F.day("valid_to"), "is_current"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 5.0, 1, 3, False),
        (2, 6.0, 3, 4, False),
        (3, 5.0, 4, None, True),
    ]
