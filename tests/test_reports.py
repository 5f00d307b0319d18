"""Test report transformations on boundary cases with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.support import (
    at,
    make_silver_df,
    columns,
    measured_work,
    make_record,
    collect_sorted_rows,
)
from tillhouse.feeds import (
    CAMPAIGNS,
    CLICKS,
    CUSTOMERS,
    FOOTFALL,
    INVENTORY,
    ORDER_EVENTS,
    ORDERS,
    PRODUCTS,
    SALES,
)
from tillhouse.quality import deliveries
from tillhouse.reports import customers, inventory, orders, products, sales, stores, web


def silver(spark, feed, field_names, *rows):
    """Build a silver DataFrame from tuples of raw strings; single-column keys default to sequential IDs."""
    records = [dict(zip(field_names.split(), row, strict=True)) for row in rows]
    ids = [
        {feed.key[0]: f"{n:03}"} if len(feed.key) == 1 else {} for n in range(len(rows))
    ]
    return make_silver_df(
        spark,
        feed,
        *(make_record(feed, **(key | row)) for key, row in zip(ids, records)),
    )


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([0.8, 0.15, 0.05, 0.0, -1.0], "ABC"),
        ([0.79, 0.15, 0.06], "AAB"),
        ([1e30, 1.0], "AC"),
    ],
)
def test_abc_classes_end_exactly_at_cumulative_share_thresholds(
    spark, revenues, classes
):
    sales_df = columns(spark, product_id=range(len(revenues)), total_price=revenues)
    ranked = collect_sorted_rows(
        products.assign_abc_classes(sales_df), "sales_rank", "abc_class"
    )
    assert ranked == list(enumerate(classes, start=1))


def test_rfm_ties_get_equal_scores(spark):
    sales_rows = [(f"c{n}", "2026-01-01", spend) for n, spend in enumerate("11129")]
    sales_df = silver(
        spark, SALES, "customer_id transaction_date total_price", *sales_rows
    )
    scores = collect_sorted_rows(
        customers.compute_rfm_scores(sales_df), "recency_score", "monetary_score"
    )
    assert scores == [(1, 1), (1, 1), (1, 1), (1, 4), (1, 5)]


def test_returning_customer_counts_once_per_campaign(spark):
    periods = [
        ("2026-01-31", "2026-02-02"),
        ("2026-02-02", None),
        ("2026-02-02", "2026-02-01"),
    ]
    order_rows = [
        ("a", "2026-01-30"),
        ("a", "2026-01-31"),
        ("a", "2026-02-02"),
        ("b", "2026-03-01"),
    ]
    report_df = orders.compute_revenue_during_campaigns(
        silver(spark, CAMPAIGNS, "start_date end_date", *periods),
        silver(spark, ORDERS, "customer_id order_date", *order_rows),
    )
    expected = [("000", 2, 1), ("001", 2, 2), ("002", 0, 0)]
    assert (
        collect_sorted_rows(report_df, "campaign_id", "order_count", "customers")
        == expected
    )


def test_funnel_requires_steps_in_order(spark):
    event_types = {"v": "PAGE_VIEW", "c": "PRODUCT_CLICK", "a": "ADD_TO_CART"}
    events = [
        (path, path, event_types[step])
        for path in ("cvcac", "vac", "cva", "ca")
        for step in path
    ]
    funnel_df = web.build_cart_funnel(
        silver(spark, CLICKS, "session_id device_type event_type", *events)
    )
    assert collect_sorted_rows(
        funnel_df, "device_type", "viewed", "clicked", "carted"
    ) == [
        ("ca", 0, 0, 0),
        ("cva", 1, 0, 0),
        ("cvcac", 1, 1, 1),
        ("vac", 1, 1, 0),
    ]


def test_store_visit_includes_sales_at_entry_and_exit_times(spark):
    events = [("ENTRY", "09"), ("ENTRY", "10"), ("EXIT", "11"), ("EXIT", "12")]
    footfall_rows = [
        ("c", f"STORE_{event_type}", f"2026-01-01 {hour}:00:00")
        for event_type, hour in events
    ]
    sales_rows = [
        ("c", "x", "in_store", time, f"{10**n}")
        for n, (_, _, time) in enumerate(footfall_rows)
    ]
    visits_df = stores.build_store_visits(
        silver(spark, FOOTFALL, "customer_id event_type occurred_at", *footfall_rows),
        silver(
            spark,
            SALES,
            "customer_id store_id channel transaction_date total_price",
            *sales_rows,
        ),
    )
    assert collect_sorted_rows(visits_df, "entered_at", "dwell_seconds", "spend") == [
        (at("2026-01-01T09:00"), None, None),
        (at("2026-01-01T10:00"), 3600, 110.0),
    ]


def test_missing_and_unparseable_snapshots_do_not_split_stockout_period(spark):
    stock_by_day = {1: "0", 2: "n/a", 5: "-3", 6: "4", 7: "0"}
    snapshot_rows = [(f"2026-01-0{day}", units) for day, units in stock_by_day.items()]
    snapshots_df = silver(
        spark, INVENTORY, "snapshot_date stock_on_hand", *snapshot_rows
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(inventory.find_stockout_periods(snapshots_df))
    ] == [
        (date(2026, 1, 1), date(2026, 1, 5), 2, date(2026, 1, 6)),
        (date(2026, 1, 7), date(2026, 1, 7), 1, None),
    ]


@pytest.fixture
def lines(spark):
    """Return four priced sales lines with two customers, one return and one product not in the catalog."""
    sales_df = silver(
        spark,
        SALES,
        "customer_id product_id channel transaction_date quantity total_price",
        ("a", "000", " Web", "2026-01-30", "2", "18.00"),
        ("a", "000", "web", "2026-02-01", "-1", "-9.00"),
        ("b", "unlisted", "web", "2026-01-30", "1", "0.10"),
        (None, "000", "in_store", "2026-02-06", "3", "30.00"),
    )
    catalog_df = silver(spark, PRODUCTS, "category price cost", ("Toys", "10", "6"))
    return sales.priced_lines(sales_df, catalog_df)


def test_channel_profit_uses_list_price_and_skips_unmatched_products(lines):
    totals = list(map(tuple, sales.compute_channel_totals(lines).collect()))
    assert totals == [("in_store", 1, 30.0, 12.0), ("web", 3, 9.1, 4.0)]


def test_rollup_subtotals_count_distinct_customers(lines):
    totals_df = sales.compute_sales_rollup(lines).filter("level <= 2")
    assert collect_sorted_rows(
        totals_df, "level", "transaction_month", "customers", "units", "revenue"
    ) == [
        (0, None, 2, 5, 39.1),
        (1, None, 2, 5, 39.1),
        (2, 1, 2, 3, 18.1),
        (2, 2, 1, 2, 21.0),
    ]


def test_trailing_week_spans_months_and_days_without_sales(lines):
    trend = collect_sorted_rows(
        sales.compute_revenue_trend(lines).filter("channel = 'web'")
    )
    assert len(trend) == 8
    assert trend[6][1:] == (date(2026, 2, 5), 0, 0.0, 9.1, -9.0, None)
    assert trend[7][1:] == (date(2026, 2, 6), 0, 0.0, -9.0, -9.0, 18.1)


def test_cohort_size_is_constant_as_customers_churn(lines):
    january = date(2026, 1, 1)
    expected = [(january, 0, 2, 2, 1.0, 18.1), (january, 1, 2, 1, 0.5, -9.0)]
    assert collect_sorted_rows(customers.compute_cohort_retention(lines)) == expected


def test_customer_360_joins_do_not_fan_out(spark, lines):
    customer_360_df = customers.build_customer_360(
        silver(spark, CUSTOMERS, "customer_id", "a", "z"),
        lines,
        silver(spark, ORDERS, "customer_id", "a", "a", "a"),
        silver(
            spark,
            FOOTFALL,
            "customer_id event_type",
            ("a", "STORE_ENTRY"),
            ("a", "OTHER"),
        ),
    )
    output_cols = (
        "customer_id line_count spend top_category online_orders store_entries".split()
    )
    assert collect_sorted_rows(customer_360_df, *output_cols) == [
        ("a", 2, 9.0, "toys", 3, 1),
        ("z", 0, 0.0, None, 0, 0),
    ]


def test_days_of_cover_uses_28_day_lookback_from_low_stock_snapshot(spark):
    snapshot_rows = [("low", "2026-02-28", "5", "5"), ("low", "2026-02-01", "9", "5")]
    snapshot_rows += [
        ("full", "2026-02-28", "6", "5"),
        ("idle", "2026-02-28", "0", "1"),
    ]
    units_by_date = {
        "2026-01-31T23:59:59": "100",
        "2026-02-01": "3",
        "2026-02-28T23:59:59": "4",
    }
    sales_rows = [
        ("x", "low", day, units)
        for day, units in (units_by_date | {"2026-03-01": "100"}).items()
    ]
    sales_rows += [
        ("x", product, "2025-01-01", "1") for product in map(str, range(2000))
    ]
    sales_df = silver(
        spark, SALES, "store_id product_id transaction_date quantity", *sales_rows
    )
    field_names = "product_id snapshot_date stock_on_hand reorder_level"
    snapshots_df = silver(spark, INVENTORY, field_names, *snapshot_rows)
    with measured_work(spark) as metrics:
        report = inventory.build_reorder_report(snapshots_df, sales_df)
        report = collect_sorted_rows(report, "product_id", "units_28d", "days_of_cover")
    assert report == [("idle", 0, None), ("low", 7, 20.0)] and metrics["shuffled"] < 20


def test_session_is_attributed_to_first_signed_in_user(spark):
    events = [
        ("10", None, "/in", "p"),
        ("11", "u", "/a", "p"),
        ("11", "v", "/out", None),
    ]
    click_rows = [(f"2026-01-01 {hour}:00:00", *rest) for hour, *rest in events]
    clicks_df = silver(
        spark, CLICKS, "occurred_at user_id page_url product_id", *click_rows
    )
    output_cols = [
        "user_id",
        "entry_page",
        "exit_page",
        "event_count",
        "products_seen",
        "is_bounce",
    ]
    assert collect_sorted_rows(web.summarize_sessions(clicks_df), *output_cols) == [
        ("u", "/in", "/out", 3, 1, False)
    ]


def test_transit_time_excludes_delivery_before_shipment(spark):
    events = [
        ("a", "SHIPPED", 2),
        ("a", "DELIVERED", 3),
        ("b", "SHIPPED", 2),
        ("b", "DELIVERED", 1),
    ]
    event_rows = [
        (order_id, f"ORDER_{event_type}", f"2026-01-0{day}")
        for order_id, event_type, day in events
    ]
    events_df = silver(
        spark, ORDER_EVENTS, "order_id event_type occurred_at", *event_rows
    )
    assert collect_sorted_rows(orders.compute_transit_time_quantiles(events_df)) == [
        (None, date(2026, 1, 1), 2, 1, 86400, 86400)
    ]


def test_event_is_late_only_after_twenty_minutes(spark):
    event_times = [
        ("2026-01-01 23:40:00",),
        ("2026-01-01 23:39:59",),
        ("2026-01-02 00:00:01",),
    ]
    delays_df = deliveries.summarize_landing_delays(
        silver(spark, FOOTFALL, "occurred_at", *event_times), FOOTFALL
    )
    assert collect_sorted_rows(delays_df) == [
        ("footfall", date(2026, 1, 2), 3, 1, 1, 1201)
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = col("id")
    day = timestamp_seconds(col("id") % 2 * 86400)
    url = when(row_id % 1000 < 6, "/heavy").when(row_id % 1000 < 9, "/light")
    df = spark.range(400_000, numPartitions=40).select(
        url.otherwise(row_id.cast("string")).alias("page_url"),
        *(row_id.cast("string").alias(name) for name in ("session_id", "user_id")),
        *(day.alias(name) for name in ("occurred_at", "transaction_date")),
        (row_id * 7919 % 400_000).cast("double").alias("total_price"),
        lit("web").alias("channel"),
    )
    assert collect_sorted_rows(web.find_heavy_hitter_urls(df)) == [
        ("/heavy", pytest.approx(2400, abs=400), 400_000)
    ]
    weekly_users = collect_sorted_rows(
        web.estimate_rolling_visitors(web.build_daily_visitor_sketches(df)), "users_7d"
    )
    assert [users for (users,) in weekly_users] == pytest.approx(
        [200_000, 400_000], rel=0.05
    )
    (estimates,) = collect_sorted_rows(sales.estimate_line_value_quantiles(df))
    assert estimates[-3:] == pytest.approx((200_000, 360_000, 396_000), abs=800)
