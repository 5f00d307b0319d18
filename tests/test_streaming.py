"""Streaming tests, one delivery at a time: late events, batch replay and processing-time triggers."""

import json
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_dataframe,
    local_path,
    measured_work,
    make_record,
    collect_sorted_rows,
    settings,
    run_reference_sql,
    write_archive,
)
from tillhouse.feeds import CLICKS, FOOTFALL, ORDER_EVENTS
from tillhouse.jobs import JOBS
from tillhouse.plans.bronze import bad_records_table, merge_deliveries
from tillhouse.streaming import dashboard, orders, stores, web
from tillhouse.streaming.catalog import STREAMS


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def catch_up(lake, stream_name):
    STREAMS[stream_name](lake, None).awaitTermination()


def load(lake, feed, landed_at, *events):
    """Load one delivery of (event_id, event_type, occurred_at, fields) tuples into bronze."""
    rows = [
        make_record(
            feed,
            landed_at,
            event_id=event_id,
            event_type=event_type,
            occurred_at=f"{at(occurred_at)}",
            **fields,
        )
        for event_id, event_type, occurred_at, fields in events
    ]
    merge_deliveries(lake, feed, make_dataframe(lake.spark, feed, rows))


def deliver_and_catch_up(lake, feed, stream_name, landed_at, *events):
    load(lake, feed, landed_at, *events)
    catch_up(lake, stream_name)


def delete_last_commit(table):
    """Simulate a crash after writing the last batch but before committing it to the checkpoint."""
    max((local_path(table.location) / "_checkpoint/commits").glob("[0-9]*")).unlink()


def test_ingest_loads_late_events_exactly_once_after_replay(spark, lake):
    initial_rows = [
        make_record(FOOTFALL, "2026-01-01", event_id=event_id)
        for event_id in ("a", None, None)
    ]
    query = STREAMS["ingest_footfall"](lake, timedelta(milliseconds=200))
    try:
        lake.raw.land(FOOTFALL, make_dataframe(spark, FOOTFALL, initial_rows))
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(lake.bronze(FOOTFALL))
    late_dir = local_path(lake.raw.folder(FOOTFALL)) / "2026-06-01"
    late_dir.mkdir()
    late_events = [
        {"event_id": event_id, "occurred_at": "2026-01-01", "store_id": "late"}
        for event_id in "ab"
    ]
    (late_dir / "footfall.json").write_text(json.dumps(late_events, indent=1))
    catch_up(lake, "ingest_footfall")
    bronze_rows = collect_sorted_rows(
        lake.bronze(FOOTFALL).read(), "event_id", "store_id"
    )
    assert bronze_rows == [(None, "x"), (None, "x"), ("a", "x"), ("b", "late")]


def ingest_footfall_events(lake, *event_ids):
    rows = [make_record(FOOTFALL, event_id=f"{event_id}") for event_id in event_ids]
    lake.raw.land(FOOTFALL, make_dataframe(lake.spark, FOOTFALL, rows))
    catch_up(lake, "ingest_footfall")


def test_ingest_continues_after_truncated_file(lake):
    landing_dir = local_path(lake.raw.folder(FOOTFALL)) / "2026-01-01"
    landing_dir.mkdir(parents=True)
    # Intentionally truncated JSON.
    (landing_dir / "cut.json").write_text('[{"event_id": "lost"}, {"eve')
    (landing_dir / "good.json").write_text('[{"event_id": "a"}]')
    catch_up(lake, "ingest_footfall")
    ingest_footfall_events(lake, "b")
    assert collect_sorted_rows(lake.bronze(FOOTFALL).read(), "event_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(bad_records_table(lake, FOOTFALL).read(), "reason") == [
        ("unreadable_file",)
    ]


def test_batch_writes_one_file_per_day_regardless_of_task_count(spark, lake):
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        for batch, days in enumerate(("123", "345"), start=1):
            rows = [
                make_record(CLICKS, f"2026-01-0{day}", event_id=f"{batch}-{day}-{n}")
                for day in days
                for n in range(50)
            ]
            lake.raw.land(CLICKS, make_dataframe(spark, CLICKS, rows))
            catch_up(lake, "ingest_clickstream")
            assert len(list_data_files(lake.bronze(CLICKS).location)) == 3 * batch
    assert lake.bronze(CLICKS).read().count() == 300


def test_occupancy_is_computed_from_one_bronze_file_per_day(spark, lake, tmp_path):
    rows = [
        make_record(
            FOOTFALL,
            f"2026-01-0{1 + n // 50}",
            event_id=f"{n}",
            event_type="STORE_ENTRY",
        )
        for n in range(200)
    ]
    with patch.object(stores, "Lake", return_value=lake):
        occupancy_df = stores.stream_store_occupancy(
            spark, write_archive(tmp_path, footfall=rows)
        )
    assert collect_sorted_rows(occupancy_df) == [("x", at("2026-01-01"), 200, 0, 200)]
    assert len(list_data_files(lake.bronze(FOOTFALL).location)) == 4


def test_rows_read_per_batch_do_not_grow_with_bronze_size(spark, lake):
    rows_read = []
    for size in (1_000, 10_000):
        ingest_footfall_events(lake, *range(size))
        with measured_work(spark) as metrics:
            ingest_footfall_events(lake, 0, 1, f"new-{size}")
        rows_read.append(metrics["read"])
    assert rows_read[1] <= rows_read[0] + 20 < 200
    assert lake.bronze(FOOTFALL).read().count() == 10_002


def test_rows_read_per_batch_do_not_grow_with_alert_count(spark, lake):
    def make_order_event(order_id, status, month_day):
        return (
            f"{order_id}-{status}",
            f"ORDER_{status}",
            f"2026-{month_day}",
            {"order_id": f"{order_id}"},
        )

    rows_read = []
    for size in (300, 3000):
        unshipped_events = [
            make_order_event(order_id, "PLACED", "01-01") for order_id in range(size)
        ]
        deliver_and_catch_up(
            lake, ORDER_EVENTS, "shipping_alerts", "2026-03-01", *unshipped_events
        )
        on_time_events = [
            make_order_event(-size, status, "02-01") for status in ("PLACED", "SHIPPED")
        ]
        load(lake, ORDER_EVENTS, "2026-03-01", *on_time_events)
        with measured_work(spark) as metrics:
            catch_up(lake, "shipping_alerts")
        rows_read.append(metrics["read"])
    assert rows_read[1] <= rows_read[0] + 20 < 200
    assert orders.shipping_alerts(lake).read().count() == 3000


def test_restarted_ingest_deduplicates_against_keys_loaded_by_other_jobs(spark, lake):
    ingest_footfall_events(lake, "a")
    merge_deliveries(
        lake,
        FOOTFALL,
        make_dataframe(spark, FOOTFALL, [make_record(FOOTFALL, event_id="b")]),
    )
    ingest_footfall_events(lake, "c")
    ingest_footfall_events(lake, "a", "b", "c", "d")
    assert collect_sorted_rows(lake.bronze(FOOTFALL).read(), "event_id") == [
        (event_id,) for event_id in "abcd"
    ]


@pytest.mark.parametrize("waves", [1, 5])
@pytest.mark.parametrize(
    "job",
    ["stream_event_counts", "stream_trending_products", "stream_unshipped_orders"],
)
def test_results_are_independent_of_batch_boundaries(spark, archives, job, waves):
    data_dir = archives["awkward"]
    assert_same_rows(
        JOBS[job](spark, data_dir, waves), run_reference_sql(job, data_dir)
    )


def test_trending_products_include_clicks_from_files_days_out_of_order(lake):
    for day in ("2026-01-09", "2026-01-10", "2026-01-01"):
        click = (day, "ADD_TO_CART", day, {"product_id": day})
        deliver_and_catch_up(lake, CLICKS, "trending_products", day, click)
    ranking = collect_sorted_rows(
        web.trending_products(lake).read(), "product_id", "event_count"
    )
    assert ranking[:5] == [("2026-01-01", 1)] * 4 + [("2026-01-09", 1)]


def test_event_counts_include_messages_from_files_hours_out_of_order(spark, lake):
    for event_id, hour in (
        ("a", "09"),
        ("b", "12"),
        ("c", "13"),
        ("a", "09"),
        ("d", "09"),
    ):
        timestamp = f"2026-01-01T{hour}:00:00"
        body = json.dumps(
            {"event_id": event_id, "event_type": "SEARCH", "occurred_at": timestamp}
        )
        message = {
            "message_id": 1,
            "feed": "clickstream",
            "enqueued_at": at(timestamp),
            "body": body,
        }
        dashboard.message_inbox_table(lake).append(
            make_dataframe(spark, "event_messages", [message])
        )
        catch_up(lake, "event_counts")
    counts = collect_sorted_rows(
        dashboard.event_counts(lake).read(), "window_start", "event_count"
    )
    assert [(start.hour, count) for start, count in counts] == [
        (9, 2),
        (12, 1),
        (13, 1),
    ]


def test_older_event_does_not_revert_order_status(lake):
    def make_order_event(event_id, status, day):
        return (
            event_id,
            f"ORDER_{status}",
            f"2026-01-0{day}",
            {"order_id": "o", "status": status},
        )

    deliver_and_catch_up(
        lake,
        ORDER_EVENTS,
        "order_status",
        "2026-01-03",
        make_order_event("z", "SHIPPED", 3),
    )
    late_events = [
        make_order_event("y", "PLACED", 1),
        make_order_event("a", "DELIVERED", 3),
    ]
    deliver_and_catch_up(lake, ORDER_EVENTS, "order_status", "2026-05-01", *late_events)
    status_rows = collect_sorted_rows(
        orders.order_status(lake).read(), "status", "last_event_id", "event_count"
    )
    assert status_rows == [("DELIVERED", "a", 3)]


def test_late_store_entry_updates_same_day_occupancy_exactly_once(lake):
    table = stores.store_occupancy(lake)
    exit_events = [
        ("a", "STORE_EXIT", "2026-01-01T12:20", {}),
        ("b", "STORE_EXIT", "2026-01-02T00:00", {}),
    ]
    deliver_and_catch_up(lake, FOOTFALL, "store_occupancy", "2026-01-02", *exit_events)
    assert collect_sorted_rows(table.read(), "occupancy") == [(-1,), (-1,)]
    delete_last_commit(table)
    deliver_and_catch_up(
        lake,
        FOOTFALL,
        "store_occupancy",
        "2026-05-01",
        ("c", "STORE_ENTRY", "2026-01-01T09:14", {}),
    )
    assert collect_sorted_rows(table.read(), "window_start", "occupancy") == [
        (at("2026-01-01T09:00"), 1),
        (at("2026-01-01T12:15"), 0),
        (at("2026-01-02T00:00"), -1),
    ]


def test_late_click_merges_two_visits(lake):
    def make_click(time):
        return time, "PAGE_VIEW", f"2026-01-01T{time}", {"user_id": "u"}

    table = web.user_visits(lake)
    deliver_and_catch_up(
        lake,
        CLICKS,
        "user_visits",
        "2026-01-01T12:00",
        *map(make_click, ["10:00", "11:00", "11:30:01"]),
    )
    assert table.read().count() == 3
    deliver_and_catch_up(
        lake,
        CLICKS,
        "user_visits",
        "2026-01-02T10:30",
        make_click("10:30"),
        make_click("10:29:59"),
    )
    assert collect_sorted_rows(
        table.read(), "started_at", "ended_at", "event_count"
    ) == [
        (at("2026-01-01T10:00"), at("2026-01-01T11:00"), 3),
        (at("2026-01-01T11:30:01"), at("2026-01-01T11:30:01"), 1),
    ]


def test_late_click_promotes_unranked_product(lake):
    def make_click(event_id, product_id, occurred_at="2026-01-01T10:00"):
        return event_id, "PRODUCT_CLICK", occurred_at, {"product_id": product_id}

    table = web.trending_products(lake)
    deliver_and_catch_up(
        lake,
        CLICKS,
        "trending_products",
        "2026-01-01T10:00",
        *(make_click(p, p) for p in "abcd"),
    )
    delete_last_commit(table)
    deliver_and_catch_up(
        lake,
        CLICKS,
        "trending_products",
        "2026-01-02T09:45",
        make_click("e", "e", "2026-01-02T09:45"),
    )
    deliver_and_catch_up(
        lake, CLICKS, "trending_products", "2026-01-02T10:00", make_click("late", "d")
    )
    ranking = collect_sorted_rows(
        table.read(), "window_start", "trend_rank", "product_id", "event_count"
    )
    expected_revised = [(1, "d", 2), (2, "a", 1), (3, "b", 1)]
    expected_next_day = [(1, "e", 1)]
    assert [row[1:] for row in ranking] == expected_revised * 4 + expected_next_day * 4


def test_alerts_are_raised_on_timeout_then_retracted_or_resolved(lake):
    def make_order_event(order_id, status, day):
        return (
            f"{order_id}-{status}",
            f"ORDER_{status}",
            f"2026-01-0{day}",
            {"order_id": order_id},
        )

    def deliver_and_collect_alerts(landed_at, *events):
        deliver_and_catch_up(lake, ORDER_EVENTS, "shipping_alerts", landed_at, *events)
        alerts_df = orders.shipping_alerts(lake).read()
        return collect_sorted_rows(alerts_df, "order_id", "resolved_at")

    placed_events = [make_order_event(order_id, "PLACED", 1) for order_id in "abc"]
    assert deliver_and_collect_alerts("2026-01-03", *placed_events) == []
    assert deliver_and_collect_alerts("2026-01-03T00:15", placed_events[0]) == [
        ("a", None),
        ("b", None),
        ("c", None),
    ]
    assert deliver_and_collect_alerts(
        "2026-06-01",
        make_order_event("a", "SHIPPED", 3),
        make_order_event("b", "CANCELLED", 4),
    ) == [
        ("b", at("2026-01-04")),
        ("c", None),
    ]


def test_dashboard_deduplicates_messages_and_records_rejection_reasons(spark, lake):
    def enqueue_and_catch_up(*enqueue_times):
        body = json.dumps(
            {
                "event_id": "a",
                "event_type": " search",
                "occurred_at": "2026-01-01 10:14:00",
            }
        )
        rows = [
            {
                "message_id": 1,
                "feed": "clickstream",
                "enqueued_at": at(f"2026-01-01T{time}"),
                "body": body,
            }
            for time in enqueue_times
        ]
        dashboard.message_inbox_table(lake).append(
            make_dataframe(spark, "event_messages", rows)
        )
        catch_up(lake, "event_counts")

    enqueue_and_catch_up("10:13:59", "10:14")
    enqueue_and_catch_up("10:34", "10:34:01")
    catch_up(lake, "uncounted_messages")
    assert collect_sorted_rows(dashboard.event_counts(lake).read()) == [
        ("clickstream", "SEARCH", at("2026-01-01T10:00"), at("2026-01-01T10:15"), 1)
    ]
    assert collect_sorted_rows(dashboard.uncounted_messages(lake).read(), "reason") == [
        ("early",),
        ("late",),
    ]
