"""Tests for data quality outputs, opt-in type inference and missed delivery detection."""

from tests.support import (
    at,
    columns,
    make_dataframe,
    measured_work,
    make_record,
    collect_sorted_rows,
    settings,
)
from tillhouse.feeds import INVENTORY, SALES
from tillhouse.operators import joins
from tillhouse.quality import deliveries, keys, outages, profiles, validation


def test_every_row_is_stored_unchanged_as_valid_or_quarantined(spark, lake):
    valid_record = make_record(INVENTORY, stock_on_hand="12.0", store_id=" ")
    invalid_record = make_record(
        INVENTORY, stock_on_hand="abc", store_id=None, reorder_level=""
    )
    quarantined_df = validation.quarantine(
        lake,
        INVENTORY,
        make_dataframe(spark, INVENTORY, [valid_record, valid_record, invalid_record]),
    )
    assert collect_sorted_rows(quarantined_df, "stock_on_hand", "reasons") == [
        ("abc", "missing:store_id,unreadable:reorder_level,unreadable:stock_on_hand")
    ]
    valid_df = lake.table("valid", INVENTORY.table).read()
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        make_dataframe(spark, INVENTORY, [valid_record, valid_record])
    )


def test_duplicate_audit_compares_only_rows_with_duplicate_keys(spark):
    rows = [make_record(SALES, transaction_id=f"{n}") for n in range(3000)]
    rows += [rows[0], make_record(SALES, "2026-01-05", transaction_id="0", store_id="")]
    rows += [make_record(SALES, transaction_id=None)] * 2
    with measured_work(spark) as metrics:
        duplicates = collect_sorted_rows(
            keys.find_duplicate_keys(
                keys.to_keyed_records(make_dataframe(spark, SALES, rows), SALES)
            )
        )
    assert duplicates == [
        (SALES.name, "0", None, None, 3, 2, 2, at("2026-01-02"), at("2026-01-05"))
    ]
    assert metrics["shuffled"] < len(rows) + 100


def test_duplicate_audit_limits_shuffle_with_many_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 5000)
    rows = [make_record(SALES, transaction_id=f"{n % 10_000}") for n in range(10_500)]
    keyed_df = keys.to_keyed_records(make_dataframe(spark, SALES, rows), SALES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with measured_work(spark) as metrics:
            duplicates = collect_sorted_rows(
                keys.find_duplicate_keys(keyed_df), "record_id", "copies"
            )
        assert duplicates == sorted((f"{n}", 2) for n in range(500))
        assert metrics["shuffled"] < 1.5 * len(rows)
        monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 0)
        assert (
            collect_sorted_rows(
                keys.find_duplicate_keys(keyed_df), "record_id", "copies"
            )
            == duplicates
        )


def test_inferred_types_are_applied_only_when_all_values_parse(spark):
    raw_df = columns(
        spark,
        whole=[" 1", "+2"],
        mixed=["1", "2.5"],
        flag=["TRUE", None],
        day=["2026-01-01", None],
        stray=["1", "n/a"],
    )
    assert collect_sorted_rows(profiles.with_inferred_types(raw_df)) == [
        (1, 1.0, True, at("2026-01-01"), "1"),
        (2, 2.5, None, None, "n/a"),
    ]


def make_landed_records(spark, feed, *landing_times):
    return make_dataframe(
        spark, feed, [make_record(feed, f"2026-01-{time}") for time in landing_times]
    )


def test_stalled_feed_has_ongoing_delivery_gap(spark):
    stalled_df = make_landed_records(spark, INVENTORY, "01T06", "03T06")
    active_df = make_landed_records(spark, SALES, "29T06", "30T06")
    assert collect_sorted_rows(
        deliveries.find_delivery_gaps({INVENTORY: stalled_df, SALES: active_df})
    ) == [
        (INVENTORY.name, at("2026-01-02"), at("2026-01-03"), 1, False),
        (INVENTORY.name, at("2026-01-04"), at("2026-01-30"), 26, True),
    ]


def test_outages_exclude_days_with_successful_attempts_or_landed_rows(spark):
    log_entries = [
        (1, "succeeded"),
        (2, "failed"),
        (2, "succeeded"),
        (3, "failed"),
        (3, "failed"),
    ]
    log_entries += [(4, "failed"), (7, "succeeded"), (9, "failed")]
    attempts = [
        {"feed": SALES.name, "scheduled_at": at(f"2026-01-0{day}T06"), "status": status}
        for day, status in log_entries
    ]
    outages_df = outages.find_outages(
        make_dataframe(spark, "delivery_log", attempts),
        {SALES: make_landed_records(spark, SALES, "04T06")},
    )
    assert [
        (start.day, end.day, *rest)
        for _, start, end, *rest in collect_sorted_rows(outages_df)
    ] == [
        (3, 3, 1, 1, "source_down", False),
        (5, 6, 2, 0, "scheduler_halted", False),
        (8, 9, 2, 1, "mixed", True),
    ]
