"""Check exact and approximate jobs that have no reference SQL against plain Python results."""

import bisect
import csv
import io
import json
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import assert_same_rows, at, collect_sorted_rows, run_reference_sql
from tillhouse.feeds import API_FEEDS, BATCH_FEEDS, CUSTOMERS, EVENT_FEEDS, FEEDS

pytestmark = pytest.mark.parametrize("archive", ["awkward", "sample"])


@pytest.fixture
def data_dir(archives, archive):
    return archives[archive]


def read_archive_rows(data_dir, table, *columns):
    return collect_sorted_rows(pq.read_table(f"{data_dir}/{table}.parquet"), *columns)


def parse_csv_records(content):
    """Return a dict for each valid CSV record and None for each malformed one."""
    header, *records = [
        row for row in csv.reader(io.StringIO(content or "", "")) if row
    ] or [[]]
    return [
        dict(zip(header, row)) if len(row) == len(header) else None for row in records
    ]


@pytest.mark.parametrize("job", ["land_batch_files"])
def test_landing_counts_files_and_records(job, data_dir, result):
    feed_keys = {feed.name: feed.key for feed in BATCH_FEEDS}
    daily_counts = defaultdict(Counter)
    for _, feed, landed_at, content in read_archive_rows(data_dir, "batch_files"):
        counts = daily_counts[feed, landed_at.date()]
        counts["files"] += 1
        for record in parse_csv_records(content):
            counts["landed" if record else "malformed"] += 1
            counts["keyless"] += bool(record) and not all(
                map(record.get, feed_keys[feed])
            )
    expected = [
        (
            *key,
            counts["files"],
            counts["landed"],
            counts["malformed"],
            counts["keyless"],
        )
        for key, counts in daily_counts.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["read_csv_by_header"])
def test_csv_fields_are_mapped_by_header_name(job, data_dir, result):
    expected = [
        (file_id, *(record.get(name) or None for name in CUSTOMERS.columns))
        for file_id, feed, _, content in read_archive_rows(data_dir, "batch_files")
        for record in parse_csv_records(content)
        if feed == CUSTOMERS.name and record
    ]
    assert_same_rows(result, expected)


def parse_csv_rows(content):
    return [row for row in csv.reader(io.StringIO(content or "", "")) if row]


def parse_json_object(text):
    """Parse a single JSON object, keeping numbers as strings. Return None for any other input."""
    try:
        value = json.loads(
            text or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("job", ["audit_schema_drift"])
def test_schema_drift_audit_detects_added_dropped_and_reordered_fields(
    job, data_dir, result
):
    payloads = defaultdict(list)
    for _, feed, landed_at, content in read_archive_rows(data_dir, "batch_files"):
        payloads[feed] += [
            (header, landed_at) for header in parse_csv_rows(content)[:1]
        ]
    for _, _, feed, _, fetched_at, status, body in read_archive_rows(
        data_dir, "api_responses"
    ):
        data = (parse_json_object(body) or {}).get("data")
        if (
            status == 200
            and isinstance(data, list)
            and all(isinstance(r, dict) for r in data)
        ):
            payloads[feed] += [(list(record), fetched_at) for record in data]
    expected = []
    for feed in BATCH_FEEDS + API_FEEDS + EVENT_FEEDS:
        seen_at = defaultdict(list)
        for names, received_at in payloads[feed.name]:
            known_fields = [
                name for name in dict.fromkeys(names) if name in feed.columns
            ]
            drifts = [
                ("unknown_field", name) for name in set(names) - set(known_fields)
            ]
            drifts += [
                ("absent_field", name) for name in set(feed.columns) - set(known_fields)
            ]
            if feed in BATCH_FEEDS and known_fields != sorted(
                known_fields, key=feed.columns.index
            ):
                drifts.append(("reordered", None))
            for drift in drifts:
                seen_at[drift].append(received_at)
        payload_count = len(payloads[feed.name])
        expected += [
            (feed.name, *key, len(t), payload_count, min(t), max(t))
            for key, t in seen_at.items()
        ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["encode_event_messages"])
def test_encoded_messages_round_trip_to_source_rows(job, data_dir, result):
    for feed in EVENT_FEEDS:
        decoded = []
        for feed_name, event_id, landed_at, message in collect_sorted_rows(result):
            if feed_name == feed.name:
                event = json.loads(message)
                assert "\n" not in message
                assert (list(event), event["event_id"]) == (feed.columns, event_id)
                decoded.append((*event.values(), landed_at))
        assert_same_rows(decoded, read_archive_rows(data_dir, feed.name))


@pytest.mark.parametrize("job", ["customer_identity_clusters"])
def test_customers_are_clustered_by_shared_email_or_phone(job, data_dir, result):
    ids_by_key = defaultdict(list)
    customers = read_archive_rows(
        data_dir, CUSTOMERS.name, "customer_id", "email", "phone_number"
    )
    for customer_id, email, phone in customers:
        email = (email or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", phone or "")
        if customer_id is not None:
            ids_by_key["self", customer_id] += [customer_id, customer_id]
            ids_by_key["email", email] += [customer_id] * ("@" in email)
            ids_by_key["phone", digits] += [customer_id] * (len(digits) >= 7)
    roots = brute_force.connected_components(
        [pair for ids in ids_by_key.values() for pair in pairwise(ids)]
    )
    sizes = Counter(roots.values())
    assert max(sizes.values()) > 2
    assert_same_rows(
        result,
        [(customer_id, root, sizes[root]) for customer_id, root in roots.items()],
    )


def read_dated_clicks(data_dir, *columns):
    clicks = run_reference_sql(
        "silver_clickstream", data_dir, "FROM stated WHERE occurred_at IS NOT NULL"
    )
    return collect_sorted_rows(clicks, *columns)


@pytest.mark.parametrize("job", ["page_importance"])
def test_pagerank_uses_page_transitions_within_sessions(job, data_dir, result):
    clicks = read_dated_clicks(
        data_dir, "session_id", "occurred_at", "event_id", "page_url"
    )
    views = [(session, re.split("[?#]", url)[0]) for session, _, _, url in clicks]
    transitions = [
        (a[1], b[1]) for a, b in pairwise(views) if a[0] == b[0] and a[1] != b[1]
    ]
    assert_same_rows(
        result, brute_force.page_ranks({page for _, page in views}, transitions)
    )


@pytest.mark.parametrize("job", ["approx_rolling_visitors"])
def test_visitor_estimates_are_within_five_percent(job, data_dir, result):
    daily_clicks = defaultdict(list)
    for occurred_at, session, user in read_dated_clicks(
        data_dir, "occurred_at", "session_id", "user_id"
    ):
        daily_clicks[occurred_at.date()].append((session, user))
    assert collect_sorted_rows(result, "event_date", "event_count") == sorted(
        (d, len(daily_clicks[d])) for d in daily_clicks
    )
    for day, _, *estimates in collect_sorted_rows(result):
        exact_id_sets = [{session for session, _ in daily_clicks[day]}] + [
            {
                user
                for d in daily_clicks
                if 0 <= (day - d).days < window_days
                for _, user in daily_clicks[d]
            }
            - {None}
            for window_days in (1, 7, 28)
        ]
        for estimate, ids in zip(estimates, exact_id_sets, strict=True):
            assert abs(estimate - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("job", ["approx_sale_value_quantiles"])
def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    job, data_dir, result
):
    sales = run_reference_sql("silver_sales_transactions", data_dir)
    groups = defaultdict(list)
    for price, sold_at, channel in collect_sorted_rows(
        sales, "total_price", "transaction_date", "channel"
    ):
        if sold_at and price is not None:
            groups[sold_at.date().replace(day=1), channel].append(price)
    assert collect_sorted_rows(result, "sale_month", "channel") == sorted(groups)
    for month, channel, count, min_price, max_price, *estimates in collect_sorted_rows(
        result
    ):
        values = groups[month, channel]
        assert (count, min_price, max_price) == (len(values), values[0], values[-1])
        for q, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect.bisect_left(values, value) + 1, bisect.bisect(values, value) + 1
            )
            assert any(abs(rank - q * count) <= 0.002 * count + 1 for rank in ranks)


@pytest.mark.parametrize("job", ["approx_heavy_pages"])
def test_heavy_hitters_include_frequent_pages_and_exclude_rare_pages(
    job, data_dir, result
):
    counts = Counter(
        run_reference_sql("silver_clickstream", data_dir)["page_url"].to_pylist()
    )
    total = counts.total()
    for url, estimate, total_events in collect_sorted_rows(result):
        assert total_events == total
        assert (
            counts[url] >= 0.004 * total
            and abs(estimate - counts[url]) <= 0.001 * total
        )
    heavy_hitters = {url for url, count in counts.items() if count >= 0.005 * total}
    assert heavy_hitters and heavy_hitters <= set(result["page_url"].to_pylist())
