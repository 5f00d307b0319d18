"""A small archive with duplicate ids, timestamp ties on boundaries and dirty values in any field.

All values are synthetic, including the contact details and the corrupted payloads.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta

from tests.support import at, write_archive
from tillhouse import labels
from tillhouse.feeds import API_FEEDS, BATCH_FEEDS, EVENT_FEEDS, FEEDS, FieldType

LANDING_TIMES = [
    at(text)
    for text in (
        "2025-11-29T00:00",
        "2025-11-29T23:59:59.999999",
        "2026-01-01T06:30",
        "2026-02-22T00:00",
        "2026-02-28T23:45",
        "2026-03-01T00:00",
        "2026-03-01T00:15",
        "2026-03-02T23:45",
    )
]
DELAYS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-15, 0, 0, 15, 20, 30, 45, 60, 75, 120, 24 * 60, 48 * 60, 72 * 60)
    for micros in (0, 0, 0, 1, -1)
]
SCHEDULE_STEPS = [timedelta(minutes=15), timedelta(hours=1), timedelta(days=1)]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "Ünï😀",
    "#",
]
UNPARSEABLE_VALUES = ["", " ", "n/a", "NaN", "Infinity", "12,50", "31/12/2025"]
EXTREME_DATES = [
    "0001-01-03",
    "1582-10-10",
    "1969-12-31T23:59:59.5",
    "9999-11-25T10:00:00+14:00",
]
EDGE_CASE_VALUES = {
    FieldType.INT: [
        "2.0",
        "2.7",
        "-2.7",
        " 4 ",
        "1e1",
        "2147483647",
        "-2147483648",
        "2147483648",
        "1d",
    ],
    FieldType.DOUBLE: [
        "1.005",
        "-0.005",
        "-0.0",
        "123456.785",
        "1e2",
        ".5",
        "5.",
        " 7 ",
        "1e999",
    ],
    FieldType.BOOLEAN: ["TRUE", " False "],
    FieldType.DATE: [*EXTREME_DATES, "2026-02-30", "2026", "2026-01-01\t"],
    FieldType.TIMESTAMP: [
        *EXTREME_DATES,
        "2026-02-30T10:00:00Z",
        "2026-02-28T23:00:00.1234567",
        "10:00:00",
    ],
}
FIELD_CHOICES = {
    "channel": ["in_store", "in_store", "in_store", "web", "mobile_app"],
    "order_status": ["PENDING", "SHIPPED", "CANCELLED"],
    "status": ["DRAFT", "ACTIVE", "SHIPPED"],
    "category": ["Food", "Beauté", "Home"],
    "page_url": ["/", "/a", "/a?x=1#top", "/b#c?d", "/c", "/d", "?only"],
    "email": ["none", *(f"user{n}@mail.test" for n in range(150)), " USER1@mail.test "],
    "phone_number": [
        "-",
        "12345",
        *(f"+999 {n:06}" for n in range(150)),
        "(999) 000-001",
    ],
}
EVENT_TYPES = {
    "order_events": [*labels.ORDER_STEPS, labels.ORDER_PLACED, "ORDER_NOTED"],
    "clickstream": [
        labels.PAGE_VIEW,
        labels.PRODUCT_CLICK,
        labels.ADD_TO_CART,
        "SEARCH",
    ],
    "footfall": [labels.STORE_ENTRY, labels.STORE_EXIT],
}
# Cardinality of each id column; the first id is a hot key with a third of the rows.
ID_COUNTS = {
    "transaction_id": 3000,
    "event_id": 3000,
    "order_id": 90,
    "session_id": 40,
    "customer_id": 80,
    "product_id": 12,
    "campaign_id": 30,
}
ROW_COUNTS = {"customer_master": 120, "product_catalog": 90, "campaigns": 60}


def write_edge_case_archive(output_dir, seed=1):
    rng = random.Random(seed)
    tables = {
        feed.name: [
            _random_landed_record(rng, feed)
            for _ in range(ROW_COUNTS.get(feed.name, 900))
        ]
        for feed in FEEDS
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
    return write_archive(
        output_dir,
        **tables,
        api_responses=_random_api_responses(rng),
        event_messages=_random_event_messages(rng),
        batch_files=_random_batch_files(rng),
        delivery_log=_random_delivery_log(rng),
    )


def _random_landed_record(rng, feed):
    landed_at = rng.choice(LANDING_TIMES)
    return {**_random_record(rng, feed, landed_at), "landed_at": landed_at}


def _random_record(rng, feed, landed_at):
    return {
        field.name: _random_field_text(rng, feed, field, landed_at)
        for field in feed.fields
    }


def _random_field_text(rng, feed, field, landed_at):
    draw = rng.random()
    if draw < 0.04:
        return None
    if draw < 0.12:
        return rng.choice(
            EDGE_CASE_VALUES[field.kind] + UNPARSEABLE_VALUES
            if field.kind.is_typed
            else EDGE_CASE_STRINGS
        )
    if field.kind in (FieldType.DATE, FieldType.TIMESTAMP):
        timestamp = landed_at - rng.choice(DELAYS)
        with_offset = f"{(timestamp - timedelta(hours=5)).isoformat()}-05:00"
        return rng.choice(
            [timestamp.isoformat(" "), f" {timestamp.isoformat()}Z", with_offset]
        )
    if field.kind is FieldType.INT:
        return str(rng.randint(-1, 4))
    if field.kind is FieldType.DOUBLE:
        return rng.choice(["0", "9.99", "10", "10.00", "-3.5", "149.95"])
    if field.kind is FieldType.BOOLEAN:
        return rng.choice(["True", "false"])
    choices = (
        EVENT_TYPES[feed.name]
        if field.name == "event_type"
        else FIELD_CHOICES.get(field.name)
    )
    id_number = (
        0 if rng.random() < 1 / 3 else rng.randrange(ID_COUNTS.get(field.name, 3))
    )
    text = (
        rng.choice(choices)
        if choices
        else f"{field.name.removesuffix('_id').upper()}_{id_number}"
    )
    return rng.choice([text] * 20 + [f" {text.swapcase()} ", f"{text} ", f"{text}\t"])


def _random_json_record(rng, feed, landed_at):
    fields = [
        item
        for item in _random_record(rng, feed, landed_at).items()
        if rng.random() > 0.05
    ]
    fields += rng.choice(
        [[], [("meta", {"tags": ["a"]})], [("EVENT_ID", "wrong case")]]
    )
    rng.shuffle(fields)
    return {name: rng.choice([value] * 30 + [12.5, 7, True]) for name, value in fields}


def _maybe_corrupt(rng, body):
    corrupt_bodies = [
        None,
        "",
        "{}",
        "heartbeat",
        body[:-1],
        body[:25],
        f"{body} x",
        body * 2,
        f"[{body}]",
    ]
    return rng.choice(corrupt_bodies) if rng.random() < 0.12 else body


def _random_api_responses(rng):
    rows = []
    for pull_index in range(120):
        feed, fetched_at = rng.choice(API_FEEDS * 2 + EVENT_FEEDS), rng.choice(
            LANDING_TIMES
        )
        last_page = rng.choice([1, 2, 3, 4, 12])
        pages = [None] if feed in EVENT_FEEDS else [*range(last_page + 2), None]
        for page in pages * rng.choice([1, 2, 3]):
            page_size = 0 if page == last_page else rng.randint(page is not None, 3)
            data = [
                _random_json_record(rng, feed, fetched_at) for _ in range(page_size)
            ]
            data = rng.choice([data] * 60 + [None, {}, [None], [*data, 1]])
            rows.append(
                {
                    "pull_id": pull_index % 100,
                    "feed": feed.name,
                    "page": page,
                    "fetched_at": fetched_at + timedelta(seconds=rng.randrange(2)),
                    "http_status": rng.choice([200] * 20 + [500]),
                    "body": _maybe_corrupt(rng, json.dumps({"page": 1, "data": data})),
                }
            )
    rng.shuffle(rows)
    return [{**row, "response_id": response_id} for response_id, row in enumerate(rows)]


def _random_event_messages(rng):
    rows = []
    for message_id in range(500):
        feed = rng.choice(EVENT_FEEDS)
        enqueued_at = rng.choice(LANDING_TIMES)
        body = _maybe_corrupt(
            rng, json.dumps(_random_json_record(rng, feed, enqueued_at))
        )
        name = rng.choice([feed.name] * 20 + [feed.name.upper()])
        rows.append(
            {
                "message_id": message_id,
                "feed": name,
                "enqueued_at": enqueued_at,
                "body": body,
            }
        )
    return rows


def _random_batch_files(rng):
    rows = []
    for file_id in range(80):
        feed = rng.choice(BATCH_FEEDS)
        landed_at = rng.choice(LANDING_TIMES)
        header = rng.sample(
            [*feed.columns, "note"], len(feed.columns) + rng.choice([-1, 0, 1])
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.randrange(12)):
            fields = list(map(_random_record(rng, feed, landed_at).get, header))
            writer.writerow(rng.choice([fields] * 10 + [fields[1:], [*fields, ""], []]))
        content = buffer.getvalue()
        content = rng.choice(
            [content] * 8 + [content.rstrip("\r\n"), f"\n{content}", "", None]
        )
        rows.append(
            {
                "file_id": file_id,
                "feed": feed.name,
                "landed_at": landed_at,
                "content": content,
            }
        )
    return rows


def _random_delivery_log(rng):
    rows = []
    for log_id in range(400):
        scheduled_at = at("2026-03-01T06:00") + rng.randrange(-3, 4) * rng.choice(
            SCHEDULE_STEPS
        )
        status = rng.choice(["succeeded", "failed", "failed", None])
        rows.append({"log_id": log_id, "scheduled_at": scheduled_at, "status": status})
    return [{**row, "feed": rng.choice(FEEDS).name} for row in rows]
