"""Raw zone tests: reading external files and landing uploads, pulls and messages exactly once.

All customers, orders and corrupted payloads here are synthetic test data.
"""

import gzip
import json
import random
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    local_path,
    make_record,
    collect_sorted_rows,
    settings,
    stop_at_call,
)
from tillhouse.feeds import CUSTOMERS, FOOTFALL, ORDERS
from tillhouse.plans import bronze, messages, pulls, uploads
from tillhouse.sources import raw_files
from tillhouse.sources.location import Location
from tillhouse.sources.raw_zone import LandingError


def write_raw_files(lake, feed, day, files):
    folder = local_path(lake.raw.folder(feed)) / day
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (folder / name).write_bytes(maybe_compress(content.encode()))


def make_api_responses(spark, *pages):
    """Build order API responses from (pull ID, page, order IDs). Use None IDs for an HTTP 503."""
    rows = [
        {
            "response_id": response_id,
            "pull_id": pull_id,
            "feed": ORDERS.name,
            "page": page,
            "fetched_at": at(f"2026-01-0{1 + pull_id // 10}T10:00"),
            "http_status": 503 if order_ids is None else 200,
            "body": json.dumps(
                {"data": [{"order_id": order_id} for order_id in order_ids or []]}
            ),
        }
        for response_id, (pull_id, page, order_ids) in enumerate(pages)
    ]
    return make_dataframe(spark, "api_responses", rows)


@pytest.mark.parametrize("feed", [CUSTOMERS, ORDERS], ids=["csv", "json"])
def test_raw_zone_round_trips_arbitrary_text(spark, lake, feed):
    rng = random.Random(0)
    characters = 'a,,""\\\\\'# \t\n\n\r\r\0\x1a\x7f\x85\xa0\u2028\ufeff\uffff😀'

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(characters, k=rng.randrange(5)))
        )

    rows = [
        make_record(feed, **{name: random_text() for name in feed.columns})
        for _ in range(3000)
    ]
    rows += [
        make_record(feed, **dict.fromkeys(feed.columns, value))
        for value in (None, "", "x" * 10**6)
    ]
    source_df = make_dataframe(spark, feed, rows)
    lake.raw.land(feed, source_df)
    assert_same_rows(lake.raw.read(feed), source_df)


def test_csv_files_of_any_layout_are_read_by_header_name(spark, lake):
    landed_record = make_record(
        CUSTOMERS, "2026-01-01T06:00", customer_id="own", phone_number=""
    )
    lake.raw.land(CUSTOMERS, make_dataframe(spark, CUSTOMERS, [landed_record]))
    files = {
        "a b+[1].csv": (
            '\ufeffphone_number,note,customer_id\r\n+0012,x,c1\r\n\r\n"a,\n""b""\\",x,c2\r\n'
        ),
        "part-0.csv.gz": "customer_id,country\n c3 ,Norvesk\n",
        "header.csv": "customer_id,email\n",
        "empty.csv": "",
    }
    write_raw_files(lake, CUSTOMERS, "2026-01-01", files)
    assert collect_sorted_rows(
        lake.raw.read(CUSTOMERS), "customer_id", "phone_number", "landed_at"
    ) == [
        (" c3 ", None, at("2026-01-01")),
        ("c1", "+0012", at("2026-01-01")),
        ("c2", 'a,\n"b"\\', at("2026-01-01")),
        ("own", "", at("2026-01-01T06:00")),
    ]


def test_reads_json_arrays_and_json_lines(lake):
    files = {
        "array.json": json.dumps(
            [{"order_id": "a", "total_amount": 1.5}, {"extra": {}}]
        ),
        "indented.json.gz": json.dumps(
            [{"total_amount": "n/a", "order_id": "b"}], indent=2
        ),
        "empty.json": "[]",
        "lines.json": '{"order_id": "c"}\r\n\r\n{"order_id": "d"}\r\n',
        "lines.jsonl": '{"order_id": "e"}\n',
        "flush_left.json": '[\n{"order_id": "f"},\n{"order_id": "g"}\n]\n',
        "tight.json": '[{"order_id": "h"},\n{"order_id": "i"}]',
        "spread.json": json.dumps([{"order_id": "j"}, {"order_id": "k"}], indent=0),
        "objects.json": '{\n  "order_id": "l"\n}\n{\n  "order_id": "m"\n}',
    }
    write_raw_files(lake, ORDERS, "2026-01-01", files)
    assert collect_sorted_rows(lake.raw.read(ORDERS), "order_id", "total_amount") == [
        (None, None),
        ("a", "1.5"),
        ("b", "n/a"),
        *((order_id, None) for order_id in "cdefghijklm"),
    ]


def test_read_scans_only_requested_days(lake):
    write_raw_files(lake, ORDERS, "2026-01-01", {"orders.json": '[{"order_id": "a"}]'})
    write_raw_files(lake, ORDERS, "2026-01-02", {"orders.json": '[{"order_id": "b"}]'})
    first_day_df = lake.raw.read(ORDERS, last_day=date(2026, 1, 1))
    assert (
        collect_sorted_rows(first_day_df, "order_id"),
        len(first_day_df.inputFiles()),
    ) == ([("a",)], 1)
    assert collect_sorted_rows(lake.raw.read(ORDERS, first_day=date(2026, 1, 3))) == []


def load_twice(lake, feed):
    """Load bronze twice; return the second load's metrics and bad records sorted by file name."""
    for _ in range(2):
        metrics = bronze.merge_deliveries(lake, feed, lake.raw.read_with_faults(feed))
    bad_records_df = bronze.bad_records_table(lake, feed).read()
    file_name = substring_index("file", "/", -1)
    return metrics, collect_sorted_rows(
        bad_records_df.select(file_name, "reason", "record", "copies")
    )


def test_ragged_csv_records_are_loaded_and_logged_once_as_bad_records(lake):
    content = (
        'customer_id,country\nc1\nc2,5" disk\nc3,"a\n\nb",surplus\nc4,"open\nc5,x\n'
    )
    write_raw_files(
        lake, CUSTOMERS, "2026-01-01", {"ragged.csv": content, "notes.txt": "a\nb\n"}
    )
    metrics, bad_records = load_twice(lake, CUSTOMERS)
    assert collect_sorted_rows(
        lake.bronze(CUSTOMERS).read(), "customer_id", "country"
    ) == [
        ("c1", None),
        ("c2", '5" disk'),
        ("c3", "a\n\nb"),
        ("c4", '"open'),
        ("c5", "x"),
    ]
    assert (metrics.offered_rows, metrics.ragged_records, metrics.rejected_records) == (
        5,
        2,
        0,
    )
    assert bad_records == [
        ("ragged.csv", "ragged_record", "c1", 1),
        ("ragged.csv", "ragged_record", 'c3,"a\n\nb",surplus', 1),
    ]


def test_malformed_json_is_quarantined_once_and_valid_records_load(lake):
    files = {
        "cut.json": '[{"order_id": "lost"}, {"ord',
        "good.json": '[{"order_id": "a"}]',
        "mixed.jsonl": 'oops\n{"order_id": "b"}\noops\n{"order_id": "x\n{"order_id": "c"}\n',
    }
    write_raw_files(lake, ORDERS, "2026-01-01", files)
    metrics, bad_records = load_twice(lake, ORDERS)
    assert collect_sorted_rows(lake.bronze(ORDERS).read(), "order_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert (metrics.offered_rows, metrics.ragged_records, metrics.rejected_records) == (
        3,
        0,
        4,
    )
    assert bad_records == [
        ("cut.json", "unreadable_file", files["cut.json"], 1),
        ("mixed.jsonl", "malformed_record", "oops", 2),
        ("mixed.jsonl", "malformed_record", '{"order_id": "x', 1),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_external_files_are_split_across_tasks(spark, lake, line_end):
    ids = [f"{number:04}" for number in range(3000)]
    json_lines = line_end.join(json.dumps({"order_id": order_id}) for order_id in ids)
    multiline_csv = line_end.join(
        [
            "customer_id,country",
            *(f'{customer_id},"a\n{customer_id}"' for customer_id in ids),
        ]
    )
    write_raw_files(lake, ORDERS, "2026-01-01", {"orders.json": json_lines})
    write_raw_files(lake, CUSTOMERS, "2026-01-01", {"customers.csv": multiline_csv})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4099"}):
        orders = (
            lake.raw.read(ORDERS).withColumn("task", spark_partition_id()).toArrow()
        )
        customers = collect_sorted_rows(
            lake.raw.read(CUSTOMERS), "customer_id", "country"
        )
    assert (
        sorted(orders["order_id"].to_pylist()) == ids
        and len(set(collect_sorted_rows(orders, "task"))) > 10
    )
    assert customers == [(customer_id, f"a\n{customer_id}") for customer_id in ids]


def test_landing_moves_one_folder_per_day_regardless_of_file_count(spark, lake):
    rows = [
        make_record(ORDERS, f"2026-01-0{1 + n % 2}", order_id=f"{n}") for n in range(20)
    ]
    with (
        settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}),
        patch.object(
            Location, "move_to", autospec=True, side_effect=Location.move_to
        ) as mock_move,
    ):
        for _ in range(2):
            lake.raw.land(ORDERS, make_dataframe(spark, ORDERS, rows))
    assert (mock_move.call_count, len(lake.raw.read(ORDERS).inputFiles())) == (4, 40)


def test_land_pulls_is_idempotent_and_records_failed_pulls(spark, lake):
    initial_pages = [
        (1, 1, "ab"),
        (1, 2, ""),
        (1, 3, "x"),
        (2, 1, "y"),
        (2, 2, None),
        (3, 2, "z"),
    ]
    new_pages = [(4, 1, None), (4, 1, "a"), (4, 1, "w"), (4, 2, "")]
    for pages in (initial_pages, initial_pages + new_pages, new_pages):
        pulls.land_pulls(lake, ORDERS, make_api_responses(spark, *pages))
    assert collect_sorted_rows(lake.raw.read(ORDERS), "order_id") == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(pulls.failed_pulls_table(lake, ORDERS).read()) == [
        (2, 2),
        (3, 1),
    ]
    assert (
        len(list(local_path(lake.root).glob("raw/api/orders/2026-01-01/*/*.json"))) == 2
    )


@pytest.mark.parametrize(
    "moves", [0, 2, 3], ids=["unaccepted", "between days", "before receipts"]
)
def test_interrupted_landing_completes_on_retry(spark, lake, moves):
    responses_df = make_api_responses(
        spark, (1, 1, "a"), (1, 2, ""), (11, 1, "b"), (11, 2, "")
    )
    records_df = pulls.explode_pages(
        pulls.resolve_pagination(responses_df, ORDERS)
    ).checkpoint()
    with stop_at_call(Location, "move_to", moves):
        lake.raw.land_once(ORDERS, records_df, "pull_id")
    lake.raw.land_once(ORDERS, records_df, "pull_id")
    assert collect_sorted_rows(lake.raw.read(ORDERS), "order_id") == [("a",), ("b",)]


def test_landing_aborts_on_record_count_mismatch(spark, lake, monkeypatch):
    monkeypatch.setattr(raw_files, "count_records", lambda *_: 1)
    with pytest.raises(LandingError, match="1 of 2"):
        pulls.land_pulls(
            lake, ORDERS, make_api_responses(spark, (1, 1, "ab"), (1, 2, ""))
        )
    assert lake.raw.days(ORDERS) == []


def test_uploads_land_once_in_declared_column_order(spark, lake):
    content = "country,customer_id\nNorvesk,c1\ntoo,many,fields\n"
    upload = {
        "file_id": 7,
        "feed": CUSTOMERS.name,
        "landed_at": at("2026-01-01"),
        "content": content,
    }
    for _ in range(2):
        uploads.land_uploads(
            lake, CUSTOMERS, make_dataframe(spark, "batch_files", [upload])
        )
    (file,) = local_path(lake.root).glob("raw/batch/customer_master/2026-01-01/*/*.csv")
    assert file.read_text().splitlines() == [
        ",".join([*CUSTOMERS.columns, "landed_at"]),
        "c1,,,,,,,,,Norvesk,2026-01-01T00:00:00.000000Z",
    ]
    assert collect_sorted_rows(
        uploads.malformed_records_table(lake, CUSTOMERS).read()
    ) == [(7, 2, "too,many,fields")]


def test_messages_are_routed_once_to_feed_or_dead_letter_table(spark, lake):
    bodies = [
        ("footfall", '{"store_id": "s"}'),
        ("footfall", '{"store_id": "s'),
        ("weather", "{}"),
    ]
    rows = [
        {
            "message_id": message_id,
            "feed": feed,
            "enqueued_at": at("2026-01-01"),
            "body": body,
        }
        for message_id, (feed, body) in enumerate(bodies)
    ]
    for _ in range(2):
        messages.route_messages(lake, make_dataframe(spark, "event_messages", rows))
    events_df = messages.pushed_events_table(lake, FOOTFALL).read()
    assert (events_df.columns[2:], collect_sorted_rows(events_df, "store_id")) == (
        FOOTFALL.columns,
        [("s",)],
    )
    assert collect_sorted_rows(
        messages.dead_letter_table(lake).read(), "outcome", "body"
    ) == [
        ("malformed", '{"store_id": "s'),
        ("unknown_feed", "{}"),
    ]
