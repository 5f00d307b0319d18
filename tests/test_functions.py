"""Tests for string parsing, money arithmetic, time functions, and CSV and JSON string columns."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, transform
from pyspark.sql.types import StructType

from tests.support import at, columns, collect_sorted_rows
from tillhouse.functions import csv_text, dates, json_text, money, parsing


def evaluate(spark, expression, inputs):
    df = columns(spark, n=range(len(inputs)), value=list(inputs))
    return [
        value
        for _, value in collect_sorted_rows(df.select("n", expression(col("value"))))
    ]


PARSER_CASES = {
    parsing.read_double: {
        " -1.5e2 ": -150.0,
        ".5": 0.5,
        "+5.": 5.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "12,50", "", "1\n", "\t1", None]
        ),
    },
    parsing.read_int: {
        "12.0": 12,
        "12.7": 12,
        "-12.7": -12,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1e999", "NaN", "１", "n/a"]),
    },
    parsing.read_boolean: {" TRUE ": True, "False": False, "?": None, "": None},
    parsing.read_timestamp: {
        "2026-03-25": at("2026-03-25"),
        " 2026-03-25 10:00:00.5 ": at("2026-03-25T10:00:00.5"),
        "2026-03-25T23:30:00-02:00": at("2026-03-26T01:30"),
        **dict.fromkeys(
            ["2026-02-30T10:00:00Z", "0000-00-00", "2026", "10:00:00", "now"]
        ),
    },
    parsing.read_date: {
        "2025-12-26T22:00:00-05:00": date(2025, 12, 27),
        "31/12/2025": None,
    },
    parsing.lower_label: {
        " WeB ": "web",
        "  ": "",
        "ÎLE\t": "île\t",
        "\xa0Web": "\xa0web",
    },
    money.round_money: {
        1.005: 1.01,
        -1.005: -1.01,
        10.005 - 5: 5.01,
        0.004: 0.0,
        1e15: 1e15,
    },
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parsers_return_expected_values(spark, reader):
    cases = PARSER_CASES[reader]
    assert dict(zip(cases, evaluate(spark, lambda _: reader("value"), cases))) == cases


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(10**11)) / 100 for _ in range(20_000)]
    df = columns(spark, amount=[float(amount) for amount in amounts])
    for num_partitions in (1, 7):
        total = df.repartition(num_partitions).agg(money.sum_money("amount")).first()[0]
        assert total == float(sum(amounts))


def test_seconds_and_window_starts_are_floored_including_before_epoch(spark):
    epoch = timestamp_micros(lit(0))
    micros = [-1, 0, 1_999_999]
    seconds = evaluate(
        spark, lambda n: dates.seconds_between(epoch, timestamp_micros(n)), micros
    )
    assert seconds == [-1, 0, 1]
    window_size = timedelta(minutes=15)
    starts = evaluate(
        spark,
        lambda n: dates.tumbling_window_start(timestamp_micros(n), window_size),
        micros,
    )
    assert starts == [at("1969-12-31T23:45"), at("1970-01-01"), at("1970-01-01")]


def parse_objects(spark, texts):
    schema = StructType().add("a", "string")
    return evaluate(spark, lambda text: json_text.parse_object(text, schema), texts)


def test_parse_object_is_case_sensitive_and_preserves_value_text(spark):
    cases = {
        ' {"b": [1, {"c": -2}], "a": "x \\" 3"}\n': 'x " 3',
        '{"b": "\\\\", "a": 12345678.50}': "12345678.50",
        '{"a":-1E+3}': "-1E+3",
        '{"a": true}': "true",
        '{"A": "x"}': None,
        "{}": None,
    }
    assert parse_objects(spark, cases) == [{"a": value} for value in cases.values()]


def test_parse_object_returns_null_unless_input_is_one_valid_object(spark):
    # Corrupted on purpose for this test.
    texts = [
        '{"a": "x", "b"',
        '{"a": "x"} y',
        '{"a": 1},{"a": 2}',
        '{"a": 1},{}]}',
        "{'a': 1}",
    ]
    texts += ['{"a": NaN}', '{"a": 01}', '{"a": 1.}', "{12: 3}", '{"a": "\\q", "b": 1}']
    texts += ['[{"a": 1}]', "null", '"a"', '""', "7", "", None]
    texts += [
        '{"a": "x"},{"_seal_of_text": "end"}]} junk',
        '{}],"items":[{},{"a": "x"}',
    ]
    assert parse_objects(spark, texts) == [None] * len(texts)


def test_csv_text_round_trips_csv_writer_output(spark):
    rng = random.Random(0)

    def random_field():
        return "".join(rng.choices('ab,"\n\r\\ é', k=rng.randrange(5)))

    files = [
        [[random_field() for _ in range(rng.randint(2, 4))] for _ in range(4)]
        for _ in range(300)
    ]
    files.append([['"x",\n' * 100_000, "y" * 500_000]])
    contents = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        contents.append(rng.choice(["", "\ufeff", "\r\n"]) + buffer.getvalue())

    def parse(content):
        return transform(csv_text.split_records(content), csv_text.split_fields)

    expected = [
        [[field or None for field in fields] for fields in records] for records in files
    ]
    assert evaluate(spark, parse, contents) == expected
