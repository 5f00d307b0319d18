"""Tests for word hashing, batching, the shared DataFrame helpers and the CLI."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from tests.llm.support import make_documents, split_lowercase_words
from tests.support import columns, collect_sorted_rows
from tillhouse.llm import batches, tables
from tillhouse.llm.__main__ import main
from tillhouse.llm.words import Words

TEXTS = strategies.lists(strategies.text("aAbÉé\0 \t\n\xa0", max_size=40), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.of(pa.array(["sliced away", *texts])[1:])
    expected = [word for text in texts for word in split_lowercase_words(text)]
    assert actual.counts.tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    pairs = set(zip(expected, actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(actual.hashes.tolist()))


def test_long_word_hash_depends_on_every_position():
    variants = [
        "a" * position + "b" + "a" * (2999 - position) for position in range(3000)
    ]
    assert len(np.unique(Words.of(pa.array(variants)).hashes)) == 3000


def test_slice_by_size_splits_input_and_covers_every_row_once():
    texts = pa.array(["a" * size for size in (0, 3, 50, 4, 4, 4, 0)])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in batches.slice_by_size(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 2


def test_groups_are_never_split_between_batches():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [4])
    ]
    groups = [
        group.tolist()
        for batch, offsets in batches.rebatch_by_group(input_batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]


def test_join_details_is_null_safe_and_overwrites_existing_columns(spark, either_join):
    df = columns(spark, key=[1, 2, None], detail=["old"] * 3)
    details = columns(spark, key=[1, None], detail=["one", "none"])
    joined = tables.join_details(df, details, {"key": col("key")})
    assert collect_sorted_rows(joined) == [(None, "none"), (1, "one"), (2, None)]


def test_lookup_table_is_broadcast_only_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    plans = [
        tables.lookup_table(spark.range(size))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
        for size in (10, 100)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


def test_most_frequent_never_exceeds_limit(spark):
    counts = columns(spark, count=[9, 5, 5, 1])
    assert [tables.most_frequent(counts, limit).count() for limit in range(5)] == [
        0,
        1,
        1,
        3,
        4,
    ]


def test_bounded_sample_downsamples_only_large_strata(spark):
    df = spark.range(10_000).withColumn("kind", col("id") < 50)
    sizes = dict(
        collect_sorted_rows(
            tables.bounded_sample(df, 200, ["id"], "kind").groupBy("kind").count()
        )
    )
    assert sizes[True] == 50 and 150 < sizes[False] < 250


def test_cli_runs_operator(spark, tmp_path):
    docs_path, benchmark_path, output_path = (
        str(tmp_path / name) for name in ("docs", "items", "output")
    )
    make_documents(spark, ["a leak here", "clean"]).write.parquet(docs_path)
    columns(spark, item_id=[1], text=["leak"]).write.parquet(benchmark_path)
    main(["cut-leaks", docs_path, output_path, "--against", benchmark_path], spark)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (0, "a  here"),
        (1, "clean"),
    ]
