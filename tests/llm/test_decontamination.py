"""Tests for decontamination on handcrafted leaks and against reference SQL. Items are synthetic."""

import random

import pytest

from tests.llm.support import (
    run_duckdb_query,
    read_corpus_table,
    make_documents,
    with_colliding_columns,
)
from tests.support import measured_work, collect_sorted_rows
from tillhouse.llm import decontamination

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_removes_contaminated_spans_or_documents(spark, either_join):
    leak = f"Café: {BENCHMARK_ITEM.upper().replace(' ', ', ')}! Then é tiny-item, and the rest."
    clean = [
        "one two three four five six seven eight nine",
        "ten eleven tiny",
        "item",
        None,
    ]
    docs = make_documents(spark, [leak, *clean]).coalesce(1)
    benchmark = make_benchmark(spark, [BENCHMARK_ITEM, "Tiny item"])
    docs = with_colliding_columns(docs.sortWithinPartitions("doc_id"))
    redacted = decontamination.cut_contaminated_spans(docs, benchmark)
    remainder = "Café: ! Then é , and the rest."
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(
        enumerate([remainder, *clean])
    )
    filtered = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(filtered, "doc_id", "spans") == [
        (doc_id, "extra") for doc_id in range(1, 5)
    ]
    assert filtered.columns == redacted.columns == docs.columns


def test_handles_edge_case_rows(spark):
    benchmark = make_benchmark(
        spark,
        [BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM, "nameless", None, "?!"],
        [10, 9, 9, None, 1, 2],
    )
    long_text = "filler " * 300_000 + BENCHMARK_ITEM
    texts = [BENCHMARK_ITEM, None, "", "nameless", "nameless", "x", long_text]
    docs = make_documents(spark, texts, [None, 0, 1, 2, 2, 2, 3])
    actual = decontamination.find_contamination(
        with_colliding_columns(docs), with_colliding_columns(benchmark)
    )
    assert collect_sorted_rows(actual, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 11, 11, [9, 10]),
        (0, 0, 0, []),
        (1, 0, 0, []),
        (2, 1, 0, []),
        *[(2, 1, 1, [])] * 2,
        (3, 300_011, 11, [9, 10]),
    ]
    assert (
        decontamination.drop_contaminated(docs, make_benchmark(spark, [])).count() == 7
    )
    assert (
        decontamination.find_contamination(
            make_documents(spark, []), benchmark
        ).collect()
        == []
    )


def test_hits_for_duplicate_rows_are_shuffled_once_per_task(spark):
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "7L AS doc_id", f"'{BENCHMARK_ITEM}' AS text"
    )
    with measured_work(spark) as metrics:
        actual = decontamination.find_contamination(
            docs, make_benchmark(spark, [BENCHMARK_ITEM])
        )
        assert collect_sorted_rows(actual, "doc_id", "n_hit") == [(7, 11)] * 30_000
    assert metrics["shuffled"] < 100


def assert_report_matches_sql(spark, data_dir):
    tables = {
        name: read_corpus_table(data_dir, name) for name in ("documents", "benchmark")
    }
    expected = collect_sorted_rows(
        run_duckdb_query(decontamination.CONTAMINATION_REPORT_SQL, **tables)
    )
    assert {contaminated for *_, contaminated in expected} == {False, True}
    assert (
        collect_sorted_rows(decontamination.contamination_report(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("broadcast_hashes", [decontamination.BROADCAST_HASHES, 0])
def test_overlapping_ngrams_match_sql_for_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_hashes)
    rng = random.Random(0)

    def random_text(length):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "_", ".\n"]) for _ in range(length)
        )

    benchmark = make_benchmark(
        spark, [random_text(rng.randint(6, 14)) for _ in range(15)]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    make_documents(spark, list(map(random_text, range(150)))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_report_matches_sql(spark, str(tmp_path))


def test_sample_corpus_report_matches_sql(spark, archives):
    assert_report_matches_sql(spark, archives["sample"])
