"""Tests for line deduplication: boundary cases and parity with the reference SQL."""

import random

from tests.llm.support import (
    run_duckdb_query,
    read_corpus_table,
    make_documents,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.line_dedup import (
    LINE_DEDUP_DIGESTS_SQL,
    drop_common_lines,
    line_dedup_digests,
)

LINE = "Forty code points, with an é, stand here"


def test_keeps_common_line_only_in_last_document(spark, either_join):
    variants = [LINE, f" \t{LINE}\r", LINE.replace("F", "f"), f"a\n{LINE}\n\n{LINE}\nb"]
    non_duplicates = [LINE.replace("é", "É"), f"\xa0{LINE}"]
    docs = make_documents(spark, [*variants, f"{LINE}\n{LINE}", *non_duplicates])
    assert collect_sorted_rows(drop_common_lines(docs)) == [
        *((doc_id, "", 1, 1) for doc_id in range(3)),
        (3, "a\n\nb", 5, 2),
        (4, f"{LINE}\n{LINE}", 2, 0),
        (5, non_duplicates[0], 1, 0),
        (6, non_duplicates[1], 1, 0),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    texts = [f"{LINE[:-1]}\n{LINE}\n{LINE}"] * 5 + [f" {LINE[:-1]} "] * 2
    docs = make_documents(spark, texts, [0, 1, 2, 3, 3, 4, 5])
    assert set(collect_sorted_rows(drop_common_lines(docs), "n_dropped")) == {(0,)}


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([LINE, "own"] * 100_000)
    texts = [None, "", LINE, LINE, f"x\n{LINE}", long_text, LINE]
    ids = [0, 1, None, 2, 2, 3, 4]
    deduped_df = drop_common_lines(
        with_colliding_columns(make_documents(spark, texts, ids)), min_documents=4
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped", "line"
    ) == [
        (None, "", 1, 1, "extra"),
        (0, None, 1, 0, "extra"),
        (1, "", 1, 0, "extra"),
        (2, "", 1, 1, "extra"),
        (2, "x", 2, 1, "extra"),
        (3, "\n".join(["own"] * 100_000), 200_000, 100_000, "extra"),
        (4, LINE, 1, 0, "extra"),
    ]
    assert drop_common_lines(make_documents(spark, [])).collect() == []


def test_digests_match_reference_sql(spark, archives, tmp_path):
    rng = random.Random(0)
    lines = [f"{pad}{LINE}{n}{pad}" for n in range(40) for pad in ("", "\v ")] + [
        "",
        "short",
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(6))) or None for _ in range(80)
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), archives["sample"]):
        expected = run_duckdb_query(
            LINE_DEDUP_DIGESTS_SQL, documents=read_corpus_table(data_dir, "documents")
        )
        assert collect_sorted_rows(
            line_dedup_digests(spark, data_dir)
        ) == collect_sorted_rows(expected)
