"""Tests for each corpus pipeline stage on a synthetic corpus with injected defects."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.support import make_documents, random_prose, with_colliding_columns
from tests.support import collect_sorted_rows, stop_at_call
from tillhouse.session import materialize_as_table

BOILERPLATE, ITEM = (
    random_prose(random.Random(seed), 12) for seed in ("boilerplate", "item")
)


def corpus(spark, data_dir, texts, ids=None, languages=None):
    docs = make_documents(spark, texts, ids, lang=languages or [None] * len(texts))
    docs = with_colliding_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_targeted_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = ["aa", "bb"] * 60
    texts = dict(enumerate(random_prose(rng, 150, language) for language in languages))
    texts |= {200: None, 201: "", 202: "12345", 203: random_prose(rng, 50, "cc")}
    texts |= {210: BOILERPLATE} | {
        n: f"{random_prose(rng, 50)}\n{BOILERPLATE}" for n in range(211, 216)
    }
    texts |= {
        220: texts[0],
        221: f"{texts[1]} Ach.",
        230: f"{random_prose(rng, 99)} {ITEM}",
    }
    texts |= {240: random_prose(rng, 200_000), None: random_prose(rng, 50)}
    languages += [None] * (len(texts) + 1 - len(languages))
    docs = corpus(spark, tmp_path, [*texts.values(), texts[5]], [*texts, 5], languages)

    removed_by_stage, remaining_ids = {}, set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize_as_table(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        removed_by_stage[name] = remaining_ids - {
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        }
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "language_id": {200, 201, 202, 203},
        "line_dedup": {210},
        "near_dedup": {220, 221},
        "decontamination": {230},
    }
    assert collect_sorted_rows(
        docs.filter(col("text").contains(BOILERPLATE)), "doc_id"
    ) == [(215,)]
    assert docs.filter(col("n_chars") != length("text")).isEmpty()
    token_rows = collect_sorted_rows(
        corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    )
    assert len(token_rows) == len(remaining_ids) + 1
    assert all(
        4 * n_tokens == len(packed) > 0 and round_trips
        for _, n_tokens, packed, round_trips in token_rows
    )


def test_line_dedup_drops_documents_left_with_only_blank_lines(spark, tmp_path):
    docs = corpus(spark, tmp_path, [f"{BOILERPLATE}\n\n \r\n{ITEM}\n"] * 6)
    deduped_df = corpus_pipeline.remove_common_lines(spark, docs, str(tmp_path))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == collect_sorted_rows(
        docs.filter("doc_id = 5"), "doc_id", "text"
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_pass_through_null_and_empty_texts(spark, tmp_path, stage):
    docs = corpus(spark, tmp_path, [None, "", None, ""], [None, 1, 2, 3])
    assert len(stage(spark, docs, str(tmp_path)).collect()) == 4


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, tmp_path, capsys
):
    corpus(spark, tmp_path, [BOILERPLATE, BOILERPLATE, ITEM, "42"])
    output_dir = tmp_path / "prepared"
    with stop_at_call(corpus_pipeline, "drop_contaminated"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(output_dir))
    checkpoint_files = set(output_dir.glob("*/part-*"))
    assert {part.parent.name for part in checkpoint_files} == {
        "language_id",
        "line_dedup",
        "near_dedup",
    }

    corpus_pipeline.main([str(tmp_path), str(output_dir)], spark)
    new_files = set(output_dir.glob("*/part-*")) - checkpoint_files
    assert {part.parent.name for part in new_files} == {"decontamination", "bpe"}
    assert capsys.readouterr().out.split()[1::2] == ["3", "3", "2", "1", "1"]

    corpus(spark, tmp_path / "other", [])
    with pytest.raises(ValueError, match="holds the outcomes of"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "other"), str(output_dir)
        )


def test_handles_empty_corpus(spark, tmp_path):
    corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
