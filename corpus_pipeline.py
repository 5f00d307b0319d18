"""From raw documents to token ids: language ID, line dedup, near-dedup, decontamination and BPE.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve their input columns, including extra ones, and every stage handles empty input and nulls
in any column. Duplicate rows are treated as one document and are kept or dropped together.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillhouse.llm.bpe import BpeCodec
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.tables import read_table
from tillhouse.session import LOCAL_MODE_LAUNCH_CONF, build_session, new_checkpoint_path
from tillhouse.sources.location import Location

_CORPUS_METADATA_FILE = "_corpus.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``lang``."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents that become blank as a result."""
    cleaned = drop_common_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return filtered.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire short item, with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and round-trip flag. Null text is treated as empty."""
    encoded = BpeCodec.compile(docs).round_trip(docs)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id", "n_tokens", "packed_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, writing each stage's output to the shared checkpoint directory."""
    return run_with_checkpoints(spark, sf_dir, new_checkpoint_path(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``output_dir/<stage name>``.

    A stage's directory appears only once it is complete, so a rerun resumes after an interruption.
    The corpus must not change between runs. Checkpoints of another corpus raise ``ValueError``.
    """
    output = Location.of(spark, output_dir)
    corpus_path = str(Location.of(spark, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    recorded_path = (output / _CORPUS_METADATA_FILE).read_note()
    if recorded_path is None:
        (output / _CORPUS_METADATA_FILE).write_note(corpus_path)
    elif recorded_path != corpus_path:
        raise ValueError(
            f"{output} holds the outcomes of {recorded_path}, not of {corpus_path}"
        )
    for name, stage in STAGES:
        if not (output / name).exists():
            with output.staging() as staging:
                stage(spark, docs, sf_dir).write.parquet(str(staging / name))
                (staging / name).move_to(output / name)
        docs = spark.read.parquet(str(output / name))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the corpus pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets each stage's outcome")
    args = parser.parse_args(argv)
    if spark is None:
        spark = (
            build_session("local[*]", LOCAL_MODE_LAUNCH_CONF)
            if args.local
            else build_session()
        )
    run_with_checkpoints(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
