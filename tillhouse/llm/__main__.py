"""Run a corpus operator on a Parquet table and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bpe import BpeCodec
from tillhouse.llm.decontamination import cut_contaminated_spans, drop_contaminated
from tillhouse.llm.html_extraction import extract_main_text, infer_wrappers
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.lm_scoring import LanguageModel
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.neighbours import ForestIndex
from tillhouse.llm.quality import QualityClassifier
from tillhouse.session import LOCAL_MODE_LAUNCH_CONF, build_session

# Each operator takes the input and a reference DataFrame to fit on, search or compare against.
OPERATORS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "extract": lambda pages, reference: extract_main_text(
        pages, infer_wrappers(reference)
    ),
    "languages": lambda docs, reference: LanguageIdentifier.fit(reference).identify(
        docs
    ),
    "quality": lambda docs, reference: QualityClassifier.fit(reference).score(docs),
    "log-probabilities": lambda docs, reference: LanguageModel.fit(reference).score(
        docs
    ),
    "licences": lambda files, _: scan_licences(files),
    "drop-common-lines": lambda docs, _: drop_common_lines(docs),
    "drop-near-duplicates": lambda docs, _: drop_near_duplicates(docs),
    "drop-leaks": drop_contaminated,
    "cut-leaks": cut_contaminated_spans,
    "encode": lambda docs, reference: BpeCodec.compile(reference).encode(docs),
    "neighbours": lambda queries, reference: ForestIndex.build(reference).search(
        queries
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one operator with its default settings, in the given session or a new one."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument(
        "--against", help="the benchmark, or another table to learn from or search"
    )
    args = parser.parse_args(argv)
    if args.operator.endswith("-leaks") and not args.against:
        parser.error(f"{args.operator} needs the benchmark as --against")
    if spark is None:
        spark = (
            build_session("local[*]", LOCAL_MODE_LAUNCH_CONF)
            if args.local
            else build_session()
        )
    input_df, reference_df = map(
        spark.read.parquet, (args.input, args.against or args.input)
    )
    OPERATORS[args.operator](input_df, reference_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
