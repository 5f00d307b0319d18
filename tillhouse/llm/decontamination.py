"""Benchmark decontamination: find and remove the word windows that documents share with test items.

The hashes of all benchmark windows (word n-grams) are broadcast, and each task uses them to
prefilter its documents' windows. The few candidates are verified by a join on the exact phrase,
which also supplies the matching item ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    length,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    zip_with,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    slice_text_batches,
    with_computed_columns,
)
from tillhouse.llm.tables import (
    join_details,
    document_key,
    lookup_table,
    alias_columns,
    read_table,
    temp_column_name,
    as_valid_text,
)
from tillhouse.llm.words import Words, build_translation_table
from tillhouse.session import materialize_as_table

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS places(place)
), document_windows AS (
    SELECT id, place, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM split, (SELECT DISTINCT width FROM items),
         unnest(generate_series(1, len(words) - width + 1)) AS places(place)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

WINDOW_WORDS = 10
# Maximum number of hashes to broadcast in full (32 MB). Above this, only the bitmap is broadcast.
BROADCAST_HASHES = 1 << 22
_MAX_BITMAP_BITS = 28
_SPARE_BITMAP_BITS = 6
_ALPHANUMERIC_WORDS = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPANS = "array<struct<start: int, stop: int>>"
_SCAN_SCHEMA = (
    "n_words long, "
    "candidates array<struct<word: int, width: int, start: int, stop: int, phrase: binary>>"
)


@dataclass(frozen=True)
class WindowSet:
    """Benchmark window hashes, prefiltered by a cache-friendly bitmap of their leading bits."""

    widths: list[int]
    bitmap_bits: int
    bitmap: np.ndarray
    hashes: np.ndarray | None

    @classmethod
    def gather(cls, windows: DataFrame) -> WindowSet:
        """Build the set from a materialized table of ``hash`` and ``width``, in bounded memory."""
        count, widths = windows.agg(F.count("*"), collect_set("width")).first()
        bits = min(count.bit_length() + _SPARE_BITMAP_BITS, _MAX_BITMAP_BITS)
        cells = (
            windows.select(
                shiftrightunsigned("hash", 64 - bits).cast("int").alias("bit")
            )
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, bit & 63)")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (bits - 6), np.uint64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
        hashes = None
        if count <= BROADCAST_HASHES:
            hashes = np.unique(
                windows.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
            )
        return cls(sorted(widths), bits, bitmap, hashes)

    def positions_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the set, with no false negatives."""
        bit = hashes >> (64 - self.bitmap_bits)
        positions = np.flatnonzero(
            self.bitmap[(bit >> 6).view(np.int64)] >> (bit & 63) & 1
        )
        if self.hashes is None:
            return positions
        return positions[arrays.find(self.hashes, hashes[positions])[0]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``width`` consecutive words of an item, or the whole item if it is shorter. The result has
    one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any matching window),
    the sorted ``item_ids`` of the matching items, and ``spans`` (the UTF-8 byte ranges of
    contiguous matched words).

    Null and empty texts have no words, in either input. Duplicate items count once, and an item
    with a null id still matches but is not listed. Duplicate rows and rows with a null id are
    evaluated on their own text. An empty benchmark matches nothing. Other columns are ignored.
    """
    scanned, findings = _scan(docs, benchmark, width, id_column, text_column)
    empty_item_ids = array().cast(findings.schema["item_ids"].dataType)
    return join_details(
        scanned, findings, {name: col(name) for name in ("id", "version")}
    ).select(
        col("id").alias(id_column),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", empty_item_ids).alias("item_ids"),
        coalesce("spans", array().cast(_SPANS)).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    annotated, spans_column = _with_spans(
        docs, benchmark, width, id_column, text_column
    )
    return annotated.filter(col(spans_column).isNull()).drop(spans_column)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows, with the spans found by ``find_contamination`` removed from the text."""
    annotated, spans_column = _with_spans(
        docs, benchmark, width, id_column, text_column
    )
    bytes_column = temp_column_name()

    def slice_text(start: Column, stop: Column) -> Column:
        return substring(bytes_column, start + 1, stop - start).cast("string")

    starts = array_prepend(col(spans_column)["stop"], 0)
    stops = array_append(col(spans_column)["start"], length(bytes_column))
    clean_text = array_join(zip_with(starts, stops, slice_text), "")
    return (
        annotated.withColumn(bytes_column, as_valid_text(text_column).cast("binary"))
        .withColumn(text_column, coalesce(clean_text, text_column))
        .drop(spans_column, bytes_column)
    )


def _with_spans(
    docs: DataFrame, benchmark: DataFrame, width: int, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a spans column (null for clean documents), and that column's name."""
    _, findings = _scan(docs, benchmark, width, id_column, text_column)
    key = document_key(id_column, text_column)
    spans_column = temp_column_name()
    return (
        join_details(
            docs, findings.select(*key, col("spans").alias(spans_column)), key
        ),
        spans_column,
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every document, and the findings for those with a verified match."""
    windows = materialize_as_table(_build_item_windows(benchmark, width))
    window_set = docs.sparkSession.sparkContext.broadcast(WindowSet.gather(windows))
    key = document_key(id_column, text_column)
    texts = docs.select(*alias_columns(key), as_valid_text(text_column).alias("text"))
    scanned = materialize_as_table(
        with_computed_columns(
            texts,
            col("text"),
            _SCAN_SCHEMA,
            lambda texts: _find_candidate_windows(texts, window_set.value),
        ).drop("text")
    )
    phrases = windows.groupBy("phrase").agg(collect_set("item_id").alias("item_ids"))
    # Deduplicate to avoid skew: all hits of a heavily duplicated row would otherwise go to one task.
    candidate_docs = scanned.filter(size("candidates") > 0).dropDuplicates(list(key))
    hits = candidate_docs.select(*key, inline("candidates")).join(
        lookup_table(phrases), "phrase"
    )
    return scanned.drop("candidates"), _summarise_hits(hits, list(key))


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select("item_id", as_valid_text("text").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, hash long, width int, phrase binary"
    return map_batches(items, schema, partial(_item_windows_kernel, width=width))


def _item_windows_kernel(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"], _ALPHANUMERIC_WORDS)
        windows = words.shingles(width)
        yield {
            "item_id": batch["item_id"].take(
                arrays.sizes_to_row_indices(np.diff(windows.bounds))
            ),
            "hash": windows.hashes.view(np.int64),
            "width": windows.widths,
            "phrase": words.phrases(windows.firsts, windows.widths),
        }


def _find_candidate_windows(texts: pa.Array, window_set: WindowSet) -> Columns:
    """Return each text's word count and the windows whose hashes may be in ``window_set``."""
    words = Words.of(texts, _ALPHANUMERIC_WORDS)
    starts = widths = np.empty(0, np.int64)
    for width in window_set.widths:
        candidates = window_set.positions_in(words.window_hashes(width))
        starts = np.append(starts, candidates)
        widths = np.append(widths, np.full(len(candidates), width))
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    in_bounds = np.flatnonzero(starts + widths <= words.bounds[text_indices + 1])
    in_bounds = in_bounds[np.argsort(starts[in_bounds])]
    starts = starts[in_bounds]
    widths = widths[in_bounds]
    text_indices = text_indices[in_bounds]
    fields = {
        "word": starts - words.bounds[text_indices],
        "width": widths,
        "start": words.starts[starts] - words.byte_bounds[text_indices],
        "stop": words.ends[starts + widths - 1] - words.byte_bounds[text_indices],
        "phrase": words.phrases(starts, widths),
    }
    candidates = pa.record_batch(fields).to_struct_array()
    offsets = np.searchsorted(starts, words.bounds)
    return {"n_words": words.counts, "candidates": arrays.lists(candidates, offsets)}


def _summarise_hits(hits: DataFrame, key: list[str]) -> DataFrame:
    """Merge overlapping and adjacent windows into spans, then aggregate them per document."""
    window_spec = Window.partitionBy(*key).orderBy("word", "width")
    hit_end = col("word") + col("width")
    prev_max_end = F.max(hit_end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    return (
        hits.withColumn("after_gap", col("word") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy(*key, "run")
        .agg(
            (F.max(hit_end) - F.min("word")).alias("n_hit"),
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            ),
            distinct_item_ids.alias("item_ids"),
        )
        .groupBy(*key)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            array_sort(collect_list("span")).alias("spans"),
            distinct_item_ids.alias("item_ids"),
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
