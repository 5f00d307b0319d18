"""Line-level deduplication: drop lines shared by many documents, using DataFrame functions only.

Lines are shuffled as 128-bit hashes. Document text is shuffled at most once, for the join with the
line positions to drop, and not at all when those positions are few enough to broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.tables import (
    join_details,
    document_key,
    lookup_table,
    alias_columns,
    read_table,
    temp_column_name,
)
from tillhouse.session import materialize_as_table

LINE_DEDUP_DIGESTS_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove common lines and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are normalised for comparison by trimming ASCII whitespace and lowercasing A-Z. A
    normalised line is common if it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. It is kept only in the document with the largest id.

    Every row is returned. A null or empty text counts as one empty line and is left unchanged. Rows
    that share an id count as one document, as do rows with a null id, which sorts first. Other
    columns pass through, except that the two counts overwrite any columns with the same name.
    """
    join_key = document_key(id_column, text_column)
    lines = split(coalesce(col(text_column).cast("string"), lit("")), "\n")
    line_hashes = materialize_as_table(
        docs.select(*alias_columns(join_key), lines.alias("lines"))
        .select(*join_key, posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_length)
        .withColumn("line", _ascii_lower(col("line")))
        .select(*join_key, "position", xxhash64("line"), xxhash64(lit(1), "line"))
        .toDF(*join_key, "position", *_HASH_COLUMNS)
    )
    # Deduplicate by line hash and document first so a very frequent line does not become a hot key.
    common_lines = (
        line_hashes.select(*_HASH_COLUMNS, "id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.max("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    dropped_column = temp_column_name()
    lines_column = temp_column_name()
    dropped_positions = (
        line_hashes.join(lookup_table(common_lines), _HASH_COLUMNS)
        .filter(~col("id").eqNullSafe(col("keeper")))
        .groupBy(*join_key)
        .agg(collect_set("position").alias(dropped_column))
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_column) - 1), dropped_column
    )
    deduped_text = array_join(
        transform(retained_positions, lambda pos: get(lines_column, pos)), "\n"
    )
    is_unchanged = col(dropped_column).isNull()
    output_columns = {
        text_column: when(is_unchanged, col(text_column)).otherwise(deduped_text),
        "n_lines": size(lines_column).cast("long"),
        "n_dropped": when(is_unchanged, 0).otherwise(size(dropped_column)).cast("long"),
    }
    return (
        join_details(docs, dropped_positions, join_key)
        .withColumn(lines_column, lines)
        .withColumns(output_columns)
        .drop(dropped_column, lines_column)
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate``, but it also lowercases non-ASCII letters, so it is
    used only for ASCII text.
    """
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    deduped_docs = drop_common_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped_docs.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )
