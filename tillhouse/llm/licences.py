"""Licence detection for a file tree, using DataFrame functions only.

Licence files, comment headers and other notices are matched to templates by cosine similarity of
sparse TF-IDF vectors, computed with a join on terms. Passages are deduplicated across files before
matching. Files that declare no licence inherit from the nearest folder with a licence file.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.licence_templates import ALL_RIGHTS_RESERVED, default_templates
from tillhouse.llm.tables import (
    join_details,
    document_key,
    lookup_table,
    alias_columns,
    temp_column_name,
)
from tillhouse.operators.frames import literal_dataframe
from tillhouse.session import materialize_as_table

UNRECOGNISED = "NOASSERTION"
# Keywords that mark a passage as a candidate licence notice.
NOTICE_CUES = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|gpl|cc(?:0|[ -]by)"
# A template with none of these keywords contributes this many of its longest bigrams as cues.
_CUES_PER_TEMPLATE = 3
_LICENCE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:-[\w.-]*|\.(?:txt|md|rst|lesser))?$"
)
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++"
_COMMENT_DELIMITER = r"\"{3}|'{3}|<!--|-->|/\*|\*/"
_LINE_BREAK = r"\R"
_SENTENCE_BREAK = r"\R|(?<=[.!?]) +(?=\p{Lu})"
_PARAGRAPH_BREAK = r"\n\s*\n"
# A mid-sentence line break: before a lowercase letter, or after a comma or a lowercase word.
_SOFT_WRAP = r"\n(?:[ \t]*+(?=\p{Ll})|(?<=(?:,| \p{Ll}{1,15})\n)[ \t]*+(?=\S))"
# Approximate paragraph count of a short licence, including its title and disclaimer.
_SECTION_PARAGRAPHS = 8
# Penalise later matches: a licence file states its own licence before any it mentions or bundles.
_PENALTY_PER_PARAGRAPH = 0.01
# In a licence file, a match with lower term coverage is treated as a mention and ignored.
_MIN_COVERAGE = 0.25
_VERSION = r"^\d(?:\.\d+)?$"
# IDF for out-of-vocabulary terms: lower than a distinctive term's, higher than a stop word's.
_UNKNOWN_TERM_WEIGHT = 0.7


def scan_licences(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.6,
    cues: str = NOTICE_CUES,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add ``licence``, ``similarity``, ``licence_path`` and ``inherited`` columns for each file.

    ``templates`` has the columns ``licence`` and ``text``. Comments, lines, sentences, paragraphs
    and runs of paragraphs anywhere in a file are candidates if they match the ``cues`` regex, but
    never match a template for a different licence version. Templates that do not match ``cues``
    extend it with their own words. A licence file is also matched in full, with no cue required,
    and its earlier matches rank higher.

    The best match per file is selected, with ties broken by licence name, but any licence grant
    takes precedence over "all rights reserved". An unrecognised licence file is ``NOASSERTION``,
    which is also inherited because it overrides ancestor folders. All four columns are null when
    no licence applies.

    A null or empty text has no notice, and a file without a path inherits nothing. Every row is
    returned; rows that share a path are each matched on their own text. Other columns pass through,
    except that the new columns overwrite any with the same name.
    """
    if templates is None:
        schema = "licence string, text string"
        templates = literal_dataframe(files.sparkSession, schema, default_templates())
    path = col(path_column).cast("string")
    join_key = document_key(path_column, text_column) | {"id": path}
    texts = files.select(
        *alias_columns(join_key), col(text_column).cast("string").alias("text")
    )
    declared = materialize_as_table(
        _detect_declared_licences(texts, templates, min_similarity, cues)
    )
    folders = files.select(_parent_folder(path).alias("folder")).dropna().distinct()

    declared_column = temp_column_name()
    inherited_column = temp_column_name()
    joined = join_details(
        files, declared.withColumnRenamed("finding", declared_column), join_key
    )
    inherited = _resolve_inherited_licences(folders, declared).withColumnRenamed(
        "finding", inherited_column
    )
    joined = join_details(joined, inherited, {"folder": _parent_folder(path)})
    finding = coalesce(declared_column, inherited_column)
    output_columns = {
        "licence": finding["licence"],
        "similarity": 1 - finding["distance"],
        "licence_path": finding["path"],
        "inherited": when(finding.isNotNull(), col(declared_column).isNull()),
    }
    return joined.withColumns(output_columns).drop(declared_column, inherited_column)


def _detect_declared_licences(
    texts: DataFrame, templates: DataFrame, min_similarity: float, cues: str
) -> DataFrame:
    """Return the best ``finding`` for each file that has one. The struct sorts best first."""
    is_licence_file = col("id").rlike(_LICENCE_FILE)
    cues = _extend_cues(templates, cues)
    passages = materialize_as_table(_extract_passages(texts, is_licence_file, cues))
    matches = _find_nearest_templates(passages.dropDuplicates(["passage"]), templates)
    matches = lookup_table(matches.filter(1 - col("distance") >= min_similarity))
    is_mention = is_licence_file.eqNullSafe(True) & (col("coverage") < _MIN_COVERAGE)
    join_condition = (col("passage") == col("matched")) & ~is_mention
    precedence = when(col("licence").isNull(), 2).otherwise(
        (col("licence") == ALL_RIGHTS_RESERVED).cast("int")
    )
    finding_fields = {
        "standing": precedence,
        "doubt": col("distance") + _PENALTY_PER_PARAGRAPH * col("paragraph"),
        "distance": col("distance"),
        "licence": coalesce("licence", lit(UNRECOGNISED)),
        "path": col("id"),
    }
    return (
        passages.join(
            matches.withColumnRenamed("passage", "matched"), join_condition, "left"
        )
        .filter(col("licence").isNotNull() | is_licence_file)
        .groupBy("id", "version")
        .agg(F.min(struct(*alias_columns(finding_fields))).alias("finding"))
    )


def _extend_cues(templates: DataFrame, cues: str) -> str:
    """Extend the ``cues`` regex to cover the templates it misses, regardless of line wrapping."""
    extra_cues = set()
    for (text,) in templates.filter(~col("text").rlike(cues)).select("text").collect():
        words = re.findall(r"[^\W_]+", text)
        bigrams = sorted(pairwise(words), key=lambda pair: -len("".join(pair))) or [
            words
        ]
        extra_cues.update(
            r"[^\p{L}\p{N}]++".join(pair)
            for pair in bigrams[:_CUES_PER_TEMPLATE]
            if pair
        )
    return "|".join([f"(?:{cues})", *(f"(?iu:{cue})" for cue in sorted(extra_cues))])


def _extract_passages(
    texts: DataFrame, is_licence_file: Column, cues: str
) -> DataFrame:
    """Explode files into candidate passages, each with its ``text`` and ``passage`` hash.

    ``paragraph`` is the index of the passage's first paragraph in a licence file, and 0 otherwise.
    """

    def extract_notices(content: Column, *extra_candidates: Column) -> Column:
        segments = concat(
            regexp_extract_all(content, lit(_COMMENT_BLOCK), 0),
            split(content, _LINE_BREAK),
            split(content, _SENTENCE_BREAK),
            array(*extra_candidates),
        )
        return array_distinct(F.filter(segments, lambda segment: segment.rlike(cues)))

    def extract_passages_at(paragraph: Column, index: Column) -> Column:
        section = F.slice("paragraphs", index + 1, _SECTION_PARAGRAPHS)
        cue_flags = F.slice("cued", index + 1, _SECTION_PARAGRAPHS)
        truncated = when(is_licence_file, paragraph).otherwise(
            _truncate_after_last_cue(section, cue_flags)
        )
        notices = extract_notices(
            paragraph, paragraph, array_join(section, "\n\n"), truncated
        )
        return when(index == 0, array_union(notices, "as_written")).otherwise(notices)

    text = col("text")
    delimited = F.filter(
        split(text, _COMMENT_DELIMITER), lambda segment: segment.rlike(cues)
    )
    raw_passages = when(is_licence_file, array(text)).otherwise(
        concat(extract_notices(text), delimited)
    )
    normalised = regexp_replace(text, r"\r\n?", "\n")
    # Split source files before unwrapping, or code starting in lowercase would join its header.
    paragraphs = when(
        is_licence_file, split(_unwrap_lines(normalised), _PARAGRAPH_BREAK)
    ).otherwise(transform(split(normalised, _PARAGRAPH_BREAK), _unwrap_lines))
    candidates = transform("paragraphs", extract_passages_at)
    return (
        texts.filter(is_licence_file | text.rlike(cues))
        .fillna({"text": ""})
        .withColumns({"paragraphs": paragraphs, "as_written": raw_passages})
        .withColumn(
            "cued", transform("paragraphs", lambda paragraph: paragraph.rlike(cues))
        )
        .select("id", "version", posexplode(candidates).alias("paragraph", "text"))
        .withColumn("paragraph", when(is_licence_file, col("paragraph")).otherwise(0))
        .withColumn("text", explode("text"))
        .withColumn("passage", xxhash64("text"))
    )


def _truncate_after_last_cue(section: Column, cue_flags: Column) -> Column:
    """Truncate a section after the last paragraph that contains a cue.

    A final clause may lack a cue, so the next paragraph is kept if it is shorter than the notice.
    """
    end = array_max(
        transform(cue_flags, lambda has_cue, index: when(has_cue, index + 1))
    )
    notice = array_join(F.slice(section, 1, end), "\n\n")
    next_paragraph = get(section, end)
    return concat_ws(
        "\n\n", notice, when(length(next_paragraph) < length(notice), next_paragraph)
    )


def _unwrap_lines(text: Column) -> Column:
    return regexp_replace(text, _SOFT_WRAP, " ")


def _find_nearest_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the nearest ``licence`` and its cosine ``distance`` for each passage.

    Passages that share no terms with any template are omitted. If a passage and a template both
    have version numbers, they must share one. ``coverage`` is the fraction of the passage's terms
    that also appear in the template.
    """
    templates = templates.select("licence", "text").dropna().distinct()
    num_licences = templates.select("licence").distinct().count()
    keyed_templates = templates.withColumn("template", xxhash64("licence", "text"))
    doc_frequency = size(collect_set("licence").over(Window.partitionBy("term")))
    template_terms = _count_terms(keyed_templates, "template", "licence")
    template_terms = template_terms.withColumn(
        "idf", log((num_licences + 1) / doc_frequency)
    )
    posting = struct("template", "licence", "weight", "has_version")
    inverted_index = (
        _vectorise_terms(template_terms, "template")
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )
    passage_terms = _count_terms(passages, "passage").join(
        lookup_table(inverted_index), "term", "left"
    )
    # Round so that floating-point summation order cannot break ties between templates.
    distance = F.round(1 - F.sum(col("weight") * col("posting.weight")), 9)
    is_version_compatible = col("is_version") | ~(
        col("has_version") & col("posting.has_version")
    )
    aggregations = {
        "distance": distance,
        "coverage": count("*") / F.max("terms"),
        "versions_agree": bool_or(is_version_compatible),
    }
    return (
        _vectorise_terms(passage_terms.fillna({"idf": _UNKNOWN_TERM_WEIGHT}), "passage")
        .withColumn("posting", explode("postings"))
        .groupBy("passage", "posting.template", "posting.licence")
        .agg(*alias_columns(aggregations))
        .filter("versions_agree")
        .groupBy("passage")
        .agg(F.min(struct("distance", "licence", "coverage")).alias("best"))
        .select("passage", "best.*")
    )


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each word, version number and bigram in each ``text``."""
    normalised = regexp_replace(lower("text"), r"licen[sc]ed?", "license")
    normalised = regexp_replace(normalised, r"(?<=\d)\.0\b", "")
    words = regexp_extract_all(
        normalised, lit(r"\p{L}+?(?=v\d)|\p{L}+|\d+(?:\.\d+)?"), 0
    )
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    return (
        texts.select(*keys, words.alias("words"))
        .select(*keys, explode(concat("words", array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )


def _vectorise_terms(terms: DataFrame, key: str) -> DataFrame:
    """Add the L2-normalised TF-IDF ``weight``, the ``terms`` count per key, and version flags."""
    window = Window.partitionBy(key)
    is_version = col("term").rlike(_VERSION)
    weight = (1 + log("count")) * col("idf")
    return terms.withColumns(
        {
            "weight": weight / sqrt(F.sum(weight * weight).over(window)),
            "terms": count("*").over(window),
            "is_version": is_version,
            "has_version": bool_or(is_version).over(window),
        }
    )


def _resolve_inherited_licences(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the ``finding`` of the nearest licence file at or above each ``folder``, if any."""
    folder_licences = (
        declared.filter(col("id").rlike(_LICENCE_FILE))
        .groupBy(_parent_folder(col("id")).alias("ancestor"))
        .agg(F.min("finding").alias("finding"))
    )
    path_segments = regexp_extract_all("folder", lit("[^/]*/"), 0)
    return (
        folders.withColumn("steps", path_segments)
        .withColumn("depth", explode(sequence(lit(0), size("steps"))))
        .withColumn("ancestor", array_join(F.slice("steps", 1, col("depth")), ""))
        .join(lookup_table(folder_licences), "ancestor")
        .groupBy("folder")
        .agg(max_by("finding", "depth").alias("finding"))
    )


def _parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return regexp_extract(path, "(?s)^.*/", 0)
