"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Every distinct page contributes to its host's wrapper, but pages are never grouped by host: each
task aligns the pages it reads, and the small partial wrappers are then shuffled and merged. Only
duplicate pages are shuffled in full, to deduplicate them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tillhouse.llm import wrappers
from tillhouse.llm.batches import Columns, map_batches, with_computed_columns
from tillhouse.llm.html_tokens import tokenize
from tillhouse.llm.main_content import extract_main_blocks
from tillhouse.llm.tables import (
    join_details,
    lookup_table,
    read_table,
    temp_column_name,
    as_valid_text,
)

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_SALT_BUCKETS = 64
_MAX_BUFFERED_HOSTS = 500
_ALIGNMENTS_PER_TRIM = 16
_SCHEMA = "host string, text string"

_parse_wrapper_cached = lru_cache(maxsize=256)(wrappers.from_json)


def extract_host(url_column: str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = regexp_extract(col(url_column).cast("string"), _HOST, 1)
    return nullif(lower(host), lit(""))


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one row of ``host`` and ``wrapper`` (see ``wrappers.from_json``) per host."""
    host_pages = pages.select(
        extract_host(url_column).alias("host"), as_valid_text(html_column).alias("text")
    )
    align_pages = partial(_align_by_host, read=_build_page_wrapper)
    merge_partials = partial(_align_by_host, read=wrappers.from_json)
    partials = map_batches(
        _deduplicate_pages(host_pages.filter(col("host").isNotNull())),
        _SCHEMA,
        align_pages,
    )
    # A large host has a partial wrapper from every task, so merge by salted key first, then by host.
    for keys in (["host", pmod(xxhash64("text"), lit(_SALT_BUCKETS))], ["host"]):
        partitioned = partials.repartition(*keys).sortWithinPartitions("host", "text")
        partials = map_batches(partitioned, _SCHEMA, merge_partials)
    return partials.withColumnRenamed("text", "wrapper")


def extract_main_text(
    pages: DataFrame,
    host_wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace the ``text`` column with each page's article, without boilerplate or markup.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined in page order with a blank line. Wrappers are inferred from ``pages`` unless
    the output of ``infer_wrappers`` is passed as ``host_wrappers``.

    Null or empty HTML, or a page with only boilerplate, yields empty text. A page without a host or
    a wrapper is processed on its own. Duplicate pages each get their full text, and long pages are
    not truncated. Other columns pass through.
    """
    if host_wrappers is None:
        host_wrappers = infer_wrappers(pages, url_column, html_column)
    wrapper_column = temp_column_name()
    wrapper_lookup = host_wrappers.select("host", col("wrapper").alias(wrapper_column))
    joined = join_details(pages, wrapper_lookup, {"host": extract_host(url_column)})
    source = struct(
        as_valid_text(html_column).alias("html"), col(wrapper_column).alias("wrapper")
    )
    return with_computed_columns(joined, source, "text string", _extract).drop(
        wrapper_column
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct``, but compare only rows whose hash occurs more than once."""
    digest = xxhash64("host", "text")
    counts = pages.groupBy(digest.alias("digest")).count()
    duplicate_digests = lookup_table(counts.filter(col("count") > 1).select("digest"))
    join_condition = digest == col("digest")
    unique, duplicates = (
        pages.join(duplicate_digests, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.distinct())


def _build_page_wrapper(html: str) -> wrappers.Term:
    return wrappers.build_page_wrapper(tokenize(html), keep_blocks=False)


def _align_by_host(
    batches: Iterator[pa.RecordBatch], read: Callable[[str], wrappers.Term]
) -> Iterator[Columns]:
    """Merge each host's rows into a wrapper, buffering a bounded number of hosts at a time.

    Input sorted by host yields exactly one row per host.
    """

    def prune_and_serialize() -> Columns:
        for wrapper in wrappers_by_host.values():
            wrappers.prune_wrapper(wrapper)
        return {
            "host": list(wrappers_by_host),
            "text": list(map(wrappers.to_json, wrappers_by_host.values())),
        }

    wrappers_by_host: dict[str, wrappers.Term] = {}
    for batch in batches:
        for host, text in zip(
            batch["host"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            incoming = read(text)
            if wrapper := wrappers_by_host.get(host):
                wrappers.merge_term(wrapper, incoming)
                if wrapper.pages % _ALIGNMENTS_PER_TRIM < incoming.pages:
                    wrappers.prune_wrapper(wrapper)
                continue
            if len(wrappers_by_host) >= _MAX_BUFFERED_HOSTS:
                yield prune_and_serialize()
                wrappers_by_host.clear()
            wrappers.prune_wrapper(incoming)
            wrappers_by_host[host] = incoming
    if wrappers_by_host:
        yield prune_and_serialize()


def _extract(pages: pa.StructArray) -> Columns:
    texts = []
    for row in pages.to_pylist():
        page = wrappers.build_page_wrapper(tokenize(row["html"]), keep_blocks=True)
        wrapper = _parse_wrapper_cached(row["wrapper"]) if row["wrapper"] else page
        texts.append("\n\n".join(extract_main_blocks(page, wrapper)))
    return {"text": texts}


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)
