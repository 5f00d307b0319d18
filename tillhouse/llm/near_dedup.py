"""Near-duplicate detection with MinHash LSH, odd sketches and exact verification of every link.

1. Compute a shingle-set fingerprint, LSH band keys and an odd sketch for each text in one pass.
2. Link documents with the same fingerprint and keep one as their representative.
3. Compare sketches within each LSH bucket to find candidate links. Their connected components are
   the *candidate groups*: no true link crosses a group boundary.
4. Fetch only the texts in candidate groups and verify links against their full shingle sets.

A large group spanning many blocks could make either comparison quadratic. To avoid this, an
oversized bucket is added to a candidate group without comparing sketches, and an oversized
candidate group is first split by an exact prefix filter.

Rows are compared by a surrogate ``id``, and only the final links are mapped back to ``document``.
This avoids skew when many different texts share a document id.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.group_links import PairPredicate, find_spanning_edges
from tillhouse.llm.odd_sketches import Sketcher, hamming_distances
from tillhouse.llm.prefix_filter import find_prefix_links
from tillhouse.llm.tables import (
    join_details,
    lookup_table,
    alias_columns,
    read_table,
    temp_column_name,
    as_valid_text,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_summary
from tillhouse.session import materialize_as_table

BLOCK_DOCUMENTS = 4096
_LARGE_GROUP_BLOCKS = 8
# Per-document overhead added to the text's byte length when sizing blocks of texts.
_DOCUMENT_BYTES = 1024
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)
_SKETCH_COLUMNS = ["id", "n_shingles", "sketch"]


def near_duplicate_components(
    docs: DataFrame,
    sketcher: Sketcher | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Each document is a set of five-word shingles, with A-Z lowercased; a shorter text is a single
    shingle. Sets with a Jaccard similarity of at least 0.75 are linked (see ``Sketcher``). Each
    connected component is identified by its smallest id, and only that document is kept.

    Null, empty and blank texts have no shingles and no links. Rows with a null id have no links and
    no component, and are kept. Rows with the same id are treated as one document, which can be
    linked through any of their texts. Other columns are ignored, and empty input returns no rows.
    """
    signatures_df, duplicates_df = _find_duplicates(
        docs, sketcher, block_documents, id_column, text_column
    )
    return join_details(signatures_df, duplicates_df, {"node": col("document")}).select(
        col("document").alias(id_column),
        "n_shingles",
        coalesce("root", "document").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as kept, with all their columns."""
    _, duplicates_df = _find_duplicates(
        docs, sketcher, block_documents, id_column, text_column
    )
    root_column = temp_column_name()
    join_key = {"node": col(id_column).cast("long")}
    return (
        join_details(docs, duplicates_df.toDF("node", root_column), join_key)
        .filter(col(root_column).isNull())
        .drop(root_column)
    )


def _find_duplicates(
    docs: DataFrame,
    sketcher: Sketcher | None,
    block_documents: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return every row's signature and the component ``root`` of each non-root ``node``."""
    sketcher = sketcher or Sketcher()
    text_hash = xxhash64(col(text_column).cast("string"))
    join_key = {"document": col(id_column).cast("long"), "version": text_hash}
    texts_df = docs.select(
        *alias_columns(join_key), as_valid_text(text_column).alias("text")
    )
    compute_signatures = partial(_compute_signatures, sketcher=sketcher)
    signatures_df = with_computed_columns(
        texts_df, col("text"), _SIGNATURE_SCHEMA, compute_signatures
    ).drop("text")
    signatures_df = materialize_as_table(
        signatures_df.withColumn("id", monotonically_increasing_id())
    )
    unique_df, exact_links_df = _deduplicate_exact(signatures_df)
    candidates_df = _assign_groups(
        _find_candidate_links(unique_df, sketcher, block_documents)
    )
    candidates_df = lookup_table(
        candidates_df.join(unique_df.select(*_SKETCH_COLUMNS, *join_key), "id")
    )
    candidate_texts_df = (
        texts_df.join(candidates_df, list(join_key)).drop(*join_key).distinct()
    )
    verified_links_df = _map_links_to_documents(
        _verify_candidates(candidate_texts_df, sketcher, block_documents), candidates_df
    )
    return signatures_df, connected_components(verified_links_df.union(exact_links_df))


def _map_links_to_documents(links_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Map both endpoints of each link, ``id`` and ``root``, to their ``document`` ids."""
    id_mapping_df = candidates_df.select("id", "document")
    return (
        links_df.join(id_mapping_df.toDF("id", "one"), "id")
        .join(id_mapping_df.toDF("root", "other"), "root")
        .select("one", "other")
    )


def _deduplicate_exact(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one signature per distinct non-empty shingle set, and links from its duplicates."""
    valid_df = signatures_df.filter(
        col("document").isNotNull() & (col("n_shingles") > 0)
    )
    duplicate_groups_df = (
        valid_df.groupBy("fingerprint")
        .agg(F.min("document"), min_by("id", "document"), count("*"))
        .toDF("fingerprint", "original", "original_id", "count")
        .filter(col("count") > 1)
    )
    joined_df = valid_df.join(lookup_table(duplicate_groups_df), "fingerprint", "left")
    is_representative = coalesce("original_id", "id") == col("id")
    return joined_df.filter(is_representative), joined_df.filter(
        ~is_representative
    ).select("document", "original")


def _find_candidate_links(
    signatures_df: DataFrame, sketcher: Sketcher, block_documents: int
) -> DataFrame:
    buckets_df = _find_band_collisions(signatures_df)
    is_oversized = col("count") > _LARGE_GROUP_BLOCKS * block_documents
    members_df = buckets_df.filter(~is_oversized).select(
        "group", "id", lit(1).alias("weight")
    )
    members_df = materialize_as_table(
        members_df.join(signatures_df.select(*_SKETCH_COLUMNS), "id")
    )
    sketch_links_df = find_spanning_edges(
        members_df, partial(_build_sketch_matcher, sketcher), block_documents
    )
    oversized_df = buckets_df.filter(is_oversized)
    min_ids_df = oversized_df.groupBy("group").agg(F.min("id").alias("first"))
    return sketch_links_df.union(
        join_summary(oversized_df, min_ids_df, ["group"]).select("id", "first")
    )


def _verify_candidates(
    candidates_df: DataFrame, sketcher: Sketcher, block_documents: int
) -> DataFrame:
    weighted_df = candidates_df.withColumn(
        "weight", octet_length("text") + _DOCUMENT_BYTES
    )
    block_bytes = block_documents * _DOCUMENT_BYTES
    regrouped_df = _split_large_groups(
        materialize_as_table(weighted_df), sketcher, block_bytes
    )
    return find_spanning_edges(
        regrouped_df, partial(_build_exact_matcher, sketcher), block_bytes
    )


def _assign_groups(links_df: DataFrame) -> DataFrame:
    """Return each linked ``id`` with its connected component as ``group``."""
    non_roots_df = connected_components(links_df)
    return non_roots_df.union(non_roots_df.select("root", "root").distinct()).toDF(
        "id", "group"
    )


def _split_large_groups(
    candidates_df: DataFrame, sketcher: Sketcher, block_bytes: int
) -> DataFrame:
    group_weights_df = candidates_df.groupBy("group").agg(
        F.sum("weight").alias("weight")
    )
    large_groups_df = group_weights_df.filter(
        col("weight") > _LARGE_GROUP_BLOCKS * block_bytes
    ).select("group")
    if large_groups_df.isEmpty():
        return candidates_df
    large_groups_df = lookup_table(large_groups_df)
    members_df = candidates_df.join(large_groups_df, "group", "left_semi").drop("group")
    regrouped_df = members_df.join(
        _assign_groups(find_prefix_links(members_df, sketcher)), "id"
    )
    return materialize_as_table(
        candidates_df.join(large_groups_df, "group", "left_anti").unionByName(
            regrouped_df
        )
    )


def _compute_signatures(texts: pa.Array, sketcher: Sketcher) -> Columns:
    shingles, offsets = sketcher.shingle_sets(texts)
    min_hashes = sketcher.min_hashes(shingles, offsets)
    hash_sums = [
        arrays.row_sums(hashes, offsets, np.uint64)
        for hashes in (shingles, arrays.splitmix64(shingles))
    ]
    bands = sketcher.band_keys(min_hashes)
    band_offsets = np.arange(len(texts) + 1) * bands.shape[1]
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": arrays.pack_rows(np.column_stack(hash_sums)),
        "bands": arrays.lists(bands.ravel().view(np.int64), band_offsets),
        "sketch": arrays.pack_rows(sketcher.odd_sketches(min_hashes)),
    }


def _find_band_collisions(signatures_df: DataFrame) -> DataFrame:
    """Return ``id``, band key (``group``) and bucket size (``count``) for colliding band keys."""
    bands_df = signatures_df.select("id", explode("bands").alias("group"))
    collisions_df = bands_df.groupBy("group").count().filter(col("count") > 1)
    return materialize_as_table(
        bands_df.join(materialize_as_table(collisions_df), "group")
    )


def _build_sketch_matcher(
    sketcher: Sketcher, batch: pa.RecordBatch, _tiles: np.ndarray
) -> PairPredicate:
    """Build a predicate that prefilters pairs by set size ratio and sketch Hamming distance."""
    sizes = batch["n_shingles"].to_numpy()
    sketches = arrays.unpack_rows(batch["sketch"], np.uint64, sketcher.sketch_words)

    def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_sizes = sizes[left]
        right_sizes = sizes[right]
        mask = _meets_threshold(
            np.minimum(left_sizes, right_sizes),
            np.maximum(left_sizes, right_sizes),
            sketcher.similarity,
        )
        distances = hamming_distances(
            sketches.take(left[mask], 0), sketches.take(right[mask], 0)
        )
        mask[mask] = distances <= sketcher.most_odd_bits
        return mask

    return may_match


def _build_exact_matcher(
    sketcher: Sketcher, batch: pa.RecordBatch, tiles: np.ndarray
) -> PairPredicate:
    """Build a predicate that checks exact Jaccard similarity after the sketch prefilter."""
    may_match = _build_sketch_matcher(sketcher, batch, tiles)
    shingles, offsets = sketcher.shingle_sets(batch["text"])
    sizes = np.diff(offsets)
    # Encode shingles separately per tile, so all tiles can mark their left sets in one array.
    unique_indices, codes = arrays.factorize(
        shingles ^ np.repeat(arrays.splitmix64(tiles), sizes)
    )
    in_left_set = np.zeros(len(unique_indices), bool)

    def get_shingle_codes(rows: np.ndarray) -> np.ndarray:
        return codes[arrays.concat_ranges(offsets[rows], sizes[rows])]

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = may_match(left, right)
        if mask.any():
            left, right = left[mask], right[mask]
            left_codes = get_shingle_codes(np.unique(left))
            in_left_set[left_codes] = True
            in_intersection = in_left_set[get_shingle_codes(right)]
            intersection_sizes = arrays.row_sums(
                in_intersection, arrays.sizes_to_offsets(sizes[right]), int
            )
            in_left_set[left_codes] = False
            union_sizes = sizes[left] + sizes[right] - intersection_sizes
            mask[mask] = _meets_threshold(
                intersection_sizes, union_sizes, sketcher.similarity
            )
        return mask

    return is_match


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: float
) -> np.ndarray:
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, so exact ties pass."""
    ratio = Fraction(str(threshold))
    return numerator * ratio.denominator >= denominator * ratio.numerator


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its near-duplicates, which is the one kept."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
