"""Deduplication and top-N selection that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import fits_a_broadcast
from tillhouse.session import materialize_as_table

DIGEST = "_digest"

_DIGESTS_PER_BUCKET = 64


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the ``order_by`` columns of each key's first row, sorted ascending with nulls first.

    Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    # Lead with a hash: the sort aggregate is slow to compare composite keys that share a prefix.
    group_cols = [xxhash64(*key), *key] if len(key) > 1 else key
    return (
        df.groupBy(*group_cols)
        .agg(F.min(struct(*order_by)).alias("_first"))
        .select("_first.*")
    )


def first_per_key_except(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    exempt: Column,
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but keep all ``exempt`` rows. Scans the input only once.

    Identical exempt rows are counted within each task and expanded again after the shuffle.
    """
    row = struct(*order_by)
    tagged_df = df.withColumn("_alone", when(exempt, struct(spark_partition_id(), row)))
    return (
        tagged_df.groupBy(xxhash64(*key), *key, "_alone")
        .agg(
            F.min(row).alias("_first"),
            greatest(count("_alone"), lit(1)).alias("_copies"),
        )
        .withColumn("_copies", explode(sequence(lit(1), "_copies")))
        .select("_first.*")
    )


def find_duplicate_digests(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return the ``xxhash64`` of each duplicate key as ``DIGEST``, shuffling only the hashes.

    A row whose hash is absent has a unique key. Hashes can collide, so the remaining rows must
    still be compared by key.
    """
    counts = df.groupBy(xxhash64(*key).alias(DIGEST)).count()
    return counts.filter(col("count") > 1).select(DIGEST)


def find_candidate_duplicates(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return all rows with a duplicate key, with a false positive rate of about 0.1%.

    Duplicate hashes are bucketed as two-byte fingerprints. One row per hash would exceed the
    broadcast limit ten times sooner, and without a broadcast every full input row is shuffled.
    """
    duplicate_digests = materialize_as_table(find_duplicate_digests(df, key))
    num_buckets = lit(duplicate_digests.count() // _DIGESTS_PER_BUCKET + 1)

    def split_digest(digest: Column) -> tuple[Column, Column]:
        return pmod(digest, num_buckets), shiftright(digest, 48).cast("short")

    bucket, fingerprint = split_digest(col(DIGEST))
    lookup_df = duplicate_digests.groupBy(bucket.alias("_bucket")).agg(
        collect_list(fingerprint).alias("_marks")
    )
    lookup_df = materialize_as_table(lookup_df)
    if fits_a_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    bucket, fingerprint = split_digest(xxhash64(*key))
    join_condition = (bucket == col("_bucket")) & array_contains("_marks", fingerprint)
    return df.join(lookup_df, join_condition, "left_semi")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies a window group limit (of up to 1000) before and after the shuffle, so each task
    emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
