"""SCD Type 2 history: one row for each period in which a key's tracked values were unchanged.

Snapshots have one row per key and ``valid_from``, the delivery timestamp. A key's window partition
therefore grows with the number of deliveries, not with the number of duplicates they contained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build each key's versions, numbered from 1, with ``is_current`` and exclusive ``valid_to``.

    A snapshot starts a new version if it differs from the previous one under null-safe comparison.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values = struct(*tracked_cols)
    valid_to = lead("valid_from").over(window)
    return (
        snapshots.withColumn("_opens", ~values.eqNullSafe(lag(values).over(window)))
        .filter("_opens")
        .select(
            key,
            row_number().over(window).alias("version"),
            *tracked_cols,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def compute_scd2_changes(
    existing: DataFrame,
    snapshots: DataFrame,
    since: Column,
    key: str,
    tracked_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the versions to upsert into a history table and the versions to delete from it.

    ``snapshots`` must hold every snapshot of the affected keys from ``since`` onward, including
    those already merged, and ``existing`` is the stored history of those keys. Versions that
    started before ``since`` are used in place of the older snapshots.
    """
    columns = [key, *tracked_cols, "valid_from"]
    prior = existing.filter(col("valid_from") < since).select(*columns)
    versions = build_scd2_history(
        prior.unionByName(snapshots.select(*columns)), key, tracked_cols
    )
    deletes = existing.join(versions, [key, "version"], "left_anti")
    return versions.subtract(existing.select(*versions.columns)), deletes
