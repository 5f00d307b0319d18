"""Prefix filtering: split a large group of candidate documents without separating any similar pair.

Documents that share a long passage collide under MinHash even when the rest of their text keeps
them below the threshold. Comparing all pairs would be quadratic. With shingles ordered rarest first,
similar sets must share one in their prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008), while shingles from common passages sort last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, size

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.odd_sketches import Sketcher
from tillhouse.session import materialize_as_table

_ROUNDING_TOLERANCE = 1e-9


def find_prefix_links(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return edges connecting all similar (``id``, ``text``) rows; may include false positives."""

    def compute_shingles(batch: pa.Array) -> Columns:
        hashes, offsets = sketcher.shingle_sets(batch)
        return {"shingles": arrays.lists(hashes.view(np.int64), offsets)}

    shingle_sets_df = with_computed_columns(
        texts, col("text"), "shingles array<long>", compute_shingles
    )
    occurrences_df = materialize_as_table(
        shingle_sets_df.select(
            "id", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
    )
    shared_shingles_df = materialize_as_table(
        occurrences_df.groupBy("shingle").count().filter(col("count") > 1)
    )

    # Upper bound on the fraction of a set that overlaps another if this is their first shared shingle.
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), desc("shingle"))
    max_overlap = (
        row_number().over(frequency_window) / col("size") + _ROUNDING_TOLERANCE
    )
    prefixes_df = materialize_as_table(
        occurrences_df.join(shared_shingles_df, "shingle")
        .select("id", "shingle", max_overlap.alias("left"))
        .filter(col("left") >= sketcher.similarity)
    )
    smaller_set_min_overlap = 2 * sketcher.similarity / (1 + sketcher.similarity)
    hubs_df = (
        prefixes_df.filter(col("left") >= smaller_set_min_overlap)
        .groupBy("shingle")
        .agg(F.min("id"))
    )
    hubs_df = materialize_as_table(hubs_df.toDF("shingle", "hub"))
    return prefixes_df.join(hubs_df, "shingle").select("id", "hub")
