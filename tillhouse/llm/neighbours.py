"""Approximate nearest neighbours by inner product, with two levels of random-projection forests.

The routing forest is built on a bounded sample. Its leaves, the *cells*, determine how Spark
partitions vectors and queries. Each cell is hash-partitioned into shards so that dense clusters do
not cause skew, and every shard has its own forest. Both levels calibrate their search depth against
brute force to reach the target recall. If queries would have to visit most cells anyway, as with
small or unclustered data, a single cell is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.projection_forest import Forest
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.tables import bounded_sample, lookup_table, read_table
from tillhouse.session import materialize

# Approximate limit on vector components per shard or query block: 32 MB of doubles.
_BLOCK_COMPONENTS = 1 << 22
_QUERY_BATCH_SIZE = 1024
_ROUTING_BATCH_SIZE = 1 << 16
_MIN_SAMPLES_PER_CELL = 16
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestIndex:
    """Sharded index: ``forests`` has one forest per cell and shard, ``cells`` the shard counts."""

    router: Broadcast[Forest] | None
    cells: DataFrame
    forests: DataFrame
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 20,
        recall: float = 0.96,
        trees: int = 16,
        leaf_size: int = 64,
        shard_size: int = 16_384,
        routing_trees: int = 4,
        routing_sample: int = 65_536,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> ForestIndex:
        """Index all valid rows for top-``k`` search with approximately the given ``recall``.

        The routing forest is built on at most ``routing_sample`` rows, and every vector is stored
        once per routing tree.

        Rows with a null id are skipped, as are vectors that are null, empty, zero or have a null
        or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated, other
        columns are ignored, and an empty table produces an index that returns no results.
        """
        ship_library(vectors.sparkSession)
        valid_df = _select_valid_vectors(vectors, id_column, vector_column)
        level_recall = math.sqrt(recall)
        router = _build_router(
            valid_df, k, level_recall, routing_trees, shard_size, routing_sample
        )
        shard_recall = level_recall if router else recall

        def build_shard_forest(shard: pa.Table) -> pa.Table:
            rng = np.random.default_rng(shard["shard"][0].as_py())
            forest = Forest.grow(
                *_to_ids_and_matrix(shard), trees, max(leaf_size, 2), rng
            )
            serialised = pa.array(
                [forest.calibrated(k, shard_recall, rng).to_bytes()], pa.binary()
            )
            return shard.select(["cell", "shard"])[:1].append_column(
                "forest", serialised
            )

        sharded_df, cells_df = _split_cells(
            _route_to_cells(valid_df, router, Forest.leaves_holding),
            shard_size,
            "shard",
        )
        schema = "cell int, shard int, forest binary"
        forests_df = sharded_df.groupBy("cell", "shard").applyInArrow(
            build_shard_forest, schema
        )
        return cls(router, cells_df, materialize(forests_df), k)

    def search(
        self,
        queries: DataFrame,
        block_size: int = 65_536,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each valid query's top ``k`` hits: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the inner product in double precision, and ties go to the smaller id. The row
        with the query's own id is excluded. Queries are deduplicated, and results for different
        query vectors that share an id are ranked together.
        """
        valid_df = _select_valid_vectors(queries, id_column, vector_column)
        routed_df = _route_to_cells(valid_df, self.router, Forest.leaves_to_search)
        query_blocks_df, query_cells_df = _split_cells(routed_df, block_size, "block")
        task_queries_df = _replicate_across_parts(query_blocks_df, self.cells, "shard")
        task_forests_df = _replicate_across_parts(self.forests, query_cells_df, "block")
        task_keys = ["cell", "shard", "block"]
        fetch_k = self.k + 1
        candidates_df = (
            task_queries_df.groupBy(*task_keys)
            .cogroup(task_forests_df.groupBy(*task_keys))
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, fetch_k),
                _RESULT_SCHEMA,
            )
        )
        # A pair found in several cells has the same score in each, so duplicates share a dense rank.
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = dense_rank().over(rank_window)
        return (
            candidates_df.filter(col("query_id") != col("vec_id"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= self.k)
            .distinct()
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity.
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    return _deduplicate_rows(typed_df.filter(col("id").isNotNull())).filter(
        is_finite & is_nonzero
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would skew hash partitions. Only duplicated ids are shuffled."""
    duplicate_ids_df = lookup_table(
        df.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    if duplicate_ids_df.isEmpty():
        return df
    deduplicated_df = df.join(duplicate_ids_df, "id", "left_semi").distinct()
    return df.join(duplicate_ids_df, "id", "left_anti").union(deduplicated_df)


def _build_router(
    df: DataFrame, k: int, recall: float, trees: int, shard_size: int, sample_size: int
) -> Broadcast[Forest] | None:
    """Build and broadcast the routing forest, or return None if a full scan would be as cheap."""
    row_count, dimensions = df.agg(count("*"), F.max(size("vector"))).first()
    if row_count <= trees * shard_size:
        return None
    limit = min(sample_size, _BLOCK_COMPONENTS // dimensions)
    sample = bounded_sample(df, limit, ["id", "vector"]).toArrow()
    if len(sample) <= trees * _MIN_SAMPLES_PER_CELL:
        return None
    sample_fraction = len(sample) / row_count
    rng = np.random.default_rng(0)
    cell_size = max(int(shard_size * sample_fraction), _MIN_SAMPLES_PER_CELL)
    router = Forest.grow(*_to_ids_and_matrix(sample), trees, cell_size, rng)
    # Scale ``k`` down: the same radius holds fewer neighbours in a sample than in the full data.
    router = router.calibrated(math.ceil(k * max(sample_fraction, 0.25)), recall, rng)
    is_routing_cheaper = router.steps * trees < router.cuts.shape[1]
    return (
        df.sparkSession.sparkContext.broadcast(router) if is_routing_cheaper else None
    )


def _route_to_cells(
    df: DataFrame,
    router: Broadcast[Forest] | None,
    select_leaves: Callable[[Forest, np.ndarray], np.ndarray],
) -> DataFrame:
    """Replicate each row once per ``cell`` that the routing forest selects for it."""
    if router is None:
        # A plain literal would be constant-folded, leaving downstream joins without a join key.
        return df.withColumn("cell", explode(array(lit(0))))

    def assign_cells(vectors: pa.Array) -> Columns:
        leaves = select_leaves(
            router.value, _to_matrix(vectors, router.value.vectors.shape[1])
        )
        is_valid = leaves >= 0
        return {
            "cell": arrays.lists(
                leaves[is_valid], arrays.sizes_to_offsets(is_valid.sum(axis=1))
            )
        }

    routed_df = with_computed_columns(
        df, col("vector"), "cell array<int>", assign_cells, _ROUTING_BATCH_SIZE
    )
    return routed_df.withColumn("cell", explode("cell"))


def _split_cells(
    df: DataFrame, part_size: int, part_column: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell into parts of bounded size; also return the part count per cell."""
    part_count = greatest(
        1 / lit(part_size), F.max(size("vector")) / _BLOCK_COMPONENTS
    ) * count("*")
    cells_df = lookup_table(
        df.groupBy("cell").agg(ceil(part_count).cast("int").alias("parts"))
    )
    part_id = pmod(xxhash64("id", "vector"), col("parts")).cast("int")
    return (
        df.join(cells_df, "cell").withColumn(part_column, part_id).drop("parts"),
        cells_df,
    )


def _replicate_across_parts(
    df: DataFrame, cells_df: DataFrame, part_column: str
) -> DataFrame:
    part_ids = explode(sequence(lit(0), col("parts") - 1))
    return df.join(cells_df, "cell").withColumn(part_column, part_ids).drop("parts")


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width`` (default: the largest dimension)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(sizes.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _to_ids_and_matrix(
    table: pa.Table, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), _to_matrix(table["vector"].combine_chunks(), width)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [_RESULT_ARROW_SCHEMA.empty_table()]
    if len(block) and len(shard):
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        query_ids, queries = _to_ids_and_matrix(block, forest.vectors.shape[1])
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            query_idx, neighbour_ids, scores = forest.nearest(
                queries[start : start + _QUERY_BATCH_SIZE], k
            )
            results.append(
                pa.table(
                    [query_ids[start + query_idx], neighbour_ids, scores],
                    schema=_RESULT_ARROW_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest to each one whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 20 == 0)
    )
