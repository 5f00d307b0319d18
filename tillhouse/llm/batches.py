"""Utilities for applying NumPy kernels to a DataFrame in size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.tables import temp_column_name
from tillhouse.session import configure

Columns = Mapping[str, np.ndarray | pa.Array | Sequence[object]]

# A kernel's working set is tens of times larger than its input, and is fastest if it fits in cache.
SLICE_SIZE = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


def slice_by_size(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return row slices of about ``target_size`` bytes (strings) or elements (lists).

    Rows are never split, even if oversized. Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    offsets = [
        *arrays.run_starts(cumulative_sizes // target_size).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    kernel: Callable[[pa.Array], Columns],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``source``, replacing any of the same name.

    Only ``source`` is sent to Python; the other columns stay in the JVM, where they can be pruned.
    """
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(values[row_slice]), arrow_schema)
            for row_slice in slice_by_size(values, slice_size)
        ]
        _release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would inline it into filters and evaluate it twice.
    computed = arrow_udf(apply_kernel, spark_schema).asNondeterministic()(source)
    temp_column = temp_column_name()
    fields = {name: col(temp_column)[name] for name in spark_schema.names}
    return df.withColumn(temp_column, computed).withColumns(fields).drop(temp_column)


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches and return the output as a DataFrame."""
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split, yielding ``(batch, group_offsets)``.

    This lets a kernel process many small groups at once. The caller must limit group size.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.run_starts(
            *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
        )

    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        starts = find_group_starts(batch)
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        carryover = [batch[starts[-1] :]]
    for batch in carryover:
        yield batch, np.array([0, len(batch)])


def aggregate_counts(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Yield partial sums of ``count`` grouped by the other columns, using a bounded buffer."""

    def sum_counts(tables: list[pa.Table]) -> Columns:
        table = pa.concat_tables(tables)
        keys = [name for name in table.column_names if name != "count"]
        totals = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        totals = totals.rename_columns({"count_sum": "count"})
        return {name: totals[name].combine_chunks() for name in table.column_names}

    buffer: list[pa.Table] = []
    for chunk in chunks:
        buffer.append(pa.table(chunk))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield sum_counts(buffer)
            buffer = []
    if buffer:
        yield sum_counts(buffer)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    configure(spark)
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
