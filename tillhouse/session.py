"""Spark session configuration, checkpointing and concurrent job submission."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

# Applied only to keys that are not already set on the session.
_DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LOCAL_MODE_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # Small tables are still partitioned by day, so they benefit from parallel writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing years of daily partitions on local disk is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
# Launch config for local tests and experiments, where fixed overhead dominates run time.
LOCAL_MODE_LAUNCH_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Unlike the default INT96, this type has statistics for timestamp predicate pushdown.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **(extra_conf or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all date logic assumes, and apply tuning defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = _DEFAULTS | (_LOCAL_MODE_DEFAULTS if _is_local_mode(spark) else {})
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor JVM heap sizes, in bytes."""
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if _is_local_mode(spark):
        return driver_heap
    return min(
        driver_heap,
        spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so executor loss cannot change the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate. Each self-join squares that estimate, until
    computing it alone takes minutes. Reading back from Parquet resets it to the actual size.
    """
    path = new_checkpoint_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_when_ready(
    spark: SparkSession,
    job: Callable[[Item], None],
    items: Iterable[Item],
    is_ready: Callable[[Item], bool],
) -> None:
    """Run jobs concurrently as their dependencies finish, skipping items that are never ready."""
    pending, running = list(items), set()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        while (ready := list(filter(is_ready, pending))) or running:
            pending = [item for item in pending if item not in ready]
            running |= {
                pool.submit(inheritable_thread_target(spark)(job), item)
                for item in ready
            }
            finished, running = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                future.result()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
