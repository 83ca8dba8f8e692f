"""Spark session utilities for configuration, parallelism and durable working storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Spark settings tuned for the library's jobs. None of them affects results.
SESSION_SETTINGS = {
    # Wide feature plans generate about a hundred classes, the default codegen cache size. A larger
    # cache and class names without stage IDs let later jobs reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "4096",
    "spark.sql.codegen.useIdInClassName": "false",
    # The default, INT96, has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints, since streams create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default produces 12 MB batches of feature vectors; smaller ones fit in the CPU cache.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


def create_session_builder(app_name: str = "tickloom") -> SparkSession.Builder:
    """Create a session builder with ``SESSION_SETTINGS``, which the library does not require."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset.

    Stages that explode rows or call NumPy request this many tasks explicitly, because adaptive
    query execution sizes a stage by its input bytes and would give them too few.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return ``get_parallelism``, increased if needed to stay within ``get_max_rows_per_task``."""
    return max(get_parallelism(spark), -(-num_rows // get_max_rows_per_task(spark)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where it is unset, a folder in the session's warehouse serves. On a cluster that warehouse must
    not lie on a local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tickloom-work"
        )
        if sc.master.partition("[")[0] != "local" and shared_dir.startswith("file:"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory for a job with no explicit output path."""
    return f"{get_shared_dir(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow to avoid Python worker tasks."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on a few independent items in parallel threads that share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
