"""Parquet I/O helpers for any file system that Spark supports. None of them overwrites data."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.runtime import create_small_df, get_max_rows_per_task, get_num_tasks

Schema = StructType | str

SYMBOL_GROUPS = 8
# Minimum fraction of ``get_max_rows_per_task`` that justifies a separate task and output file.
_MIN_TASK_FRACTION = 0.05


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark and Hadoop treat all read paths as globs."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, directory: str, pattern: str = "") -> list[str]:
    """List paths under ``directory`` matching a glob; with no glob, the directory if it exists."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{literal_path(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


class OwnedDirectories:
    """Tracks the directories created through this instance and moves or deletes only those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def claim(self, spark: SparkSession, directory: str) -> str:
        """Register ``directory`` as owned before writing to it. It must not exist yet."""
        if matching_paths(spark, directory):
            raise FileExistsError(directory)
        self._made.add(directory)
        return directory

    def publish(
        self, spark: SparkSession, staging_dir: str, partition: str, table_dir: str
    ) -> None:
        """Move ``partition`` from an owned staging directory to ``table_dir`` with one rename."""
        if staging_dir not in self._made:
            raise PermissionError(staging_dir)
        fs, source_path = _resolve_hadoop_path(spark, f"{staging_dir}/{partition}")
        _, target_path = _resolve_hadoop_path(
            spark, self.claim(spark, f"{table_dir}/{partition}")
        )
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {source_path} to {target_path}")

    def discard(self, spark: SparkSession, directory: str) -> bool:
        """Delete ``directory`` if this instance owns it, and return whether it was deleted."""
        if directory not in self._made:
            return False
        self._made.remove(directory)
        fs, hadoop_path = _resolve_hadoop_path(spark, directory)
        return fs.delete(hadoop_path, True)


def read_partitions(
    spark: SparkSession, schema: Schema, base_path: str, partition_dirs: Sequence[str]
) -> DataFrame:
    """Read the given partitions of the table at ``base_path``, or an empty DataFrame if none."""
    options = {"basePath": base_path} if partition_dirs else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(literal_path, partition_dirs))
    )


def read_existing(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    """Read the table at ``path``, which must exist."""
    return read_partitions(spark, schema, path, [path])


def read_if_exists(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    return read_partitions(spark, schema, path, matching_paths(spark, path))


def append_if_absent(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` are not yet in the table; skip the write if there are none."""
    new_df = df.join(
        read_if_exists(df.sparkSession, df.schema, path), keys, "left_anti"
    )
    if not new_df.isEmpty():
        new_df.hint("rebalance").write.mode("append").parquet(path)


def repartition_by_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` into balanced, size-bounded partitions that each span few dates.

    The partition ID is added as ``_task``. Rows with the same date and ``keys`` are co-located, so
    a window or aggregation that also groups by ``_task``, followed by ``write_clustered``, needs
    no further shuffle.
    """
    spark = df.sparkSession
    date_ranges = []
    total_rows = 0
    for date, count in sorted(df.groupBy("date_string").count().dropna().collect()):
        date_ranges.append({"date_string": date, "_first": total_rows, "_rows": count})
        total_rows += count
    max_tasks = math.ceil(
        total_rows / (_MIN_TASK_FRACTION * get_max_rows_per_task(spark))
    )
    num_tasks = max(1, min(get_num_tasks(spark, total_rows), max_tasks))
    date_ranges_df = create_small_df(
        spark, date_ranges, "date_string string, _first long, _rows long"
    )
    position_expr = f"nvl(_first + pmod(xxhash64({', '.join(keys)}), _rows), 0)"
    task_id = F.expr(
        f"int({position_expr} * {num_tasks} DIV {total_rows or 1}) AS _task"
    )
    assigned_df = df.join(F.broadcast(date_ranges_df), "date_string", "left").select(
        *df.columns, task_id
    )
    return assigned_df.repartitionById(num_tasks, "_task")


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("date_string",),
    sort_by: Sequence[str] = ("symbol", "timed"),
    symbol_groups: int = SYMBOL_GROUPS,
    append: bool = False,
    gathered: bool = False,
) -> None:
    """Write a new partitioned, sorted Parquet table, or ``append`` to an existing one.

    Date filters then prune partitions and symbol filters skip row groups and pages, without the
    small files that partitioning by symbol would create. Each partition's rows are hashed into
    ``symbol_groups`` buckets to keep parallelism high even with few dates; rebalancing then lets
    Spark split large buckets and coalesce small ones. Set ``gathered`` to skip the shuffle when
    each task already holds only a few dates.
    """
    if not gathered:
        bucketed_df = df.withColumn("_group", F.pmod(F.hash("symbol"), symbol_groups))
        df = bucketed_df.hint("rebalance", *partition_by, "_group").drop("_group")
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )
    writer.parquet(path, "append" if append else "error", compression="zstd")


def write_and_read(
    df: DataFrame,
    path: str,
    clustered: bool = False,
    gathered: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new table, optionally ``clustered`` by date and symbol, and read it back.

    An unclustered table uses the session's default codec unless ``compression`` overrides it.
    """
    if clustered:
        write_clustered(df, path, gathered=gathered)
    else:
        df.write.parquet(path, compression=compression)
    return read_existing(df.sparkSession, df.schema, path).select(*df.columns)
