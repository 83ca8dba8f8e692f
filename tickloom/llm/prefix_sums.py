"""Distributed per-group prefix sums that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.runtime import checkpoint, get_parallelism


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of the same group.

    ``group_col`` must be non-null. Rows are range-partitioned evenly in sort order. Each partition
    is summed independently, then offset by the group's total over the preceding partitions. A group
    has at most one such subtotal per task.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), group_col, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum(value).alias("_total")
    )
    offset = F.sum("_total").over(
        preceding_rows(Window.partitionBy(group_col).orderBy("_range"))
    )
    offsets_df = totals_df.select(
        group_col, "_range", F.zeroifnull(offset).alias("_start")
    )

    local_sum = F.sum(value).over(
        preceding_rows(Window.partitionBy(group_col, "_range").orderBy(*order_by))
    )
    joined_df = partitioned_df.join(offsets_df.hint("merge"), [group_col, "_range"])
    return joined_df.withColumn(
        output_col, F.col("_start") + F.zeroifnull(local_sum)
    ).drop("_range", "_start")
