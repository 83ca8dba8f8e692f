"""Window functions that stay parallel under key skew.

A plain window sends each key to one task. ``OrderedFrame`` first counts the rows per key. If no key
is skewed, it uses the plain window, whose shuffle later aggregations can reuse. Otherwise it splits
the skewed keys into slices of consecutive rows at sampled boundaries, runs the window within each
slice, and corrects the result with one carry value per slice. The boundaries follow the data
distribution, so a hot day, minute, timestamp or even a single duplicated row can be split. Sampling
only affects where the boundaries fall; results are always exact. In both cases, more rows increase
the number of tasks rather than their size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.runtime import (
    checkpoint,
    get_parallelism,
    get_max_rows_per_task,
    get_num_tasks,
)
from tickloom.sources.schemas import DAY_KEY, TICK_ORDER
from tickloom.sources.tables import union_all

MIN_SLICE_ROWS_SETTING = "spark.tickloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK_SETTING = "spark.tickloom.slicesPerTask"
DEFAULT_SLICES_PER_TASK = 2

# The sample is sized for half this many boundaries, which bounds the size of both broadcast tables.
MAX_SLICE_BOUNDARIES = 65_536
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to carry its state across slice boundaries."""

    local: Callable[[WindowSpec], Column]
    """Computes the value within a single window partition."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into a summary for the other slices, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the other summaries, given the window over slices."""
    stitch: Callable[[Column, Column, WindowSpec], Column]
    """Combines the local and carry values into the final result."""


def _running_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _shift_scan(
    value: Column | str, shift_fn: Callable, boundary_agg: Callable
) -> Scan:
    def combine(local: Column, carry: Column, window: WindowSpec) -> Column:
        return F.when(shift_fn("_slice").over(window).isNull(), carry).otherwise(local)

    return Scan(
        local=lambda window: shift_fn(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, slice_window: shift_fn(summary).over(slice_window),
        stitch=combine,
    )


def lead(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the next row, even if it is null."""
    return _shift_scan(value, F.lead, F.min_by)


def lag(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the previous row, even if it is null."""
    return _shift_scan(value, F.lag, F.max_by)


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of a non-nullable ``value`` up to and including the current row."""
    return Scan(
        local=lambda window: F.sum(value).over(_running_frame(window, True)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _running_frame(slice_window, False)
        ),
        stitch=lambda local, carry, window: local + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> Scan:
    """Return a scan for the one-based row number within each key."""
    return replace(
        running_sum(F.lit(1)),
        local=lambda window: F.row_number().over(window).cast("long"),
    )


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum ``value`` up to and including the current row."""
    return Scan(
        local=lambda window: F.max(value).over(_running_frame(window, True)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, slice_window: F.max(summary).over(
            _running_frame(slice_window, False)
        ),
        stitch=lambda local, carry, window: F.greatest(local, carry),
    )


def last_non_null(value: Column, inclusive: bool = True) -> Scan:
    """Return a scan for the last non-null ``value``, including the current row if ``inclusive``."""
    return Scan(
        local=lambda window: F.last(value, True).over(
            _running_frame(window, inclusive)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slice_window: F.last(summary, True).over(
            _running_frame(slice_window, False)
        ),
        stitch=lambda local, carry, window: F.coalesce(local, carry),
    )


class KeySizes(NamedTuple):
    """Upper bounds on the total row count and the row count of the largest key."""

    total: int | None
    largest: int | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeySizes:
        return cls(
            *df.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
        )


def count_days(*tables: DataFrame) -> tuple[DataFrame, list[KeySizes]]:
    """Return the distinct symbol-days across all tables and each table's key sizes, in one pass."""
    tagged = union_all(
        t.select(*DAY_KEY, F.lit(i).alias("source")) for i, t in enumerate(tables)
    )
    counts = [F.expr(f"count_if(source = {i}) AS rows{i}") for i in range(len(tables))]
    days = checkpoint(tagged.groupBy(*DAY_KEY).agg(*counts))
    sizes = days.selectExpr(
        *(f"(sum(rows{i}), max(rows{i}))" for i in range(len(tables)))
    )
    return days.select(*DAY_KEY), [KeySizes(*pair) for pair in sizes.first()]


@dataclass(frozen=True)
class OrderedFrame:
    """Rows partitioned by non-null ``keys`` and ordered by ``order``, for ``Scan`` columns."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    tasks: int | None = None
    """Partition count for the pending repartition of the slices; ``None`` leaves it to Spark."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = DAY_KEY,
        order: Sequence[str] = TICK_ORDER,
        distinct: bool = False,
        sizes: KeySizes | None = None,
    ) -> OrderedFrame:
        """Count rows per key, which runs a job unless ``sizes`` is given, and slice skewed keys.

        With ``distinct``, rows are deduplicated; rows of a key that tie on ``order`` must be exact
        duplicates.
        """
        spark = df.sparkSession
        sizes = sizes or KeySizes.of(df, keys)
        num_tasks = (
            get_num_tasks(spark, sizes.total)
            if (sizes.total or 0) > get_max_rows_per_task(spark)
            else None
        )
        rows_per_slice = _target_slice_rows(spark, sizes)
        if rows_per_slice is None:
            df = df.repartition(num_tasks, *keys) if num_tasks else df
            df = _drop_duplicates(df, keys, order) if distinct else df
            return cls(df, keys, order, sliced=False)

        df = df.distinct() if distinct else df
        boundaries = _SliceBoundaries.sample(df, keys, order, rows_per_slice)
        if boundaries.coincide:
            # More rows tie on one sort key than fit in a slice. Add a tiebreaker ID so boundaries
            # can fall between them, and checkpoint it so a recomputed task sees the same IDs.
            df = checkpoint(df.withColumn("_copy", F.monotonically_increasing_id()))
            order = (*order, "_copy")
            boundaries = _SliceBoundaries.sample(df, keys, order, rows_per_slice)
        return cls(
            boundaries.assign(df, keys, order),
            keys,
            order,
            sliced=True,
            tasks=num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal slicing columns."""
        return (
            self.frame.drop("_slice", "_is_cut", "_copy") if self.sliced else self.frame
        )

    def where(self, condition: Column) -> OrderedFrame:
        """Filter rows between two scans, without another shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **scans: Scan) -> OrderedFrame:
        """Add one column per named scan."""
        partition_keys = [*self.keys, "_slice"] if self.sliced else list(self.keys)
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        local_columns = {name: scan.local(window) for name, scan in scans.items()}
        if not self.sliced:
            return replace(self, frame=self.frame.withColumns(local_columns))

        final_columns = {
            name: scan.stitch(local_columns[name], F.col("_carried")[name], window)
            for name, scan in scans.items()
        }
        joined = self.frame.join(
            F.broadcast(self._carried(scans)), partition_keys, "left"
        )
        joined = (
            joined.repartition(self.tasks, *partition_keys) if self.tasks else joined
        )
        return replace(
            self, frame=joined.withColumns(final_columns).drop("_carried"), tasks=None
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return carry values per slice of a split key, at most ``2 * MAX_SLICE_BOUNDARIES`` rows."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.frame.where("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_columns = [
            scan.carry(F.col(name), slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self.keys, "_slice", F.struct(*carry_columns).alias("_carried")
        )


def _drop_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows using the same shuffle and sort as the window that follows."""
    sort_key = F.struct(*order)
    prev_sort_key = F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_copy", sort_key.eqNullSafe(prev_sort_key))
        .where("NOT _copy")
        .drop("_copy")
    )


def _target_slice_rows(spark: SparkSession, sizes: KeySizes) -> int | None:
    """Return the target number of rows per slice, or ``None`` if no key is large enough to split."""
    total_rows, max_key_rows = sizes
    if not total_rows:
        return None
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slices_per_task = int(
        spark.conf.get(SLICES_PER_TASK_SETTING, str(DEFAULT_SLICES_PER_TASK))
    )
    num_slices = max(
        slices_per_task * get_parallelism(spark),
        total_rows // (2 * get_max_rows_per_task(spark)),
    )
    rows_per_slice = max(
        min_slice_rows, total_rows // min(num_slices, MAX_SLICE_BOUNDARIES // 2)
    )
    return rows_per_slice if max_key_rows > 2 * rows_per_slice else None


@dataclass(frozen=True)
class _SliceBoundaries:
    """For each skewed key, the ascending sort keys at which a new slice starts."""

    by_key: DataFrame
    most_per_key: int
    coincide: bool

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int,
    ) -> _SliceBoundaries:
        """Pick boundaries at a fixed stride from a sample sized by the number of slices."""
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        by_key = checkpoint(
            df.select(*keys, *order)
            .sample(fraction=stride / rows_per_slice, seed=0)
            .withColumn("_rank", rank)
            .where(F.col("_rank") % stride == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        )
        max_per_key, has_duplicates = by_key.selectExpr(
            "max(size(_cuts))",
            "bool_or(array_contains(transform(_cuts, (cut, i) -> cut = get(_cuts, i + 1)), true))",
        ).first()
        return cls(by_key, max_per_key or 0, bool(has_duplicates))

    def assign(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row, using binary search."""
        df = df.join(F.broadcast(self.by_key), list(keys), "left")
        df = df.withColumns({"_slice": F.lit(0), "_is_cut": F.col("_cuts").isNotNull()})
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate = F.col("_slice") + (1 << bit)
            boundary_reached = F.get("_cuts", candidate - 1) <= F.struct(*order)
            df = df.withColumn(
                "_slice", F.when(boundary_reached, candidate).otherwise(F.col("_slice"))
            )
        return df.drop("_cuts")
