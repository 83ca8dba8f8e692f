"""Filter and summarize tick tables by time range. Bounds must be timezone-aware."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import epoch_period, parse_zoned_timestamp
from tickloom.operators.salting import skewed_join
from tickloom.sources.schemas import DAY_KEY
from tickloom.sources.tables import Ticks, union_all

_TOTAL_COLUMNS = ("quote_count", "order_count", "trade_count", "volume")


def slice_ticks(
    ticks: DataFrame, bound0: datetime, bound1: datetime | None = None
) -> DataFrame:
    """Filter ticks to ``[bound0, bound1)``, or to before ``bound0`` if ``bound1`` is omitted."""
    if any(
        bound is not None and bound.utcoffset() is None for bound in (bound0, bound1)
    ):
        raise ValueError("a time bound needs a time zone")
    time = F.col("time")
    if bound1 is None:
        return ticks.where(time < F.lit(bound0))
    if bound0.timestamp() >= bound1.timestamp():
        raise ValueError(f"the range from {bound0} to {bound1} is empty or reversed")
    return ticks.where((time >= F.lit(bound0)) & (time < F.lit(bound1)))


def validate_slices(slices: DataFrame) -> DataFrame:
    """Parse the string bounds into ``start`` (null if unbounded) and ``end``, and add ``status``.

    The status is ``bad_bound``, ``bad_range`` or ``ok``.
    """
    bound0 = parse_zoned_timestamp(F.col("bound0"))
    bound1 = parse_zoned_timestamp(F.col("bound1"))
    has_two_bounds = F.col("bound1").isNotNull()
    status = (
        F.when(bound0.isNull() | (has_two_bounds & bound1.isNull()), "bad_bound")
        .when(bound1 <= bound0, "bad_range")
        .otherwise("ok")
    )
    start = F.when(has_two_bounds, bound0)
    end = F.when(has_two_bounds, bound1).otherwise(bound0)
    return slices.withColumns({"start": start, "end": end, "status": status})


def _totals_before(boundaries: DataFrame, ticks: Ticks) -> DataFrame:
    """Compute running totals strictly before each distinct ``(symbol, date_string, second)``."""
    next_second = (epoch_period("time", 1) + 1).alias("second")
    one = F.lit(1)
    volume = F.col("trade_size").alias("volume")
    increments = union_all(
        [
            ticks.quotes.select(*DAY_KEY, next_second, one.alias("quote_count")),
            ticks.order_events.select(*DAY_KEY, next_second, one.alias("order_count")),
            ticks.trades.select(
                *DAY_KEY, next_second, one.alias("trade_count"), volume
            ),
            boundaries.select(*DAY_KEY, "second", F.lit(True).alias("marked")),
        ]
    )
    per_second = increments.groupBy(*DAY_KEY, "second").agg(
        F.max("marked").alias("marked"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    running_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_second.withColumns(
        {name: F.sum(name).over(running_window) for name in _TOTAL_COLUMNS}
    ).where("marked")


def summarize_slices(slices: DataFrame, ticks: Ticks) -> DataFrame:
    """Compute tick counts and traded volume per slice, or nulls if its bounds are invalid.

    Slices can overlap arbitrarily, so a range join to the ticks is avoided. Because bounds are
    whole seconds, ticks are aggregated per second and each slice is the difference of two running
    totals.
    """
    signed_bounds = F.expr(
        "inline(array(struct(unix_seconds(end) AS second, 1 AS sign),"
        " struct(unix_seconds(start) AS second, -1 AS sign)))"
    )
    boundaries = validate_slices(slices).select(
        "slice_id", "status", *DAY_KEY, signed_bounds
    )
    running_totals = _totals_before(boundaries.where("status = 'ok'"), ticks)
    differences = [
        F.expr(f"if(status = 'ok', coalesce(sum(sign * {name}), 0), NULL) AS {name}")
        for name in _TOTAL_COLUMNS
    ]
    boundary_totals = skewed_join(
        boundaries, running_totals, [*DAY_KEY, "second"], "left"
    )
    return boundary_totals.groupBy("slice_id", "status").agg(*differences)
