"""Aggregates that select the first or last tick of a group by event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_sort_key() -> Column:
    """Build a decimal sort key with the same ordering as ``(time, seq)``.

    A decimal fits in a hash aggregation buffer; a struct would force a sort-based aggregation.
    """
    return F.expr(f"cast(unix_micros(time) AS decimal(18, 0)) * {2**64}BD + seq")


def first_tick_value(value: Column | str) -> Column:
    """Return ``value`` from the group's first tick by ``(time, seq)``, even if it is null."""
    return F.min_by(value, tick_sort_key())


def last_tick_value(value: Column | str) -> Column:
    """Return ``value`` from the group's last tick by ``(time, seq)``, even if it is null."""
    return F.max_by(value, tick_sort_key())


def is_late() -> Column:
    """Return whether a tick was loaded after its trading date."""
    return F.expr("load_date > cast(date_string AS date)")
