"""Helpers for operators implemented entirely with native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimiser may otherwise inline a column into a lambda and recompute it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def split_chars(text: Column) -> Column:
    """Split a string into an array with one element per code point."""
    return F.when(text != "", F.split(text, "")).otherwise(F.array())


def cumulative_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan, since appending would copy the array for every element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda total, i: F.coalesce(total + F.get(sums, i - offset), total)
        )

    return F.aggregate(indices(F.ceil(F.log2(F.size(numbers)))), numbers, scan_step)
