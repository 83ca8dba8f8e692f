"""Approximate percentiles from mergeable sketches, without sorting or buffering a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_percentiles(value: str, percents: Sequence[int]) -> Column:
    """Aggregate to an array of approximate percentiles, each an actual value from the group."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    return F.expr(
        f"percentile_approx({value}, array({fractions}), {PERCENTILE_ACCURACY})"
    )


def explode_percentiles(estimates: str, percents: Sequence[int], name: str) -> Column:
    """Explode an ``estimate_percentiles`` array into rows with columns ``pct`` and ``name``."""
    structs = (
        f"struct({pct} AS pct, {estimates}[{i}] AS {name})"
        for i, pct in enumerate(percents)
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
