"""Literal predicates that can be pushed down to Parquet scans to skip row groups and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

MAX_IN_LIST_SYMBOLS = 64


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree so Spark can plan thousands of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    midpoint = len(conditions) // 2
    return any_of(conditions[:midpoint]) | any_of(conditions[midpoint:])


def timestamp_literal(micros: int) -> Column:
    """Build a time-zone-independent timestamp literal from epoch microseconds."""
    return F.expr(f"timestamp_micros({micros})")


def symbol_summary() -> Column:
    """Aggregate symbols into a bounded-size ``symbols`` struct for ``build_symbol_filter``."""
    sample_symbols = F.slice(F.collect_set("symbol"), 1, MAX_IN_LIST_SYMBOLS + 1)
    return F.struct(F.min("symbol"), F.max("symbol"), sample_symbols).alias("symbols")


def build_symbol_filter(summary: Row) -> Column:
    """Build a predicate that matches every symbol covered by a ``symbol_summary``.

    Small sets use an IN list. Larger sets use a min/max range, which may also match other symbols.
    """
    min_symbol, max_symbol, sample_symbols = summary
    if not 0 < len(sample_symbols) <= MAX_IN_LIST_SYMBOLS:
        return F.col("symbol").between(min_symbol, max_symbol)
    # A single SQL string avoids one call to Spark per symbol. Hex literals need no escaping.
    in_list = ", ".join(
        f"CAST(X'{symbol.encode().hex()}' AS STRING)" for symbol in sample_symbols
    )
    return F.expr(f"symbol IN ({in_list})")
