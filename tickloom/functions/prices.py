"""Expressions for quote-derived prices and price changes. Undefined values are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SCALE = 1_000_000


def spread() -> Column:
    """Return the bid-ask spread (ask minus bid)."""
    return F.expr("ask_price - bid_price")


def mid_price() -> Column:
    """Return the midpoint of the bid and ask."""
    return F.expr("(bid_price + ask_price) / 2")


def weighted_price() -> Column:
    """Average the bid and ask weighted by the opposite size, skewing toward the thinner side."""
    return F.expr(
        "try_divide(ask_size * bid_price + bid_size * ask_price, ask_size + bid_size)"
    )


def is_two_sided() -> Column:
    """Return whether a quote has a positive bid that does not exceed its ask."""
    return F.expr("bid_price > 0 AND bid_price <= ask_price")


def has_positive_price() -> Column:
    """Return whether a trade or order event has a positive price."""
    return F.expr("price > 0")


def log_ratio(price: Column | str, base_price: Column | str) -> Column:
    """Return ``ln(price / base_price)``, or null for a zero divisor or non-positive ratio."""
    return F.log(F.try_divide(price, base_price))


def squared(value: Column) -> Column:
    """Return the square of ``value``."""
    return value * value


def to_price_micros(price: str) -> Column:
    """Round ``price`` to whole micros (millionths) to avoid floating-point comparison errors.

    For example, ``9.95 >= 10.05 - 0.10`` is false with doubles but true in micros.
    """
    return F.expr(f"double(floor(({price}) * {PRICE_SCALE} + 0.5D))")
