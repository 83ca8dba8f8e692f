"""Classify order-book events by type, side and distance from the best bid or ask."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.prices import PRICE_SCALE, to_price_micros

LISTING_VENUE = "MAIN"
TICK_SIZE = 0.01
SIDES = ("Buy", "Sell")

# Maps each order type to its event reasons.
ORDER_TYPES = {
    "New": ("New Order", "Changed"),
    "Cancelled": ("Cancelled",),
    "Executed": ("Filled", "Partial Fill"),
}


def validate_order_class(order_type: str | None, side: str | None) -> None:
    """Raise ``ValueError`` for an unknown order type or side. ``None`` is a valid wildcard."""
    if order_type is not None and order_type not in ORDER_TYPES:
        raise ValueError(
            f"unknown order type {order_type!r}; use one of {list(ORDER_TYPES)}"
        )
    if side is not None and side not in SIDES:
        raise ValueError(f"unknown side {side!r}; use one of {list(SIDES)}")


def order_type() -> Column:
    """Map an event's ``reason`` to its order type, or to null if the reason is unknown."""
    reason = F.col("reason")
    return F.coalesce(
        *(F.when(reason.isin(*reasons), name) for name, reasons in ORDER_TYPES.items())
    )


def side_or_null() -> Column:
    """Return an event's ``side`` if it is Buy or Sell, otherwise null."""
    return F.when(F.col("side").isin(*SIDES), F.col("side"))


def side_sign() -> Column:
    """Return 1 for a Buy event, -1 for a Sell event and 0 otherwise."""
    return F.expr("CASE side WHEN 'Buy' THEN 1 WHEN 'Sell' THEN -1 ELSE 0 END")


def touch_distance(bid: str = "maxbid", ask: str = "minask") -> Column:
    """Return how far an event's price is behind the best price on its side, in price micros.

    The distance is negative for a price through the touch, and null without a side or best price.
    """
    price = to_price_micros("price")
    side = F.col("side")
    bid_distance = to_price_micros(bid) - price
    ask_distance = price - to_price_micros(ask)
    return F.when(side == "Buy", bid_distance).when(side == "Sell", ask_distance)


def within_band(distance: Column, ticks: int, tick_size: float = TICK_SIZE) -> Column:
    """Return whether a ``touch_distance`` is at most ``ticks`` times the tick size."""
    return distance <= round(ticks * tick_size * PRICE_SCALE)


def narrowest_band(
    distance: Column, bands: Sequence[int], tick_size: float = TICK_SIZE
) -> Column:
    """Return the smallest of ``bands`` that contains a ``touch_distance``, or null if none does."""
    return F.coalesce(
        *(
            F.when(within_band(distance, band, tick_size), band)
            for band in sorted(bands)
        )
    )
