"""Feature catalog: the single source of feature aggregates, names, labels and ordering."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.orders import (
    LISTING_VENUE,
    ORDER_TYPES,
    SIDES,
    TICK_SIZE,
    validate_order_class,
)

# SQL templates that aggregate a tick column per bucket. ``row_no`` orders ticks within a day.
AGGREGATES = {
    "first": "min_by({column}, row_no)",
    "last": "max_by({column}, row_no)",
    "max": "max({column})",
    "min": "min({column})",
    "sum": "sum({column})",
    "mean": "avg({column})",
    "stddev": "stddev_samp({column})",
    "count": "count({column})",
    "vol_weighted": "try_divide(sum(quantity * {column}), sum(quantity))",
}

# Display labels that differ from the default ``aggregate(column)``.
_LABELS = {
    "first": "first_value({column})",
    "last": "last_value({column})",
    "vol_weighted": "vol-weighted-{column}",
}

MEASURES = ("volume", "number")

# The tick columns that each family of statistics can aggregate.
COLUMNS = {
    "book": (
        *("bid_price", "ask_price", "bid_size", "ask_size", "spread"),
        *("mid_price", "mid_price_diff", "mid_price_diff2", "mid_price_logreturn"),
        *("weighted_price", "weighted_price_diff", "weighted_price_diff2"),
        "weighted_price_logreturn",
    ),
    "trades": ("quantity", "price", "price_diff", "price_diff2", "logreturn"),
}


@dataclass(frozen=True)
class Statistic:
    """A feature that aggregates one column over the quotes or trades of a bucket."""

    family: str
    aggregate: str
    column: str
    alias: str | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"unknown aggregate {self.aggregate!r}; use one of {list(AGGREGATES)}"
            )
        if self.family not in COLUMNS:
            raise ValueError(
                f"unknown family {self.family!r}; use one of {list(COLUMNS)}"
            )
        columns = list(COLUMNS[self.family])
        if self.column not in columns and (self.aggregate, self.column) != (
            "count",
            "*",
        ):
            raise ValueError(f"unknown column {self.column!r}; use one of {columns}")
        if (self.family, self.aggregate) == ("book", "vol_weighted"):
            raise ValueError("only trades have a volume to weight by")

    @property
    def definition(self) -> str:
        """The definition string accepted by ``parse_feature``."""
        return ":".join(
            filter(None, (self.family, self.aggregate, self.column, self.alias))
        )

    @property
    def name(self) -> str:
        base_name = self.alias or f"{self.aggregate}_{self.column}".removesuffix("_*")
        return f"{self.family}_{base_name}"

    @property
    def label(self) -> str:
        template = _LABELS.get(self.aggregate, self.aggregate + "({column})")
        return f"{self.family}_{self.alias or template.format(column=self.column)}"

    @property
    def counts_activity(self) -> bool:
        """Whether a missing value means zero activity rather than an unknown value."""
        return self.aggregate == "count"

    @property
    def data_type(self) -> str:
        is_fractional = self.aggregate in ("mean", "stddev", "vol_weighted")
        is_integer = self.counts_activity or (
            self.column == "quantity" and not is_fractional
        )
        return "bigint" if is_integer else "double"

    def expression(self) -> Column:
        """Build the aggregate expression, aliased to the feature name."""
        sql = AGGREGATES[self.aggregate].format(column=self.column)
        return F.expr(f"cast({sql} AS {self.data_type}) AS {self.name}")


@dataclass(frozen=True)
class OrderFlow:
    """A feature that aggregates order events by type and side. ``None`` disables a filter.

    ``band`` keeps events priced at most that many ticks behind the best price on their side.
    """

    measure: str
    order_type: str | None = None
    side: str | None = None
    band: int | None = None

    family = "orders"
    counts_activity = True
    data_type = "bigint"

    def __post_init__(self) -> None:
        validate_order_class(self.order_type, self.side)
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; use one of {list(MEASURES)}"
            )
        if self.band is not None and self.band < 0:
            raise ValueError(f"a band cannot be {self.band} steps wide")

    @property
    def definition(self) -> str:
        """The definition string accepted by ``parse_feature``."""
        band_suffix = "" if self.band is None else f":{self.band}"
        return f"orders:{self.measure}:{self.order_type or 'all'}:{self.side or 'all'}{band_suffix}"

    def admits(self, order_type: str | None, side: str | None) -> bool:
        """Return whether this order type and side match the feature, ignoring the price band."""
        return self.order_type in (None, order_type) and self.side in (None, side)

    @property
    def name(self) -> str:
        band_suffix = "" if self.band is None else f"_touch{self.band or ''}"
        order_class = f"{self.order_type or 'all'}_{self.side or 'all'}".lower()
        return f"orders_{self.measure}_{order_class}{band_suffix}"

    @property
    def label(self) -> str:
        band_suffix = {None: "", 0: "_at-touch"}.get(
            self.band, f"_at-touch-{self.band}-ticks"
        )
        return f"orders_{self.measure.title()}_of_{self.order_type}-type_{self.side}-side{band_suffix}"


Feature = Statistic | OrderFlow


def parse_feature(definition: str) -> Feature:
    """Parse ``<book|trades>:<aggregate>:<column>`` or ``orders:<measure>:<type>:<side>[:<band>]``.

    A type or side of ``all`` disables that filter, as in ``orders:volume:new:all:25``.
    """
    match definition.split(":"):
        case ["orders", measure, order_type, side, *band] if len(band) <= 1:
            order_class = (
                None if text == "all" else text.title() for text in (order_type, side)
            )
            return OrderFlow(measure, *order_class, *map(int, band))
        case ["book" | "trades" as family, aggregate, column, *alias] if (
            len(alias) <= 1
        ):
            return Statistic(family, aggregate, column, *alias)
    raise ValueError(f"{definition!r} does not define a feature")


def build_statistics(
    family: str, aggregates: str, columns: str
) -> tuple[Statistic, ...]:
    """Build a statistic for each aggregate-column pair; both lists are whitespace-separated."""
    return tuple(
        Statistic(family, *pair)
        for pair in product(aggregates.split(), columns.split())
    )


# Standard feature groups, in feature vector order.
_QUOTE_PRICES = "bid_price ask_price spread mid_price weighted_price"
_QUOTE_CHANGES = (
    "mid_price_diff2 mid_price_logreturn weighted_price_diff2 weighted_price_logreturn"
)

QUOTE_OPEN_CLOSE = build_statistics("book", "first last", _QUOTE_PRICES)
QUOTE_HIGH_LOW = build_statistics("book", "max min", _QUOTE_PRICES)
QUOTE_VARIANCE = build_statistics("book", "sum", "mid_price_diff2 weighted_price_diff2")
QUOTE_MOMENTS = build_statistics("book", "mean stddev", _QUOTE_CHANGES)
TOUCH = (
    Statistic("book", "first", "bid_price", alias="maxbid"),
    Statistic("book", "first", "ask_price", alias="minask"),
)
BOOK_FEATURES = (
    QUOTE_OPEN_CLOSE + QUOTE_HIGH_LOW + QUOTE_VARIANCE + QUOTE_MOMENTS + TOUCH
)

TRADE_COUNT = build_statistics("trades", "count", "*")
TRADE_STATS = build_statistics(
    "trades", "mean stddev min max", "quantity price price_diff2 logreturn"
)
TRADE_VARIANCE = build_statistics("trades", "sum", "price_diff2")
TRADE_WEIGHTED = build_statistics(
    "trades", "vol_weighted", "price price_diff2 logreturn"
)
TRADE_FEATURES = TRADE_COUNT + TRADE_STATS + TRADE_VARIANCE + TRADE_WEIGHTED

ORDER_TOTALS = tuple(
    OrderFlow(measure, order_type, side)
    for order_type, side, measure in product(
        (None, *ORDER_TYPES), (None, *SIDES), MEASURES
    )
)


def _group_by_family(features: Sequence[Feature]) -> list[tuple]:
    return [
        tuple(f for f in features if f.family == name)
        for name in ("book", "orders", "trades")
    ]


@dataclass(frozen=True)
class FeatureSpec:
    """The set of features to compute. Defaults to 32 book, 96 order and 21 trade features."""

    venue: str = LISTING_VENUE
    tick_size: float = TICK_SIZE
    bands: tuple[int, ...] = (0, 5, 10, 50)
    band_types: tuple[str | None, ...] = (None, "New", "Executed")
    band_sides: tuple[str | None, ...] = (None, *SIDES)
    book: tuple[Statistic, ...] = BOOK_FEATURES
    order_totals: tuple[OrderFlow, ...] = ORDER_TOTALS
    trades: tuple[Statistic, ...] = TRADE_FEATURES
    further_orders: tuple[OrderFlow, ...] = ()

    def __post_init__(self) -> None:
        if self.tick_size <= 0:
            raise ValueError(f"the tick size must be positive, not {self.tick_size}")
        if not (self.book and self.orders and self.trades):
            raise ValueError("each family needs at least one feature")
        if any(feature.band is not None for feature in self.order_totals):
            raise ValueError("an order total cannot have a band")
        if len(set(self.names)) != len(self.names):
            raise ValueError("two features have the same name")

    def plus(self, features: Sequence[Feature]) -> FeatureSpec:
        """Return a copy of this spec with each of ``features`` appended to its family."""
        book, orders, trades = _group_by_family(features)
        book = self.book + book
        orders = self.further_orders + orders
        trades = self.trades + trades
        return replace(self, book=book, further_orders=orders, trades=trades)

    def only(self, features: Sequence[Feature]) -> FeatureSpec:
        """Return the minimal spec for ``features``; an empty family gets one cheap placeholder."""
        book, orders, trades = _group_by_family(features)
        book = book or TOUCH[:1]
        orders = orders or ORDER_TOTALS[:1]
        trades = trades or TRADE_COUNT
        overrides = {"book": book, "further_orders": orders, "trades": trades}
        return replace(self, bands=(), order_totals=(), **overrides)

    @cached_property
    def near_touch(self) -> tuple[OrderFlow, ...]:
        """The order features that are restricted to a price band."""
        combinations = product(self.band_types, self.band_sides, MEASURES, self.bands)
        return tuple(
            OrderFlow(measure, order_type, side, band)
            for order_type, side, measure, band in combinations
        )

    @property
    def orders(self) -> tuple[OrderFlow, ...]:
        return self.near_touch + self.order_totals + self.further_orders

    @property
    def features(self) -> tuple[Feature, ...]:
        """All features in vector order: book, orders, trades."""
        return self.book + self.orders + self.trades

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def name(self) -> str:
        """A path-safe name that includes a hash of every setting that affects feature values."""
        aggregations = [(s.aggregate, s.column) for s in self.book + self.trades]
        hash_input = repr((self.venue, self.tick_size, self.names, aggregations))
        venue = re.sub(r"[^A-Za-z0-9]", "", self.venue)
        return f"{venue}-{hashlib.sha256(hash_input.encode()).hexdigest()[:12]}"


STANDARD_FEATURES = FeatureSpec()
