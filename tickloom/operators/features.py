"""Feature tables with one row per symbol, day and bucket.

A table has one column per feature. If it is ``packed``, the book and order features are instead
stored in the arrays ``book`` and ``orders``, which is cheaper when they are only used as vectors.

Three definitions introduce look-ahead bias: returns compare a tick with the next one, leading
buckets without quotes are backfilled from the day's first quoted bucket, and the touch is the
bucket's first quote. A row therefore describes its bucket but is not point-in-time correct at the
bucket's end. For forecasting inputs see
``tickloom.analytics.liquidity.compute_point_in_time_book``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, TOUCH, FeatureSpec
from tickloom.functions.orders import touch_distance
from tickloom.functions.vectors import pack_features, unpack_features
from tickloom.operators.grid import (
    align_to_grid,
    fill_gaps,
    estimate_grid_ticks,
    union_with_grid,
)
from tickloom.operators.order_flow import (
    build_order_arrays,
    aggregate_price_levels,
    session_orders,
)
from tickloom.operators.ordered import KeySizes, count_days
from tickloom.operators.quotes import quote_bars, requires_returns
from tickloom.operators.trades import trade_bars
from tickloom.sessions import REGULAR_SESSION, BucketSchedule
from tickloom.sources.schemas import DAY_KEY, conform
from tickloom.sources.tables import Names, Ticks, as_list, filter_symbol_days


def _resolve_days_and_sizes(
    days: DataFrame | None, *tables: DataFrame
) -> tuple[DataFrame, list]:
    """Return ``days`` with unknown sizes if given, else the tables' symbol-days and key sizes."""
    return count_days(*tables) if days is None else (days, [None] * len(tables))


def _build_book_and_order_arrays(
    quotes: DataFrame,
    events: DataFrame,
    days: DataFrame,
    session: BucketSchedule,
    spec: FeatureSpec,
    quote_sizes: KeySizes | None,
    extra_bars: DataFrame | None = None,
) -> DataFrame:
    """Return the ``book`` and ``orders`` arrays and any ``extra_bars`` for each bucket of ``days``.

    Only bars and price levels are shuffled. A day's buckets stay in the partition that built them.
    """
    keys = session.bucket_keys
    num_book_features = len(spec.book)
    statistics = list(dict.fromkeys(spec.book + TOUCH))
    num_ticks = estimate_grid_ticks(days, session)
    if requires_returns(quotes, statistics):
        quote_sizes = quote_sizes or KeySizes.of(quotes, DAY_KEY)
        num_ticks = max(num_ticks, quote_sizes.total or 0)
    bars = quote_bars(quotes, session, statistics, quote_sizes)
    bars = bars.select(*keys, pack_features(statistics).alias("book"))
    touch_indices = {price.alias: statistics.index(price) for price in TOUCH}
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    book = fill_gaps(bars, days, session, num_ticks).where(keys_not_null)
    grid = book.selectExpr(
        *keys,
        f"coalesce(slice(book, 1, {num_book_features}), array_repeat(double(NULL), {num_book_features})) AS book",
        *(f"book[{index}] AS {name}" for name, index in touch_indices.items()),
    )

    extra_columns = [] if extra_bars is None else ["bar"]
    if extra_columns:
        bar = F.expr(f"struct({', '.join(extra_bars.drop(*keys).columns)}) AS bar")
        grid = union_with_grid(grid, extra_bars.select(*keys, bar), session, num_ticks)
    levels = aggregate_price_levels(
        session_orders(events, session, spec.venue), session
    )
    # The window and the per-class aggregation share one sort. Its leading column is a number that
    # is nearly unique per bucket, so the sort rarely has to compare the full keys.
    sort_prefix = F.expr(
        f"hash({', '.join(session.keys)}) * {2**31}L + unix_seconds(timed)"
    )
    bucket_window = Window.partitionBy("_rough", *keys).orderBy("order_type", "side")
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_distance = (
        union_with_grid(grid, levels, session, num_ticks)
        .withColumn("_rough", sort_prefix)
        .withColumns({name: F.max(name).over(bucket_window) for name in touch_indices})
        .withColumn("distance", touch_distance())
    )
    passthrough_columns = ["book", *extra_columns]
    table = build_order_arrays(
        with_distance,
        spec.orders,
        ["_rough", *keys],
        spec.tick_size,
        passthrough_columns,
    )
    on_grid = table.where("book IS NOT NULL")
    return on_grid.select(
        *keys, "book", "orders", *(f"{name}.*" for name in extra_columns)
    )


def _apply_layout(table: DataFrame, spec: FeatureSpec, packed: bool) -> DataFrame:
    if packed:
        return table
    unpack_exprs = {
        "book": unpack_features("book", spec.book),
        "orders": unpack_features("orders", spec.orders),
    }
    return table.selectExpr(
        *(expr for name in table.columns for expr in unpack_exprs.get(name, [name]))
    )


def order_book_features(
    quotes: DataFrame,
    order_events: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    spec: FeatureSpec = STANDARD_FEATURES,
    *,
    symbols: Names = None,
    dates: Names = None,
    days: DataFrame | None = None,
    packed: bool = False,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Compute gap-filled book features and order-flow features for every bucket.

    ``session`` sets the bounds and bucket size, and ``spec`` the venue and features. ``days`` lists
    the symbol-days to return, with or without ticks, and defaults to those found in the ticks.
    ``symbols`` and ``dates`` filter both the days and the input ticks. ``beside`` must have at most
    one row per bucket; its non-key columns are added to the result without a shuffle join.
    """
    quotes = filter_symbol_days(conform(quotes, "quotes"), symbols, dates)
    events = filter_symbol_days(conform(order_events, "order_events"), symbols, dates)
    if dates is not None:
        # Filter only order events: quotes and trades need their later ticks for forward returns.
        events = events.where(session.hours_on(as_list(dates)))
    days, (quote_sizes, _) = _resolve_days_and_sizes(days, quotes, events)
    days = filter_symbol_days(days, symbols, dates)
    table = _build_book_and_order_arrays(
        quotes, events, days, session, spec, quote_sizes, beside
    )
    return _apply_layout(table, spec, packed)


def trade_features(
    trades: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    spec: FeatureSpec = STANDARD_FEATURES,
    *,
    symbols: Names = None,
    dates: Names = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Compute trade features for every bucket.

    In a bucket without trades every feature is null, including the count. See
    ``order_book_features`` for the arguments.
    """
    trades = filter_symbol_days(conform(trades, "trades"), symbols, dates)
    days, (trade_sizes,) = _resolve_days_and_sizes(days, trades)
    bars = trade_bars(trades, session, spec.trades, trade_sizes)
    return align_to_grid(bars, filter_symbol_days(days, symbols, dates), session)


def feature_table(
    ticks: Ticks,
    session: BucketSchedule = REGULAR_SESSION,
    spec: FeatureSpec = STANDARD_FEATURES,
    *,
    days: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Build one table of book, order-flow and trade features, by default for all days with ticks."""
    days, (quote_sizes, _, trade_sizes) = _resolve_days_and_sizes(
        days, *ticks.tables().values()
    )
    bars = trade_bars(ticks.trades, session, spec.trades, trade_sizes)
    quotes, events = ticks.quotes, ticks.order_events
    table = _build_book_and_order_arrays(
        quotes, events, days, session, spec, quote_sizes, bars
    )
    return _apply_layout(table, spec, packed)
