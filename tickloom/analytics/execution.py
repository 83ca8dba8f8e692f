"""Execution analytics against the prevailing quote: trade direction, cost and price impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import orders
from tickloom.functions.clock import MICROS_PER_SECOND
from tickloom.functions.prices import (
    PRICE_SCALE,
    to_price_micros,
    has_positive_price,
    is_two_sided,
    mid_price,
)
from tickloom.functions.ticks import last_tick_value
from tickloom.functions.vectors import array_literal
from tickloom.operators.asof import with_prevailing_quote
from tickloom.operators.order_flow import filter_orders, filter_venue_orders
from tickloom.operators.ordered import last_non_null, lag
from tickloom.runtime import checkpoint
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY, TICK_ORDER


def sign_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return deduplicated priced trades with their prior quote, effective spread and ``direction``.

    The direction follows Lee and Ready (1991): 1 (buyer-initiated) above the mid price and -1
    below. At the mid or without a quote it is the sign of the latest price change, or 0 if none.
    """
    priced_trades = trades.where(has_positive_price()).select(
        *DAY_KEY, *TICK_ORDER, "price", "trade_size"
    )
    quoted_trades = (
        with_prevailing_quote(priced_trades, quotes, distinct=True)
        .with_columns(before=lag("price"))
        .with_columns(
            last_move=last_non_null(
                F.expr("if(price <> before, sign(price - before), NULL)")
            )
        )
        .rows.withColumn("mid_price", mid_price())
    )
    quote_rule_sign = F.sign(to_price_micros("price") - to_price_micros("mid_price"))
    direction = F.coalesce(
        F.when(quote_rule_sign != 0, quote_rule_sign), "last_move", F.lit(0)
    )
    return quoted_trades.select(
        *priced_trades.columns,
        "quote_seq",
        F.expr("unix_micros(time) - unix_micros(quote_time) AS quote_age_us"),
        "mid_price",
        F.expr("2 * abs(price - mid_price) AS effective_spread"),
        direction.cast("int").alias("direction"),
    )


def compute_markouts(
    trades: DataFrame, quotes: DataFrame, horizons: Sequence[int] = (1, 60, 300)
) -> DataFrame:
    """Decompose each symbol-day's effective spread using the mid price ``horizons`` seconds later.

    ``price_impact`` is the part due to the mid price moving, and ``realized_spread`` the part
    earned by the liquidity provider. Both are size-weighted means over signed trades.
    """
    signed_trades = checkpoint(
        sign_trades(trades, quotes)
        .where("mid_price IS NOT NULL AND direction <> 0 AND trade_size > 0")
        .select(*DAY_KEY, *TICK_ORDER, "price", "trade_size", "mid_price", "direction")
    )
    trade_horizons = signed_trades.withColumn(
        "horizon_seconds", F.explode(array_literal(horizons, "int"))
    )
    markout_time = F.expr(
        f"timestamp_micros(unix_micros(time) + horizon_seconds * {MICROS_PER_SECOND}L)"
    )
    markouts = with_prevailing_quote(
        trade_horizons.withColumn("time", markout_time), quotes, inclusive=True
    ).rows
    weighted_mean_sql = "sum(2D * direction * trade_size * ({})) / sum(trade_size)"
    return (
        markouts.withColumn("later_mid", mid_price())
        .groupBy(*DAY_KEY, "horizon_seconds")
        .agg(
            F.expr("count(*) AS trade_count"),
            F.expr("sum(trade_size) AS volume"),
            F.expr(weighted_mean_sql.format("later_mid - mid_price")).alias(
                "price_impact"
            ),
            F.expr(weighted_mean_sql.format("price - later_mid")).alias(
                "realized_spread"
            ),
        )
    )


def aggregate_flow_near_touch(
    events: DataFrame,
    quotes: DataFrame,
    bands: Sequence[int] = (0, 5, 10, 50),
    session: TradingSession = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
    tick_size: float = orders.TICK_SIZE,
) -> DataFrame:
    """Aggregate order flow per bucket within ``bands`` of each event's prevailing quote."""
    flow = session.assign(filter_venue_orders(events, venue)).select(
        *BUCKET_KEY,
        *TICK_ORDER,
        "side",
        "price",
        F.expr("coalesce(abs(book_change), 0) AS volume"),
    )
    quoted_flow = with_prevailing_quote(flow, quotes).rows
    distance = F.col("distance")
    band_filters = {
        f"touch{n or ''}": orders.within_band(distance, n, tick_size) for n in bands
    }
    band_volumes = {
        name: F.when(in_band, F.col("volume")).otherwise(0)
        for name, in_band in band_filters.items()
    }
    return (
        quoted_flow.withColumn(
            "distance", orders.touch_distance("bid_price", "ask_price")
        )
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("count(*) AS number_all"),
            F.expr("count_if(bid_price IS NULL) AS number_unquoted"),
            *(
                F.count_if(in_band).alias(f"number_{name}")
                for name, in_band in band_filters.items()
            ),
            *(
                F.sum(volume).alias(f"volume_{name}")
                for name, volume in band_volumes.items()
            ),
        )
    )


def get_closing_quotes(
    quotes: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Return the mid price (``close``) and sizes of the last two-sided quote per ``time_idx``."""
    return (
        session.assign(quotes.where(is_two_sided()))
        .groupBy(*DAY_KEY, "time_idx")
        .agg(
            last_tick_value(mid_price()).alias("close"),
            last_tick_value("bid_size").alias("bid_size"),
            last_tick_value("ask_size").alias("ask_size"),
        )
    )


def fit_imbalance_impact(
    events: DataFrame,
    quotes: DataFrame,
    session: TradingSession = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
) -> DataFrame:
    """Fit a per-symbol OLS regression of each bucket's mid price change on net new order volume."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("time_idx")
    is_consecutive = F.lag("time_idx").over(day_window) == F.col("time_idx") - 1
    mid_changes = (
        get_closing_quotes(quotes, session)
        .withColumn("before", F.when(is_consecutive, F.lag("close").over(day_window)))
        .where("before IS NOT NULL")
        .withColumn("y", to_price_micros("close - before") / PRICE_SCALE)
    )
    net_flow = (
        session.assign(filter_orders(filter_venue_orders(events, venue), "New"))
        .groupBy(*DAY_KEY, "time_idx")
        .agg(F.sum(orders.side_sign() * F.col("book_change")).alias("x"))
    )
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    return (
        mid_changes.join(net_flow, [*DAY_KEY, "time_idx"], "left")
        .fillna(0, ["x"])
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"if({x_varies}, regr_slope(y, x), NULL) AS slope"),
            F.expr(f"if({x_varies}, regr_intercept(y, x), NULL) AS intercept"),
            F.expr(f"if({x_varies} AND {y_varies}, regr_r2(y, x), NULL) AS r_squared"),
        )
    )
