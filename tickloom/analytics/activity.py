"""Trading activity aggregates: OHLCV bars, daily summaries, venue and broker flows, volume profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import orders
from tickloom.functions.clock import format_local_time, truncate_timestamp
from tickloom.functions.prices import has_positive_price, is_two_sided
from tickloom.functions.ticks import first_tick_value, last_tick_value
from tickloom.functions.vectors import array_literal
from tickloom.operators.grid import align_to_grid, attach_bars
from tickloom.operators.order_flow import aggregate_price_levels, session_orders
from tickloom.operators.quotes import touch_prices
from tickloom.operators.trades import with_trade_returns
from tickloom.sessions import REGULAR_SESSION, UNIT_SECONDS, TradingSession
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY
from tickloom.sources.tables import Ticks, symbol_days, union_all

MISSING_LABEL = "(none)"
ALL_DATES = "ALL"
PROFILE_BANDS = (0, 5, 10, 25, 50, 100, 250, 500, 1000)


def trade_aggregates() -> list[Column]:
    """Return the additive trade aggregates: ``trade_count``, ``volume`` and traded ``value``."""
    return [
        F.expr("count(*) AS trade_count"),
        F.expr("sum(coalesce(trade_size, 0)) AS volume"),
        F.expr("sum(coalesce(trade_size, 0) * price) AS value"),
    ]


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def with_vwap(totals: DataFrame) -> DataFrame:
    """Replace ``value`` from ``trade_aggregates`` with the volume-weighted average price, ``vwap``."""
    return totals.withColumn("vwap", F.try_divide("value", "volume")).drop("value")


def build_ohlcv_bars(trades: DataFrame) -> DataFrame:
    """Build OHLCV bars with trade count and VWAP at second, minute and hour granularity.

    Trades are aggregated once, by second; each coarser unit is rolled up from the previous one.
    """
    bars = (
        trades.where(has_positive_price())
        .groupBy(*DAY_KEY, truncate_timestamp("time", 1).alias("timed"))
        .agg(
            first_tick_value("price").alias("open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            last_tick_value("price").alias("close_price"),
            *trade_aggregates(),
        )
    )
    bars_by_unit = {"SECOND": bars}
    for unit in ("MINUTE", "HOUR"):
        bucket_start = truncate_timestamp("timed", UNIT_SECONDS[unit])
        bars = bars_by_unit[unit] = (
            bars.withColumns({"part": F.col("timed"), "timed": bucket_start})
            .groupBy(*BUCKET_KEY)
            .agg(
                F.expr("min_by(open_price, part) AS open_price"),
                F.expr("max(high_price) AS high_price"),
                F.expr("min(low_price) AS low_price"),
                F.expr("max_by(close_price, part) AS close_price"),
                *sums("trade_count", "volume", "value"),
            )
        )
    value_cols = bars.columns[len(DAY_KEY) :]
    labelled_bars = (
        df.select(*DAY_KEY, F.lit(unit).alias("tsunit"), *value_cols)
        for unit, df in bars_by_unit.items()
    )
    return with_vwap(union_all(labelled_bars))


def build_daily_summary(ticks: Ticks, venue: str = orders.LISTING_VENUE) -> DataFrame:
    """Summarise quotes, order flow and trades per symbol-day, including ticks outside the session."""
    spread = F.when(is_two_sided(), F.expr("ask_price - bid_price"))
    quote_stats = ticks.quotes.groupBy(*DAY_KEY).agg(
        F.count(spread).alias("quote_count"), F.avg(spread).alias("mean_spread")
    )
    is_venue_order = (F.col("venue") == venue) & has_positive_price()
    order_stats = ticks.order_events.groupBy(*DAY_KEY).agg(
        F.count_if(is_venue_order).alias("order_count"),
        F.count_if(is_venue_order & (orders.order_type() == "Cancelled")).alias(
            "cancel_count"
        ),
    )
    trade_stats = (
        with_trade_returns(ticks.trades)
        .groupBy(*DAY_KEY)
        .agg(
            *trade_aggregates(),
            F.expr("min_by(price, row_no) AS open_price"),
            F.expr("max_by(price, row_no) AS close_price"),
            F.expr("sum(price_diff2) AS realized_variance"),
        )
    )
    summary = symbol_days(ticks.trades)
    for stats in (trade_stats, quote_stats, order_stats):
        summary = summary.join(stats, list(DAY_KEY), "full")
    count_cols = ["quote_count", "order_count", "cancel_count", "trade_count", "volume"]
    return with_vwap(summary.fillna(0, count_cols)).selectExpr(
        *DAY_KEY,
        "quote_count",
        "mean_spread",
        *count_cols[1:],
        "vwap",
        "open_price",
        "close_price",
        "realized_variance",
        "try_divide(order_count, trade_count) AS orders_per_trade",
    )


def aggregate_flow_by_venue(events: DataFrame) -> DataFrame:
    """Aggregate order flow by symbol-day, venue, type and side, with ``All`` totals and venue shares."""
    flow = (
        events.where(has_positive_price() & F.col("venue").isNotNull())
        .groupBy(
            *DAY_KEY,
            "venue",
            orders.order_type().alias("kind"),
            orders.side_or_null().alias("way"),
        )
        .agg(F.expr("count(*) AS number"), F.expr("sum(abs(book_change)) AS volume"))
    )
    totals = (
        flow.withColumn("order_type", F.expr("explode(array('All', kind))"))
        .withColumn("side", F.expr("explode(array('All', way))"))
        .dropna(subset=["order_type", "side"])
        .groupBy(*DAY_KEY, "venue", "order_type", "side")
        .agg(*sums("number", "volume"))
    )
    market_volume = F.sum("volume").over(
        Window.partitionBy(*DAY_KEY, "order_type", "side")
    )
    return totals.withColumn("volume_share", F.try_divide("volume", market_volume))


def aggregate_flow_by_band(
    events: DataFrame,
    quotes: DataFrame,
    bands: Sequence[int] = PROFILE_BANDS,
    session: TradingSession = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
    tick_size: float = orders.TICK_SIZE,
) -> DataFrame:
    """Aggregate daily order flow by type and side within cumulative price bands around the touch."""
    levels = aggregate_price_levels(session_orders(events, session, venue), session)
    narrowest_band = orders.narrowest_band(orders.touch_distance(), bands, tick_size)
    flow_by_narrowest_band = (
        attach_bars(levels, touch_prices(quotes, session), session)
        .withColumn("narrowest", narrowest_band)
        .dropna(subset=["order_type", "side", "narrowest"])
        .groupBy(*DAY_KEY, "order_type", "side", "narrowest")
        .agg(*sums("number", "volume"))
    )
    return (
        flow_by_narrowest_band.withColumn(
            "band_ticks", F.explode(array_literal(bands, "int"))
        )
        .where("band_ticks >= narrowest")
        .groupBy(*DAY_KEY, "order_type", "side", "band_ticks")
        .agg(*sums("number", "volume"))
    )


def estimate_distinct_price_levels(
    events: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct ``(venue, side, price)`` count per symbol-day and per symbol.

    Each day gets a HyperLogLog sketch, accurate to about 1% at the default precision. A symbol's
    total, reported under the date ``ALL``, is the union of its daily sketches.
    """
    level_hash = F.xxhash64("venue", "side", "price")
    daily_sketches = (
        events.where(
            has_positive_price()
            & F.col("venue").isNotNull()
            & F.col("side").isin(*orders.SIDES)
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_agg(level_hash, precision_bits).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "date_string", F.explode(F.array("date_string", F.lit(ALL_DATES)))
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS levels"),
        )
    )


def aggregate_broker_flows(trades: DataFrame) -> DataFrame:
    """Aggregate shares and value bought and sold per broker and symbol-day, after deduplication.

    ``crossed`` is the volume a broker traded with itself, which also counts as bought and as sold.
    """
    legs = (
        trades.where("price > 0 AND trade_size > 0")
        .select(*DAY_KEY, "seq", "trade_size", "price", "buy_broker", "sell_broker")
        .distinct()
        .fillna(MISSING_LABEL, ["buy_broker", "sell_broker"])
        .withColumn("buys", F.expr("explode(array(true, false))"))
    )
    return legs.groupBy(
        *DAY_KEY, F.expr("if(buys, buy_broker, sell_broker) AS broker")
    ).agg(
        F.expr("sum(if(buys, trade_size, 0)) AS bought"),
        F.expr("sum(if(buys, 0, trade_size)) AS sold"),
        F.expr("sum(if(buys AND buy_broker = sell_broker, trade_size, 0)) AS crossed"),
        F.expr("sum(if(buys, trade_size, -trade_size)) AS net_shares"),
        F.expr("sum(if(buys, trade_size * price, 0)) AS bought_value"),
        F.expr("sum(if(buys, 0, trade_size * price)) AS sold_value"),
    )


def aggregate_by_trade_condition(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol and exact ``trade_condition``, with the share of symbol volume.

    Conditions are free text with unbounded cardinality, so symbol totals use a join, not a window.
    """
    priced_trades = trades.where(has_positive_price()).fillna(
        MISSING_LABEL, ["trade_condition"]
    )
    by_condition = priced_trades.groupBy("symbol", "trade_condition").agg(
        *trade_aggregates()
    )
    totals = priced_trades.groupBy("symbol").agg(F.expr("sum(trade_size) AS total"))
    volume_shares = by_condition.join(totals, "symbol").withColumn(
        "volume_share", F.try_divide("volume", "total")
    )
    return with_vwap(volume_shares.drop("total"))


def compute_volume_profile(
    trades: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Compute mean volume and share of daily volume per symbol and bucket, over days with trades."""
    day_volume = F.sum("volume").over(Window.partitionBy(*DAY_KEY))
    is_first_bucket = (
        F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy("time_idx")) == 1
    )
    bucket_totals = (
        session.assign(trades.where("price > 0 AND trade_size > 0"))
        .groupBy(*DAY_KEY, "time_idx")
        .agg(F.expr("sum(trade_size) AS volume"))
        .withColumns(
            {
                "share": F.col("volume") / day_volume,
                "days": is_first_bucket.cast("long"),
            }
        )
        .groupBy("symbol", "time_idx")
        .agg(*sums("volume", "share", "days"))
    )
    profiles = bucket_totals.groupBy("symbol").agg(
        F.expr("sum(days) AS day_count"),
        F.expr(
            "map_from_entries(collect_list((time_idx, struct(volume, share)))) AS traded"
        ),
    )
    all_buckets_sql = (
        f"transform(sequence(0L, {session.last_index}), idx -> traded[idx])"
    )
    exploded = profiles.selectExpr(
        "symbol", "day_count", f"posexplode({all_buckets_sql}) AS (idx, total)"
    )
    bucket_time = F.timestamp_seconds(
        F.col("idx") * session.step_seconds + session.opening_second
    )
    mean_share = F.expr("coalesce(total.share, 0) / day_count")
    return exploded.select(
        "symbol",
        format_local_time(bucket_time, "UTC", seconds=session.unit == "SECOND").alias(
            "local_time"
        ),
        "day_count",
        F.expr("coalesce(total.volume, 0) / day_count AS mean_volume"),
        mean_share.alias("mean_share"),
        F.sum(mean_share)
        .over(Window.partitionBy("symbol").orderBy("idx"))
        .alias("cumulative_share"),
    )


def compute_rolling_trade_stats(
    trades: DataFrame, window_size: int = 30, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Compute rolling trade statistics over ``window_size`` buckets, plus the VWAP since the open."""
    bars = (
        session.assign(trades.where(has_positive_price()))
        .groupBy(*BUCKET_KEY)
        .agg(
            *trade_aggregates(),
            F.expr("max(price) AS high"),
            F.expr("min(price) AS low"),
        )
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("timed")
    rolling = day_window.rowsBetween(1 - window_size, 0)
    cumulative = day_window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_stats = align_to_grid(bars, symbol_days(trades), session).select(
        *BUCKET_KEY,
        F.sum("trade_count").over(rolling).alias("trade_count"),
        F.sum("volume").over(rolling).alias("volume"),
        F.max("high").over(rolling).alias("high_price"),
        F.min("low").over(rolling).alias("low_price"),
        *(
            F.try_divide(
                F.sum("value").over(window), F.sum("volume").over(window)
            ).alias(name)
            for name, window in (("vwap", rolling), ("session_vwap", cumulative))
        ),
    )
    return rolling_stats.fillna(0, ["trade_count", "volume"])
