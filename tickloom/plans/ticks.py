"""Tick-level jobs: scans, buckets, derived prices, returns and order labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import (
    EXCHANGE_ZONE,
    format_local_time,
    truncate_timestamp,
)
from tickloom.operators import order_flow
from tickloom.operators.ordered import OrderedFrame, row_number
from tickloom.operators.quotes import with_quote_prices, with_quote_returns
from tickloom.operators.time_slices import summarize_slices
from tickloom.operators.trades import filter_priced_trades, with_trade_returns
from tickloom.sessions import UNIT_SECONDS, TradingSession
from tickloom.sources.schemas import DAY_KEY, TICK_KEY
from tickloom.sources.tables import Ticks, read_table, read_tables

_LABELLED_ORDER_COLUMNS = (
    "timed",
    "side",
    "order_type",
    "price",
    "volume",
    "maxbid",
    "minask",
    "band",
)


def _with_minute(ticks: DataFrame) -> DataFrame:
    return ticks.drop("load_date").withColumn(
        "timed", truncate_timestamp("time", UNIT_SECONDS["MINUTE"])
    )


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes, regardless of price, with their minute bucket."""
    return _with_minute(read_table(spark, data_dir, "quotes"))


def scan_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing venue's priced order events with their minute bucket."""
    return _with_minute(
        order_flow.filter_venue_orders(read_table(spark, data_dir, "order_events"))
    )


def scan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced trades with their size as ``quantity`` and their minute bucket."""
    return _with_minute(
        filter_priced_trades(read_table(spark, data_dir, "trades")).drop("trade_size")
    )


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's exchange time and hour, minute and second buckets aligned to the open."""
    df = read_table(spark, data_dir, "trades").select(*TICK_KEY, "time")
    df = df.withColumn("local_time", format_local_time("time", EXCHANGE_ZONE))
    for unit in UNIT_SECONDS:
        session = TradingSession(unit=unit)
        df = df.withColumn("time_idx", session.index())
        df = df.withColumn(f"{unit.lower()}_bucket", session.start_of())
    return df.drop("time_idx")


def tick_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each quote a ``row_no`` within its symbol-day, ordered by time and sequence number."""
    quotes_df = read_table(spark, data_dir, "quotes").select(*DAY_KEY, "time", "seq")
    return OrderedFrame.of(quotes_df).with_columns(row_no=row_number()).rows


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's spread, mid price and size-weighted price."""
    prices_df = with_quote_prices(read_table(spark, data_dir, "quotes"))
    return prices_df.select(*TICK_KEY, "time", "spread", "mid_price", "weighted_price")


def quote_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's daily row number, derived prices and price changes to the next quote."""
    price_cols = ("mid_price", "weighted_price")
    change_cols = [
        f"{price}_{suffix}"
        for price in price_cols
        for suffix in ("diff", "diff2", "logreturn")
    ]
    returns_df = _with_minute(with_quote_returns(read_table(spark, data_dir, "quotes")))
    return returns_df.select(
        *DAY_KEY, "row_no", "seq", "timed", "spread", *price_cols, *change_cols
    )


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced trade's daily row number and price change to the next trade."""
    returns_df = _with_minute(with_trade_returns(read_table(spark, data_dir, "trades")))
    change_cols = ("price_diff", "price_diff2", "logreturn")
    return returns_df.select(
        *DAY_KEY, "row_no", "seq", "timed", "quantity", "price", *change_cols
    )


def filter_orders(
    spark: SparkSession,
    data_dir: str,
    order_type: str | None = "New",
    side: str | None = "Buy",
) -> DataFrame:
    """Filter the listing venue's priced order events by order type and side."""
    return order_flow.filter_orders(
        scan_order_events(spark, data_dir), order_type, side
    )


def orders_with_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each in-session order event with its type, minute's best prices and narrowest band."""
    events_df, quotes_df = read_tables(spark, data_dir, "order_events", "quotes")
    return order_flow.orders_with_touch(events_df, quotes_df).select(
        *TICK_KEY, *_LABELLED_ORDER_COLUMNS
    )


def filter_near_touch(spark: SparkSession, data_dir: str, ticks: int = 5) -> DataFrame:
    """Return in-session order events at most ``ticks`` price steps behind the minute's best."""
    return order_flow.filter_near_touch(orders_with_touch(spark, data_dir), ticks)


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count and volume of each range in ``time_slices``, or why it is invalid."""
    slices_df = read_table(spark, data_dir, "time_slices")
    return summarize_slices(slices_df, Ticks.from_folder(spark, data_dir))
