"""Market reports on tick data: data quality, activity, liquidity, trading cost and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    activity,
    execution,
    garch,
    liquidity,
    peers,
    quality,
    volatility,
)
from tickloom.runtime import new_output_path
from tickloom.sources.tables import Ticks, read_table, read_tables


def tick_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid ticks separately, and count them by table, date and outcome."""
    ticks = Ticks.from_folder(spark, data_dir)
    return quality.validate_ticks(ticks, output or new_output_path(spark, "validated"))


def tick_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tied, out-of-order and late ticks, which affect first, last and lead results."""
    return quality.audit_tick_order(Ticks.from_folder(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the session intervals without quotes, where book features are gap-filled."""
    ticks = Ticks.from_folder(spark, data_dir)
    gaps = quality.quote_gaps(ticks.quotes, ticks.days())
    return gaps.withColumnRenamed("bucket_count", "minute_count")


def crossed_quote_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of locked or crossed quotes, where the best bid is at or above the best ask."""
    return quality.find_crossed_quote_runs(read_table(spark, data_dir, "quotes"))


def trade_bars_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars by second, minute and hour."""
    return activity.build_ohlcv_bars(read_table(spark, data_dir, "trades"))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quotes, order flow and trades in one row per symbol-day."""
    return activity.build_daily_summary(Ticks.from_folder(spark, data_dir))


def order_flow_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new, cancelled and executed order flow by venue, with totals and market shares."""
    return activity.aggregate_flow_by_venue(read_table(spark, data_dir, "order_events"))


def order_flow_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily order flow within nine widening price bands around the best bid and ask."""
    return activity.aggregate_flow_by_band(
        *read_tables(spark, data_dir, "order_events", "quotes")
    )


def approx_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct price levels per symbol-day and per symbol."""
    return activity.estimate_distinct_price_levels(
        read_table(spark, data_dir, "order_events")
    )


def broker_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each broker's buys, sells and net position per symbol-day."""
    return activity.aggregate_broker_flows(read_table(spark, data_dir, "trades"))


def trade_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each symbol's trading by trade condition, such as auctions and crosses."""
    return activity.aggregate_by_trade_condition(read_table(spark, data_dir, "trades"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical distribution of volume across session minutes."""
    profile = activity.compute_volume_profile(read_table(spark, data_dir, "trades"))
    return profile.withColumnRenamed("local_time", "local_minute")


def rolling_trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing half-hour and since-the-open trade features at every session minute."""
    return activity.compute_rolling_trade_stats(read_table(spark, data_dir, "trades"))


def point_in_time_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book features using only the data available at the start of each minute."""
    return liquidity.compute_point_in_time_book(read_table(spark, data_dir, "quotes"))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's average spread and mid price, weighted by quote duration."""
    return liquidity.compute_time_weighted_quotes(read_table(spark, data_dir, "quotes"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the relative spread per symbol-day and per symbol."""
    return liquidity.estimate_spread_percentiles(read_table(spark, data_dir, "quotes"))


def book_depth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the top five levels on each side of the reconstructed order book every minute."""
    return liquidity.build_depth_snapshots(read_table(spark, data_dir, "order_events"))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its prevailing quote and classify it as buyer- or seller-initiated."""
    return execution.sign_trades(
        *read_tables(spark, data_dir, "trades", "quotes")
    ).drop("time")


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price impact and realized spread 1 second, 1 minute and 5 minutes after trades."""
    return execution.compute_markouts(*read_tables(spark, data_dir, "trades", "quotes"))


def order_flow_prevailing_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-minute order flow near the best bid and ask prevailing at each event."""
    events, quotes = read_tables(spark, data_dir, "order_events", "quotes")
    return execution.aggregate_flow_near_touch(events, quotes)


def order_imbalance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress one-minute mid price changes on net new order volume for each symbol."""
    return execution.fit_imbalance_impact(
        *read_tables(spark, data_dir, "order_events", "quotes")
    )


def variance_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized variance at five sampling intervals to help choose a bucket size."""
    return volatility.variance_signature(read_table(spark, data_dir, "quotes"))


def most_volatile_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most volatile symbol-minutes for each date."""
    return volatility.find_most_volatile_buckets(read_table(spark, data_dir, "trades"))


def ewma_trade_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted trade-to-trade variance at the end of each traded minute."""
    return volatility.compute_ewma_variance(read_table(spark, data_dir, "trades"))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's one-minute returns."""
    return garch.fit_garch(read_table(spark, data_dir, "trades"))


def symbol_return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three peers by correlation of 15-minute returns."""
    return peers.find_correlated_peers(read_table(spark, data_dir, "quotes"))
