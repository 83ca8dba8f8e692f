"""Feature jobs for the regular session, from individual feature groups to the full table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import catalog
from tickloom.catalog import FeatureSpec, Statistic
from tickloom.learning import feature_stats
from tickloom.operators import features, grid, layouts, quotes
from tickloom.operators.lookups import LookupTable
from tickloom.operators.order_flow import order_totals, session_orders
from tickloom.operators.trades import trade_bars
from tickloom.sessions import REGULAR_SESSION, MultiSessionSchedule, TradingSession
from tickloom.sources.schemas import DAY_KEY
from tickloom.sources.tables import Ticks, read_table, read_tables, symbol_days


def _quote_bars(
    spark: SparkSession, data_dir: str, group: Sequence[Statistic]
) -> DataFrame:
    return quotes.quote_bars(
        read_table(spark, data_dir, "quotes"), REGULAR_SESSION, group
    )


def _trade_bars(
    spark: SparkSession, data_dir: str, group: Sequence[Statistic]
) -> DataFrame:
    return trade_bars(read_table(spark, data_dir, "trades"), REGULAR_SESSION, group)


def _build_feature_vectors(
    ticks: Ticks, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    return layouts.feature_vectors(features.feature_table(ticks, session, packed=True))


def quote_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and last bid, ask, spread, mid and weighted price per quoted minute."""
    return _quote_bars(spark, data_dir, catalog.QUOTE_OPEN_CLOSE)


def quote_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest and lowest bid, ask, spread, mid and weighted price per quoted minute."""
    return _quote_bars(spark, data_dir, catalog.QUOTE_HIGH_LOW)


def quote_realized_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared changes in mid and weighted price per quoted minute."""
    return _quote_bars(spark, data_dir, catalog.QUOTE_VARIANCE)


def quote_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and stddev of squared price changes and log returns per quoted minute."""
    return _quote_bars(spark, data_dir, catalog.QUOTE_MOMENTS)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32 book features per minute, gap-filling minutes without quotes."""
    quotes_df = read_table(spark, data_dir, "quotes")
    return grid.fill_gaps(quotes.quote_bars(quotes_df), symbol_days(quotes_df))


def touch_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask used as reference prices for each minute's order events."""
    quotes_df = read_table(spark, data_dir, "quotes")
    return quotes.touch_prices(quotes_df, days=symbol_days(quotes_df))


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24 order counts and volumes by type and side for each minute with events."""
    return order_totals(session_orders(read_table(spark, data_dir, "order_events")))


def order_flow_near_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's best bid and ask and the 72 order counts and volumes near them."""
    tables = read_tables(spark, data_dir, "quotes", "order_events")
    spec = FeatureSpec(book=catalog.TOUCH, order_totals=())
    return features.order_book_features(*tables, REGULAR_SESSION, spec)


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and summary stats of size, price and returns per traded minute."""
    return _trade_bars(spark, data_dir, catalog.TRADE_COUNT + catalog.TRADE_STATS)


def trade_realized_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared trade-to-trade price changes per traded minute."""
    return _trade_bars(spark, data_dir, catalog.TRADE_VARIANCE)


def trade_volume_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted price, squared change and log return per traded minute."""
    return _trade_bars(spark, data_dir, catalog.TRADE_WEIGHTED)


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align trade counts to the full grid of each symbol-day with ticks; empty minutes are null."""
    ticks = Ticks.from_folder(spark, data_dir)
    trade_counts = trade_bars(ticks.trades, REGULAR_SESSION, catalog.TRADE_COUNT)
    return grid.align_to_grid(trade_counts, ticks.days())


def order_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 book and 96 order-flow features of every session minute."""
    tables = read_tables(spark, data_dir, "quotes", "order_events")
    return features.order_book_features(*tables, packed=True)


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 trade features of every session minute."""
    return features.trade_features(read_table(spark, data_dir, "trades"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 149 features of every session minute of every symbol-day with a tick."""
    return features.feature_table(Ticks.from_folder(spark, data_dir), packed=True)


def feature_table_displaced_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``feature_table`` without the opening minute, which excludes the opening auction."""
    session = TradingSession(displace_open=True)
    return features.feature_table(
        Ticks.from_folder(spark, data_dir), session, packed=True
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each session minute's 149 features into an array of doubles, in catalog order."""
    return _build_feature_vectors(Ticks.from_folder(spark, data_dir))


def features_any_step(
    spark: SparkSession, data_dir: str, step_minutes: Sequence[int] = (5, 30)
) -> DataFrame:
    """Compute the 149 features for each bucket size in ``step_minutes`` in one pass over ticks."""
    ticks = Ticks.from_folder(spark, data_dir)
    sessions = [TradingSession(step=step) for step in step_minutes]
    session_names = F.lit([session.name for session in sessions])
    session_lookup = LookupTable.of(
        ticks.days().withColumn("session", F.explode(session_names)), DAY_KEY
    )
    schedule = MultiSessionSchedule(sessions, session_lookup)
    features_df = features.feature_table(
        ticks, schedule, days=session_lookup.rows, packed=True
    )
    step = F.expr(f"int({schedule.step_seconds} / 60) AS step_minutes")
    vectors = layouts.feature_vectors(features_df, keys=schedule.bucket_keys)
    return vectors.select(*DAY_KEY, step, "timed", "features")


def day_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one matrix of 391 minutes by 149 features per symbol-day."""
    ticks = Ticks.from_folder(spark, data_dir)
    return layouts.day_sequences(_build_feature_vectors(ticks), ticks.days())


def hourly_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 149 features per hour from the open, unpivoted to one labeled row per value."""
    hourly_vectors = _build_feature_vectors(
        Ticks.from_folder(spark, data_dir), TradingSession(unit="HOUR")
    )
    return layouts.to_long_format(hourly_vectors)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature's position, family, name, label and number of minutes with a value."""
    return feature_stats.compute_feature_coverage(feature_vectors(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and range of each feature per symbol."""
    return feature_stats.profile_features(feature_vectors(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each feature to reveal outliers that distort scaling."""
    return feature_stats.estimate_feature_percentiles(feature_vectors(spark, data_dir))
