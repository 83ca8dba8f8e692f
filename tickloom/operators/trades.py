"""Trade operators: returns and per-bucket trade features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.catalog import TRADE_FEATURES, Statistic
from tickloom.functions.prices import has_positive_price, log_ratio, squared
from tickloom.operators.ordered import KeySizes, OrderedFrame, lead, row_number
from tickloom.sessions import REGULAR_SESSION, BucketSchedule


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep positive-price trades of any trade condition, copying ``trade_size`` to ``quantity``."""
    return trades.where(has_positive_price()).withColumn(
        "quantity", F.col("trade_size")
    )


def with_trade_returns(trades: DataFrame, sizes: KeySizes | None = None) -> DataFrame:
    """Add ``row_no``, ``price_diff``, ``price_diff2`` and ``logreturn`` to the priced trades.

    After ``filter_priced_trades``, each trade is compared with the next trade of the same
    symbol-day, so a rising price gives a negative return and the day's last trade has a null return.
    """
    ordered = OrderedFrame.of(filter_priced_trades(trades), sizes=sizes)
    with_next_price = ordered.with_columns(
        row_no=row_number(), next_price=lead("price")
    ).rows
    diff = F.expr("price - next_price")
    return_columns = {
        "price_diff": diff,
        "price_diff2": squared(diff),
        "logreturn": log_ratio("price", "next_price"),
    }
    return with_next_price.withColumns(return_columns).drop("next_price")


def trade_bars(
    trades: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    features: Sequence[Statistic] = TRADE_FEATURES,
    sizes: KeySizes | None = None,
) -> DataFrame:
    """Aggregate trade features for each bucket with at least one positive-price trade.

    Returns are computed before filtering to the session, so the next trade may fall outside it.
    """
    ticks = session.assign(with_trade_returns(trades, sizes))
    return ticks.groupBy(*session.bucket_keys).agg(*(f.expression() for f in features))
