"""Quote operators: derived prices, returns, per-bucket book features and best bid/ask prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.catalog import BOOK_FEATURES, Statistic
from tickloom.functions import prices
from tickloom.functions.ticks import first_tick_value, tick_sort_key
from tickloom.operators.grid import fill_gaps
from tickloom.operators.ordered import KeySizes, OrderedFrame, lead, row_number
from tickloom.sessions import REGULAR_SESSION, BucketSchedule


def with_quote_prices(quotes: DataFrame) -> DataFrame:
    """Add ``spread``, ``mid_price`` and ``weighted_price``."""
    return quotes.withColumns(
        {
            "spread": prices.spread(),
            "mid_price": prices.mid_price(),
            "weighted_price": prices.weighted_price(),
        }
    )


def with_quote_returns(quotes: DataFrame, sizes: KeySizes | None = None) -> DataFrame:
    """Add ``row_no``, the derived prices, and their ``_diff``, ``_diff2`` and ``_logreturn``.

    Each quote is compared with the next quote of the same symbol-day, so a rising price gives a
    negative return and the day's last quote has a null return. Zero and crossed quotes are included.
    """
    price_columns = ("mid_price", "weighted_price")
    with_next_prices = (
        OrderedFrame.of(with_quote_prices(quotes), sizes=sizes)
        .with_columns(
            row_no=row_number(),
            **{f"next_{name}": lead(name) for name in price_columns},
        )
        .rows
    )
    return_columns = {}
    for name in price_columns:
        diff = F.expr(f"{name} - next_{name}")
        return_columns[f"{name}_diff"] = diff
        return_columns[f"{name}_diff2"] = prices.squared(diff)
        return_columns[f"{name}_logreturn"] = prices.log_ratio(name, f"next_{name}")
    return with_next_prices.withColumns(return_columns).drop(
        *(f"next_{name}" for name in price_columns)
    )


def requires_returns(quotes: DataFrame, features: Sequence[Statistic]) -> bool:
    """Return whether any of ``features`` uses quote-to-quote changes, which require a sort."""
    return not {feature.column for feature in features} <= set(
        with_quote_prices(quotes).columns
    )


def quote_bars(
    quotes: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    features: Sequence[Statistic] = BOOK_FEATURES,
    sizes: KeySizes | None = None,
) -> DataFrame:
    """Aggregate book features for each bucket with at least one quote.

    Returns are computed before filtering to the session, so the next quote may fall outside it.
    If no feature uses returns, the sort is skipped and rows are pre-aggregated before the shuffle.
    """
    if requires_returns(quotes, features):
        ticks = session.assign(with_quote_returns(quotes, sizes))
    else:
        ticks = session.assign(
            with_quote_prices(quotes).withColumn("row_no", tick_sort_key())
        )
    return ticks.groupBy(*session.bucket_keys).agg(*(f.expression() for f in features))


def opening_quotes(
    quotes: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> DataFrame:
    """Return the bid and ask of each bucket's first quote as ``maxbid`` and ``minask``.

    Despite their names, these columns are not the bucket's maximum and minimum.
    """
    return (
        session.assign(quotes)
        .groupBy(*session.bucket_keys)
        .agg(
            first_tick_value("bid_price").alias("maxbid"),
            first_tick_value("ask_price").alias("minask"),
        )
    )


def touch_prices(
    quotes: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return gap-filled ``opening_quotes``, the reference bid and ask for order events.

    A bucket's first quote may be later than an order event in the same bucket.
    """
    return fill_gaps(opening_quotes(quotes, session), days, session)
