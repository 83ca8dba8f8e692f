"""Realized and exponentially weighted variance of prices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROS_PER_SECOND, truncate_timestamp
from tickloom.functions.prices import (
    has_positive_price,
    is_two_sided,
    log_ratio,
    mid_price,
    squared,
)
from tickloom.functions.ticks import last_tick_value
from tickloom.functions.vectors import array_literal
from tickloom.operators.ordered import OrderedFrame, lag, row_number
from tickloom.operators.trades import with_trade_returns
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY, TICK_ORDER

# Upper bound on the natural log of a rescaled weight; doubles overflow near exp(709).
_MAX_LOG_WEIGHT = 600


def compute_squared_trade_returns(trades: DataFrame) -> DataFrame:
    """Return positive-price trades with ``row_no`` and the squared log return ``r2``."""
    ordered = OrderedFrame.of(
        trades.where(has_positive_price()).select(*DAY_KEY, *TICK_ORDER, "price")
    )
    lagged_df = ordered.with_columns(row_no=row_number(), before=lag("price")).rows
    return lagged_df.withColumn("r2", squared(log_ratio("price", "before"))).drop(
        "before"
    )


def variance_signature(
    quotes: DataFrame,
    steps: Sequence[int] = (1, 10, 60, 300, 1800),
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Compute realized mid-price variance per symbol-day, sampled every ``steps`` seconds.

    The price is constant between quotes, so only the sample points that follow a quote are
    materialized, using the last quote of each second.
    """
    elapsed_seconds = F.greatest(
        F.ceil(session.elapsed_micros() / MICROS_PER_SECOND), F.lit(0)
    )
    per_second_df = (
        quotes.where(is_two_sided())
        .groupBy(
            *DAY_KEY,
            F.least(elapsed_seconds, F.lit(session.length_seconds + 1)).alias("second"),
        )
        .agg(last_tick_value(mid_price()).alias("mid"))
    )
    series_key = [*DAY_KEY, "step_seconds"]
    samples_df = (
        per_second_df.repartition(*DAY_KEY)
        .withColumn("step_seconds", F.explode(array_literal(steps, "int")))
        .groupBy(*series_key, F.expr("ceil(second / step_seconds) AS instant"))
        .agg(F.expr("max_by(mid, second) AS mid"))
    )
    mid_change = F.col("mid") - F.lag("mid").over(
        Window.partitionBy(*series_key).orderBy("instant")
    )
    last_sample_sql = f"{session.length_seconds} div step_seconds"
    return (
        samples_df.withColumn(
            "move", F.when(F.expr(f"instant <= {last_sample_sql}"), mid_change)
        )
        .groupBy(*series_key)
        .agg(
            F.expr(f"greatest({last_sample_sql} - min(instant), 0) AS return_count"),
            F.expr("coalesce(sum(move * move), 0) AS realized_variance"),
        )
    )


def find_most_volatile_buckets(
    trades: DataFrame, top_n: int = 20, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Return the ``top_n`` symbol-buckets per date by sum of squared trade-to-trade log returns.

    Spark applies the rank limit in every task before the shuffle, so no single task has to
    process all rows for a date.
    """
    buckets_df = (
        session.assign(with_trade_returns(trades))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("sum(logreturn * logreturn) AS variance"),
            F.expr("count(*) AS trade_count"),
        )
        .where("variance IS NOT NULL")
    )
    rank_window = Window.partitionBy("date_string").orderBy(
        F.round("variance", 12).desc(), "symbol", "timed"
    )
    return (
        buckets_df.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select("date_string", "rank_no", "symbol", "timed", "variance", "trade_count")
    )


def compute_ewma_variance(trades: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA variance of trade returns at the end of each minute that has trades.

    The variance starts at the day's first squared return and then follows ``v = decay * v +
    (1 - decay) * r2``. Unrolled, this is a running sum of terms divided by ``decay ** row_no``,
    which Spark can aggregate in parallel. The exponent resets for each block of trades to avoid
    overflow; trades older than the previous block have a weight below 1e-260 and are ignored.
    """
    if not 0 < decay < 1:
        raise ValueError(f"the decay must lie between 0 and 1, not {decay}")
    block_size = max(1, int(_MAX_LOG_WEIGHT / -math.log(decay)))
    term_sql = f"if(row_no = 2, 1D, {1 - decay}D) * r2 * pow({decay}D, -(row_no % {block_size}))"
    partial_sums_df = (
        compute_squared_trade_returns(trades)
        .groupBy(
            *DAY_KEY,
            truncate_timestamp("time", 60).alias("timed"),
            F.expr(f"row_no div {block_size} AS block"),
        )
        .agg(
            F.expr("count(*) AS trades"),
            F.expr("max(row_no) AS last"),
            F.expr(f"sum({term_sql}) AS scaled"),
        )
    )
    block_window = Window.partitionBy(*DAY_KEY, "block").orderBy("last")
    prev_block_window = (
        Window.partitionBy(*DAY_KEY).orderBy("block").rangeBetween(-1, -1)
    )
    block_sum, prev_block_sum = (
        F.zeroifnull(F.sum("scaled").over(w)) for w in (block_window, prev_block_window)
    )
    variance = (block_sum + prev_block_sum * decay**block_size) * F.pow(
        decay, F.col("last") % block_size
    )
    return (
        partial_sums_df.withColumn("variance", F.when(F.col("last") > 1, variance))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("sum(trades) AS trade_count"),
            F.expr("max_by(variance, last) AS variance"),
        )
    )
