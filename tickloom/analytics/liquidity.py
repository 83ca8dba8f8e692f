"""Order book liquidity over time: point-in-time quotes, spreads and depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.activity import ALL_DATES
from tickloom.functions import orders
from tickloom.functions.clock import MICROS_PER_SECOND
from tickloom.functions.prices import is_two_sided, mid_price, spread
from tickloom.functions.quantiles import estimate_percentiles, explode_percentiles
from tickloom.operators.grid import align_to_grid
from tickloom.operators.order_flow import filter_venue_orders
from tickloom.operators.ordered import OrderedFrame, count_days, lead, lag, row_number
from tickloom.runtime import get_num_tasks
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY, TICK_ORDER
from tickloom.sources.tables import symbol_days

_DEPTH_BLOCK = 16


def compute_point_in_time_book(
    quotes: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Compute book features as of the start of each bucket, without look-ahead bias.

    The features are the last two-sided quote and its age, and the count and realized variance of
    two-sided quotes in the previous bucket. Pre-open quotes are included.
    """
    valid_quotes = quotes.where(is_two_sided() & (session.index() < session.last_index))
    ordered = OrderedFrame.of(valid_quotes.withColumn("mid", mid_price()))
    quote_cols = ("bid_price", "ask_price", "time")
    bars = (
        ordered.with_columns(row_no=row_number(), before=lag("mid"))
        .rows.withColumn("known_at", session.index() + 1)
        .groupBy(*DAY_KEY, session.start_of("greatest(known_at, 0)").alias("timed"))
        .agg(
            *(F.max_by(name, "row_no").alias(name) for name in quote_cols),
            F.expr("count_if(known_at >= 0) AS quotes"),
            F.expr(
                "sum(if(known_at >= 0, (mid - before) * (mid - before), NULL)) AS variance"
            ),
        )
    )
    fill_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("timed")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = {name: F.last(name, True).over(fill_window) for name in quote_cols}
    return (
        align_to_grid(bars, symbol_days(quotes), session)
        .withColumns(forward_filled)
        .selectExpr(
            *BUCKET_KEY,
            "bid_price",
            "ask_price",
            "unix_micros(timed) - unix_micros(time) AS age_us",
            "coalesce(quotes, 0) AS quote_count",
            "coalesce(variance, 0) AS realized_variance",
        )
    )


def compute_time_weighted_quotes(
    quotes: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Compute the time-weighted spread and mid price of two-sided quotes in each bucket.

    A quote is in effect until the next quote of any kind. These intervals do not overlap, so
    splitting them at bucket boundaries adds at most one row per bucket.
    """
    step_us = session.step_seconds * MICROS_PER_SECOND
    session_end_us = (session.last_index + 1) * step_us
    ordered = OrderedFrame.of(
        quotes.select(*DAY_KEY, *TICK_ORDER, "bid_price", "ask_price")
    )
    interval_bounds = {
        "since": F.greatest(session.elapsed_micros("time"), F.lit(0)),
        "until": F.least(session.elapsed_micros("next_time"), F.lit(session_end_us)),
    }
    bucket_indices = F.expr(f"sequence(since div {step_us}, (until - 1) div {step_us})")
    duration_us = F.expr(
        f"least(until, (time_idx + 1) * {step_us}) - greatest(since, time_idx * {step_us})"
    )
    bars = (
        ordered.with_columns(next_time=lead("time"))
        .rows.withColumns(interval_bounds)
        .where(is_two_sided() & F.expr("since < until"))
        .withColumn("time_idx", F.explode(bucket_indices))
        .groupBy(*DAY_KEY, session.start_of().alias("timed"))
        .agg(
            F.sum(duration_us).alias("covered_us"),
            (F.sum(duration_us * spread()) / F.sum(duration_us)).alias("spread"),
            (F.sum(duration_us * mid_price()) / F.sum(duration_us)).alias("mid_price"),
        )
    )
    return align_to_grid(bars, symbol_days(quotes), session).fillna(0, ["covered_us"])


def estimate_spread_percentiles(
    quotes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate spread percentiles in basis points, per symbol-day and over ``ALL`` dates."""
    spread_bps = F.expr("20000 * (ask_price - bid_price) / (ask_price + bid_price)")
    period = F.explode(F.array("date_string", F.lit(ALL_DATES))).alias("date_string")
    estimates = (
        quotes.where(is_two_sided())
        .select("symbol", period, spread_bps.alias("bps"))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n"),
            estimate_percentiles("bps", percentiles).alias("estimates"),
        )
    )
    exploded = estimates.select(
        *DAY_KEY, "n", explode_percentiles("estimates", percentiles, "spread_bps")
    )
    return exploded.select(*DAY_KEY, "pct", "n", "spread_bps")


def _get_resting_level_intervals(
    changes: DataFrame, session: TradingSession, num_partitions: int
) -> DataFrame:
    """Return the snapshot intervals, ``first`` to ``last``, in which a level has a positive size."""
    # Partition by the price's hash, since grouping by a double would trigger another shuffle.
    partition_keys = *DAY_KEY, "side", "price_hash"
    level_window = Window.partitionBy(*partition_keys, "price").orderBy("first")
    size = F.sum("change").over(level_window.rowsBetween(Window.unboundedPreceding, 0))
    last_snapshot = F.coalesce(
        F.lead("first").over(level_window) - 1, F.lit(session.last_index)
    )
    return (
        changes.withColumn("first", F.greatest(session.index() + 1, F.lit(0)))
        .where(F.col("first") <= session.last_index)
        .withColumn("price_hash", F.hash("price"))
        .repartition(num_partitions, *partition_keys, "first")
        .distinct()
        .groupBy(*partition_keys, "price", "first")
        .agg(F.sum("book_change").alias("change"))
        .repartition(num_partitions, *partition_keys)
        .withColumns({"size": size, "last": last_snapshot})
        .where("size > 0")
    )


def _get_top_levels(
    levels: DataFrame, depth: int, session: TradingSession, num_partitions: int
) -> DataFrame:
    """Return the best ``depth`` levels per side and ``time_idx``, with their rank as ``place``.

    Deep levels rest all day and would each explode into one row per snapshot. To avoid this, the
    day is first split into blocks, and a level is pruned from any block that ``depth`` better
    levels fully cover.
    """
    block_end_sql = f"least(block + {_DEPTH_BLOCK - 1}, {session.last_index})"
    blocks_sql = f"explode(sequence(first - first % {_DEPTH_BLOCK}, last, {_DEPTH_BLOCK})) AS block"
    price_priority = F.expr("if(side = 'Buy', -price, price)")
    block_window = Window.partitionBy(*DAY_KEY, "block", "side").orderBy(price_priority)
    covers_block = F.expr(f"int(first <= block AND last >= {block_end_sql})")
    covering_count = F.sum(covers_block).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    snapshots = F.expr(
        f"explode(sequence(greatest(first, block), least(last, {block_end_sql})))"
    )
    snapshot_window = Window.partitionBy(*DAY_KEY, "block", "time_idx", "side").orderBy(
        price_priority
    )
    return (
        levels.selectExpr("*", blocks_sql)
        .repartition(num_partitions, *DAY_KEY, "block")
        .withColumn("hidden_by", covering_count - covers_block)
        .where(F.col("hidden_by") < depth)
        .withColumn("time_idx", snapshots)
        .withColumn("place", F.row_number().over(snapshot_window))
        .where(F.col("place") <= depth)
    )


def build_depth_snapshots(
    events: DataFrame,
    depth: int = 5,
    session: TradingSession = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
) -> DataFrame:
    """Build snapshots of the best ``depth`` prices and sizes per side at the start of each bucket.

    The book starts each day empty, and a level's size is the running sum of its deduplicated
    changes. Levels whose sum is not positive are omitted.
    """
    valid_events = filter_venue_orders(events, venue).where(
        F.col("side").isin(*orders.SIDES) & F.col("book_change").isNotNull()
    )
    changes = valid_events.select(*DAY_KEY, *TICK_ORDER, "side", "price", "book_change")
    days, (row_counts,) = count_days(valid_events)
    num_partitions = get_num_tasks(events.sparkSession, row_counts.total or 0)
    top_levels = _get_top_levels(
        _get_resting_level_intervals(changes, session, num_partitions),
        depth,
        session,
        num_partitions,
    )

    depth_exprs = {
        f"{prefix}_{field}s": ", ".join(
            f"max(if(side = '{side}' AND place = {level + 1}, {field}, NULL))"
            for level in range(depth)
        )
        for prefix, side in (("bid", "Buy"), ("ask", "Sell"))
        for field in ("price", "size")
    }
    snapshots = top_levels.groupBy(*DAY_KEY, "block", "time_idx").agg(
        *(
            F.expr(f"array({levels_sql}) AS {name}")
            for name, levels_sql in depth_exprs.items()
        )
    )
    bars = snapshots.withColumn("timed", session.start_of())
    output_exprs = [
        f"coalesce(array_compact({name}), array()) AS {name}" for name in depth_exprs
    ]
    return align_to_grid(bars, days, session).selectExpr(*BUCKET_KEY, *output_exprs)
