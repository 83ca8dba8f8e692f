"""Top-k peer search for each symbol by return correlation.

An exact result requires comparing all symbol pairs, but the pairs need not be materialised as rows.
Symbols are hash-partitioned into blocks (``team``) and indexed within each block (``slot``). For
each tile (a pair of blocks) and date group, a task accumulates pairwise moments using matrix
multiplication. The moments are then summed across date groups in stripes of a few matrix rows, and
each stripe emits the top-k peers for its symbols.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import epoch_period
from tickloom.functions.prices import is_two_sided, log_ratio, mid_price
from tickloom.functions.ticks import last_tick_value
from tickloom.operators.lookups import LookupTable
from tickloom.runtime import checkpoint, get_parallelism
from tickloom.sources.schemas import DAY_KEY

MIN_STDDEV = 1e-7
TIE_DECIMALS = 9
STRIPE_SLOTS = 16

_MOMENTS_SCHEMA = "team int, peer_team int, stripe long, moments binary"
_MATCH_SCHEMA = (
    "team int, slot int, peer_team int, peer_slot int, shared long, correlation double"
)


def compute_period_returns(quotes: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the mid price log return ``r`` for each ``period`` whose predecessor has a quote."""
    closes = (
        quotes.where(is_two_sided())
        .groupBy(*DAY_KEY, epoch_period("time", period_seconds).alias("period"))
        .agg(last_tick_value(mid_price()).alias("close"))
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("period")
    is_consecutive = F.lag("period").over(day_window) == F.col("period") - 1
    log_return = F.when(
        is_consecutive, log_ratio("close", F.lag("close").over(day_window))
    )
    return closes.select(*DAY_KEY, "period", log_return.alias("r")).dropna(subset="r")


def _compute_pairwise_moments(
    left: pa.StructArray, right: pa.StructArray, block_size: int
) -> np.ndarray:
    """Compute the count, sums, sums of squares and sum of products for every pair of slots."""
    periods = np.union1d(left.field("period"), right.field("period"))

    def to_dense(entries: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        mask, values = np.zeros((2, block_size, len(periods)))
        indices = entries.field("slot").to_numpy(), np.searchsorted(
            periods, entries.field("period")
        )
        mask[indices], values[indices] = 1, entries.field("r")
        return mask, values

    (has_x, x), (has_y, y) = to_dense(left), to_dense(right)
    factors = [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]
    return np.stack([a @ b.T for a, b in factors])


def _correlations_from_moments(moments: np.ndarray, min_periods: int) -> np.ndarray:
    """Compute pairwise Pearson correlations; NaN for too few shared periods or near-zero variance."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / n
        centred_yy = sum_yy - sum_y**2 / n
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(centred_xx * centred_yy)
    has_variance = np.minimum(centred_xx, centred_yy) > (n - 1) * MIN_STDDEV**2
    return np.where((n >= min_periods) & has_variance, correlation, np.nan)


def _compute_stripe_moments(tiles: DataFrame, block_size: int) -> DataFrame:
    """Compute moments per tile and date group, split into stripes starting at slot ``stripe``."""

    def accumulate_moments(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((6, block_size, block_size))
        for batch in batches:
            for left, right in zip(batch["cells"], batch["peer_cells"]):
                moments += _compute_pairwise_moments(
                    left.values, right.values, block_size
                )
        offsets = np.arange(0, block_size, STRIPE_SLOTS)
        stripes = [
            moments[:, offset : offset + STRIPE_SLOTS].tobytes() for offset in offsets
        ]
        left_block, right_block = (
            pa.repeat(scalar, len(offsets)) for scalar in key[:2]
        )
        yield pa.record_batch(
            dict(
                team=left_block, peer_team=right_block, stripe=offsets, moments=stripes
            )
        )

    keys = "team", "peer_team", "date_group"
    repartitioned = tiles.repartition(get_parallelism(tiles.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(
        accumulate_moments, _MOMENTS_SCHEMA
    )


def _find_top_peers_per_stripe(
    stripes: DataFrame, block_size: int, top_k: int, min_periods: int
) -> DataFrame:
    def select_top_peers(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_block, right_block, stripe_offset = (scalar.as_py() for scalar in key)
        partial_moments = (
            np.frombuffer(blob.as_buffer())
            for batch in batches
            for blob in batch["moments"]
        )
        moments = sum(partial_moments).reshape(6, -1, block_size)
        shared_counts = moments[0]
        correlation = _correlations_from_moments(moments, min_periods)
        views = [
            (left_block, stripe_offset, right_block, 0, shared_counts, correlation)
        ]
        if left_block == right_block:
            np.fill_diagonal(correlation[:, stripe_offset:], np.nan)
        else:
            views.append(
                (
                    right_block,
                    0,
                    left_block,
                    stripe_offset,
                    shared_counts.T,
                    correlation.T,
                )
            )
        for block, offset, peer_block, peer_offset, counts, scores in views:
            # Slots follow symbol order, so a stable sort breaks ties by name.
            top_indices = np.argsort(
                -scores.round(TIE_DECIMALS), axis=1, kind="stable"
            )[:, :top_k]
            slots, ranks = np.nonzero(
                ~np.isnan(np.take_along_axis(scores, top_indices, axis=1))
            )
            peer_slots = top_indices[slots, ranks]
            yield pa.record_batch(
                {
                    "team": np.full(len(slots), block, np.int32),
                    "slot": (offset + slots).astype(np.int32),
                    "peer_team": np.full(len(slots), peer_block, np.int32),
                    "peer_slot": (peer_offset + peer_slots).astype(np.int32),
                    "shared": counts[slots, peer_slots].astype(np.int64),
                    "correlation": scores[slots, peer_slots],
                }
            )

    keys = "team", "peer_team", "stripe"
    repartitioned = stripes.repartition(get_parallelism(stripes.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(select_top_peers, _MATCH_SCHEMA)


def find_correlated_peers(
    quotes: DataFrame,
    top_k: int = 3,
    period_seconds: int = 900,
    min_periods: int = 20,
    team_size: int = 256,
) -> DataFrame:
    """Find up to ``top_k`` peers per symbol, by correlation over periods where both have a return."""
    returns = checkpoint(compute_period_returns(quotes, period_seconds))
    means = returns.groupBy("symbol").agg(F.avg("r").alias("mean"))
    num_blocks = max(1, math.ceil(means.count() / team_size))
    slot = F.row_number().over(Window.partitionBy("team").orderBy("symbol")) - 1
    assignments = means.withColumn(
        "team", F.pmod(F.hash("symbol"), num_blocks)
    ).withColumn("slot", slot)
    symbol_lookup = LookupTable.of(assignments, ["symbol"])
    block_size = (symbol_lookup.rows.agg(F.max("slot")).first()[0] or 0) + 1

    # Mean-centring preserves correlations and avoids catastrophic cancellation in the sums of squares.
    entries = F.expr("collect_list(struct(slot, period, r - mean AS r)) AS cells")
    blocks = (
        symbol_lookup.join(returns, spread_by="period")
        .groupBy("team", "date_string")
        .agg(entries)
    )
    peer_blocks = blocks.toDF("peer_team", "date_string", "peer_cells")
    tiles = blocks.withColumn(
        "peer_team", F.expr(f"explode(sequence(team, {num_blocks - 1}))")
    ).join(peer_blocks.hint("merge"), ["peer_team", "date_string"])
    num_date_groups = 4 * math.ceil(
        get_parallelism(quotes.sparkSession) / math.comb(num_blocks + 1, 2)
    )
    tiles = tiles.withColumn(
        "date_group", F.pmod(F.hash("date_string"), num_date_groups)
    )

    slot_symbols = symbol_lookup.rows.select("team", "slot", "symbol")
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("correlation", TIE_DECIMALS).desc(), "peer"
    )
    return (
        _find_top_peers_per_stripe(
            _compute_stripe_moments(tiles, block_size), block_size, top_k, min_periods
        )
        .join(slot_symbols, ["team", "slot"])
        .join(
            slot_symbols.toDF("peer_team", "peer_slot", "peer"),
            ["peer_team", "peer_slot"],
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_k)
        .select("symbol", "rank_no", "peer", "shared", "correlation")
    )
