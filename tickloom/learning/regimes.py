"""Market regimes: k-means clusters of latent states, measured from each symbol's own mean.

The centres first settle on about ``SAMPLE_ROWS`` random points. That only gives the start, from
which they settle on all points in few passes, each one a matrix product per symbol-day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.learning.matrices import (
    Batches,
    Blocks,
    extend_schema,
    packed,
    squared_distances,
    to_column,
    to_matrix,
    unpack,
)
from tickloom.learning.network import squared_error
from tickloom.learning.training import TrainingStalled
from tickloom.operators.lookups import Lookup
from tickloom.runtime import checkpoint, small_frame
from tickloom.sources.schemas import DAY

# Clustering stops when no centre moves by more than this share of a typical point's length.
SETTLED = 1e-3
MAX_ITERATIONS = 300
MAX_ATTEMPTS = 5
GRID = 1e-10
SAMPLE_ROWS = 65_536


@dataclass(frozen=True)
class Regimes:
    """Each bucket's ``regime``, and the regimes' centres and sizes."""

    labels: DataFrame
    centres: DataFrame


class _Split(NamedTuple):
    """The ``sizes`` and ``means`` of the clusters of the points nearest to each of ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    settled: bool


def _centred(days: Blocks) -> Blocks:
    """Each state minus its symbol's mean, so that price level does not decide the regime.

    Points are snapped to a fine grid, because the last bit of a matrix product depends on a row's
    place in its batch and equal states must stay equal. ``lengths`` are their squared lengths.
    """
    width, kept = days.width, [*DAY, "times"]

    def add_up(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            states = (unpack(cell, width) for cell in batch["matrix"])
            sums = np.array([np.append(len(z), z.sum(axis=0)) for z in states])
            yield pa.record_batch({"symbol": batch["symbol"], "sums": to_column(sums)})

    def centre(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for row, sums in enumerate(to_matrix(batch["sums"])):
                points = unpack(batch["matrix"][row], width) - sums[1:] / sums[0]
                yield pa.record_batch(
                    {name: batch[name].slice(row, 1) for name in kept}
                    | {"matrix": [packed(np.rint(points / GRID) * GRID + 0)]}
                    | {"lengths": [np.square(points).sum(axis=1)]}
                )

    schema = "symbol string, sums array<double>"
    by_symbol = (
        days.frame.select("symbol", "matrix")
        .mapInArrow(add_up, schema)
        .groupBy("symbol")
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    beside = Lookup.of(by_symbol.agg(mean), ["symbol"]).join(
        days.frame, spread_by="date_string"
    )
    schema = extend_schema(beside, kept, "matrix binary, lengths array<double>")
    return replace(days, frame=checkpoint(beside.mapInArrow(centre, schema)))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each point's nearest centre. Close calls are measured exactly, so equal points agree."""
    squares = squared_distances(points, centres)
    rounding = 1e-12 * (np.square(centres).sum(axis=1).max() + squares.max())
    nearest = squares.argmin(axis=1)
    least = np.take_along_axis(squares, nearest[:, None], 1)
    close = np.count_nonzero(squares <= least + rounding, axis=1) > 1
    if close.any():
        nearest[close] = np.argmin(
            [squared_error(points[close], each) for each in centres], axis=0
        )
    return nearest


def _totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A row for each centre: the number of points nearest to it, then their sum."""
    members = np.eye(len(centres))[_nearest(points, centres)]
    return np.column_stack([members.sum(axis=0), members.T @ points])


def _totals_of_all(points: Blocks, centres: np.ndarray) -> np.ndarray:
    totals = points.fold(lambda days: sum(_totals(day, centres) for day in days))
    return totals.reshape(len(centres), -1)


def _settle(
    totals_for: Callable[[np.ndarray], np.ndarray], means: np.ndarray, tolerance: float
) -> _Split:
    """Move the centres to their clusters' means until they rest. Empty clusters are dropped."""
    for _ in range(MAX_ITERATIONS):
        totals = totals_for(means)
        filled = totals[:, 0] > 0
        centres = means[filled]
        means = totals[filled, 1:] / totals[filled, :1]
        if settled := squared_error(means, centres).max() <= tolerance**2:
            break
    return _Split(centres, totals[filled, 0].astype(np.int64), means, settled)


def _sample(points: Blocks, total: int, seed: int) -> np.ndarray:
    """About ``SAMPLE_ROWS`` of the points, the same ones however they are partitioned."""
    width, share = points.width, SAMPLE_ROWS / total

    def draw(batches: Batches) -> Batches:
        for batch in batches:
            for key, cell in zip(batch["key"].to_pylist(), batch["matrix"]):
                day = unpack(cell, width)
                lots = np.random.default_rng(key % 2**64).random(len(day))
                if (drawn := lots < share).any():
                    yield pa.record_batch(
                        {"lot": lots[drawn], "point": to_column(day[drawn])}
                    )

    keyed = points.frame.select(F.xxhash64(F.lit(seed), *DAY).alias("key"), "matrix")
    drawn = keyed.mapInArrow(draw, "lot double, point array<double>").toArrow()
    return to_matrix(drawn.sort_by("lot")["point"])


def _spread_out(sample: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Up to ``count`` distinct points, drawn by k-means++ (Arthur and Vassilvitskii, 2007)."""
    random = np.random.default_rng(seed % 2**64)
    centres = [random.choice(sample)]
    gaps = squared_error(sample, centres[0])
    while len(centres) < count and gaps.any():
        centres.append(random.choice(sample, p=gaps / gaps.sum()))
        gaps = np.minimum(gaps, squared_error(sample, centres[-1]))
    return np.array(centres)


def _start(sample: np.ndarray, count: int, seed: int, tolerance: float) -> np.ndarray:
    """Centres settled on the ``sample``, from the best of a few attempts on a quarter of it."""
    part = sample[: SAMPLE_ROWS // 4]
    attempts = (
        _settle(
            partial(_totals, part), _spread_out(part, count, seed + attempt), tolerance
        )
        for attempt in range(MAX_ATTEMPTS)
    )
    best = max(
        attempts, key=lambda split: split.sizes @ np.square(split.means).sum(axis=1)
    )
    return _settle(partial(_totals, sample), best.means, tolerance).means


def _farthest(points: Blocks, centres: np.ndarray) -> list[float] | None:
    """The point that lies farthest from the centres, unless all lie on one."""
    width = points.width

    def of_each_day(batches: Batches) -> Batches:
        for day in (
            unpack(cell, width) for batch in batches for cell in batch["matrix"]
        ):
            gaps = squared_error(day, centres[_nearest(day, centres)])
            yield pa.record_batch({"gap": [gaps.max()], "point": [day[gaps.argmax()]]})

    days = points.frame.select("matrix").mapInArrow(
        of_each_day, "gap double, point array<double>"
    )
    gap, point = days.agg(F.max(F.struct("gap", "point"))).first()[0]
    return point if gap > (GRID / 4) ** 2 else None


def _labels(points: Blocks, split: _Split, regimes: np.ndarray) -> DataFrame:
    width = points.width
    centres = split.centres
    means = split.means

    def label(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                day = unpack(batch["matrix"][row], width)
                cluster = _nearest(day, centres)
                yield pa.record_batch(
                    {name: pa.repeat(batch[name][row], len(day)) for name in DAY}
                    | {
                        "timed": batch["times"][row].values,
                        "regime": regimes[cluster].astype(np.int32),
                        "distance2": squared_error(day, means[cluster]),
                        "total_distance2": batch["lengths"][row].values,
                    }
                )

    added = "timed timestamp, regime int, distance2 double, total_distance2 double"
    return points.frame.mapInArrow(label, extend_schema(points.frame, DAY, added))


def find_regimes(
    states: DataFrame, count: int = 8, seed: int = 0, rows: int = 0
) -> Regimes:
    """Split the states ``z`` into ``count`` regimes, numbered from 0 by falling size.

    There are fewer only if there are fewer distinct points. ``distance2`` is a point's squared
    distance from the mean of its regime, and ``total_distance2`` from its symbol's mean. The number
    of ``rows``, if known, keeps tasks small.
    """
    width = states.select(F.size("z")).first()[0]
    points = _centred(Blocks.by_day(states, "z", width, rows))
    lengths = points.frame.selectExpr("explode(lengths) AS length")
    total, typical = lengths.selectExpr("count(*)", "sqrt(avg(length))").first()

    tolerance = SETTLED * typical
    start = _start(_sample(points, total, seed), count, seed, tolerance)
    # A sample can lack rare points, and a cluster can run empty; the farthest point starts one.
    for _ in range(MAX_ATTEMPTS + count):
        split = _settle(partial(_totals_of_all, points), start, tolerance)
        further = _farthest(points, split.means) if len(split.means) < count else None
        if split.settled and not further:
            break
        start = np.vstack([split.means, further]) if further else split.means
    else:
        raise TrainingStalled(f"the states did not settle on {count} regimes")

    order = np.argsort(-split.sizes, kind="stable")
    centres = [
        {"regime": regime, "size": split.sizes[cluster], "centre": split.means[cluster]}
        for regime, cluster in enumerate(order)
    ]
    schema = "regime int, size bigint, centre array<double>"
    labels = _labels(points, split, np.argsort(order))
    return Regimes(labels, small_frame(states.sparkSession, centres, schema))
