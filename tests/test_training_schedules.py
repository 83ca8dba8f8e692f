"""Test training schedules: per-block random seeds, batch schedules and walk-forward scaling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickloom import TradingSession
from tickloom.learning.scaling import ModelInputs, compute_cumulative_ranges
from tickloom.learning.stored_datasets import BatchSchedule

ONE_HOUR_SESSION = TradingSession.preset("1h")


def test_random_draws_are_unique_per_block_and_reproducible(inputs):
    blocks = inputs.shuffled(waves=2, block_rows=1000)

    def collect_draws(*seeds):
        def draw_one_hot(_, rng):
            return np.arange(10**5) == rng.integers(10**5)

        return set(np.flatnonzero(blocks.random_mean(draw_one_hot, *seeds)[1]))

    assert len(collect_draws(0, 5)) == 2 * blocks.partitions > 4
    assert collect_draws(0, 5) == collect_draws(0, 5) and not collect_draws(0, 5) & (
        collect_draws(0, 6) | collect_draws(1, 5)
    )


@pytest.mark.parametrize("build", [lambda: BatchSchedule(rate=0)])
def test_invalid_schedule_raises(build):
    with pytest.raises(ValueError, match="must be positive"):
        build()


def test_cumulative_ranges_match_recomputation_up_to_each_date(inputs):
    for day, row_count, ranges in compute_cumulative_ranges(inputs.vectors).collect():
        history = ModelInputs.of_stored(
            inputs.vectors.where(F.col("date_string") <= day)
        )
        expected = list(map(pytest.approx, history.scaling.ranges))
        assert (
            row_count == history.count
            and [stats.asDict() for stats in ranges] == expected
        )
