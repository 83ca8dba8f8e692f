"""Test that tick jobs scale by task count rather than task size, and limit shuffle volume."""

import pytest

from tests.comparing import assert_same_rows, get_expected_result
from tests.markets import frame, make_tick_rows
from tests.shuffles import shuffles
from tickloom.operators.lookups import BROADCAST_BYTES_SETTING
from tickloom.plans.registry import JOBS
from tickloom.runtime import TASK_ROWS_SETTING, get_parallelism
from tickloom.streaming.features import BookFeatureStream
from tickloom.streaming.ingest import TickIngest


@pytest.fixture
def assert_runs_in_small_tasks(spark, market, configure):
    configure(TASK_ROWS_SETTING, 50)

    def check(name):
        with shuffles(spark) as metrics:
            result = JOBS[name](spark, market)
            assert_same_rows(result, get_expected_result(name, market))
        assert metrics.widest > get_parallelism(spark)

    return check


def test_ingest_shuffles_a_batch_once(spark, ticks, tmp_path):
    job = TickIngest(spark, str(tmp_path), "quotes")
    with shuffles(spark) as baseline_metrics:
        shuffled_df = ticks.quotes.repartition("seq")
        shuffled_df.toArrow()
    with shuffles(spark) as metrics:
        job.process(job.prepare(ticks.quotes), 0)
    assert metrics.size < 1.5 * baseline_metrics.size
    assert_same_rows(job.result(), ticks.quotes.distinct())


def test_ingest_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("stream_tick_ingest")


def test_sliding_vwap_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("stream_sliding_vwap")


def test_order_audit_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("tick_order_audit")


def test_order_audit_with_split_keys_runs_in_small_tasks(
    assert_runs_in_small_tasks, as_if_huge
):
    assert_runs_in_small_tasks("tick_order_audit")


def test_book_features_run_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("order_book_features")


def test_validation_runs_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("tick_validation")


def test_depth_snapshots_run_in_small_tasks(assert_runs_in_small_tasks):
    assert_runs_in_small_tasks("book_depth_snapshots")


def test_shuffle_size_stays_bounded_when_buckets_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    times = [f"{hour}:{minute:02}" for hour in range(10, 16) for minute in range(60)]
    rows = make_tick_rows("quotes", [(time, 10.0, 100, 11.0, 100) for time in times])
    shuffle_sizes = []
    for limit in (1 << 20, 1 << 10):
        configure(BROADCAST_BYTES_SETTING, limit)
        job = BookFeatureStream(spark, str(tmp_path / str(limit)))
        with shuffles(spark) as metrics:
            job.process(job.prepare(frame(spark, "quotes", rows)), 0)
        shuffle_sizes.append(metrics.size)
    assert shuffle_sizes[1] < 1.5 * shuffle_sizes[0]
