"""Test that streams match batch results in any arrival order, across restarts and replayed batches."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_expected_result
from tests.markets import to_arrow_table, exchange_timestamp, frame, make_tick_rows
from tickloom.operators.ordered import KeySizes
from tickloom.sources import batch_table
from tickloom.sources.batch_table import BatchTable
from tickloom.sources.files import matching_paths
from tickloom.sources.schemas import DAY_KEY, SCHEMAS
from tickloom.streaming import features, monitors
from tickloom.streaming.ingest import TickIngest
from tickloom.streaming.jobs import in_reach_of, read_file_stream
from tickloom.streaming.replay import replay

JOBS = {
    "stream_trade_features": (features.TradeFeatureStream, ["trades"]),
    "stream_book_features": (features.BookFeatureStream, ["quotes"]),
    "stream_order_flow": (features.OrderFlowStream, ["order_events"]),
    "stream_order_flow_near_touch": (
        features.NearTouchStream,
        ["quotes", "order_events"],
    ),
    "stream_latest_quote": (monitors.LatestQuoteStream, ["quotes"]),
    "stream_sliding_vwap": (monitors.SlidingVwapStream, ["trades"]),
    "stream_order_bursts": (monitors.OrderBurstStream, ["order_events"]),
}


def assert_equals_batch_result(name, result, market):
    assert_same_rows(result.drop("source_timed"), get_expected_result(name, market))


class StreamHarness:
    """Write input files to landing directories and restart a streaming job to process them."""

    def __init__(self, spark, base_dir: Path, make_job, tables):
        self.spark = spark
        self.folder = base_dir
        self.make_job = make_job
        self.tables = tables

    def deliver(self, *batches):
        for table, rows in zip(self.tables, batches):
            landing_dir = self.folder / table
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                rows, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            )

    def run(self, patch_job=lambda job: None):
        job = self.make_job(self.spark, str(self.folder / "job"))
        patch_job(job)
        streams = [
            read_file_stream(self.spark, str(self.folder / t), SCHEMAS[t])
            for t in self.tables
        ]
        job.start(*streams).awaitTermination()
        return job


def fail_after_writing(job):
    process = job.process

    def process_and_fail(batch, batch_id):
        process(batch, batch_id)
        raise ConnectionError("a failure made up for the test")

    job.process = process_and_fail


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_ticks_match_batch_after_failure_and_compaction(
    spark, ticks, market, tmp_path, name
):
    make_job, tables = JOBS[name]
    harness = StreamHarness(spark, tmp_path, make_job, tables)
    arrow_tables = [ticks.tables()[table].toArrow() for table in tables]

    def deliver(offset):
        harness.deliver(
            *(rows.take(list(range(offset, len(rows), 4))) for rows in arrow_tables)
        )

    deliver(0)
    harness.run()
    deliver(1)
    with pytest.raises(StreamingQueryException, match="made up"):
        harness.run(fail_after_writing)
    deliver(2)
    assert harness.run().compact()
    deliver(3)
    assert_equals_batch_result(name, harness.run().result(), market)


@pytest.mark.parametrize("name", ["stream_book_features", "stream_order_bursts"])
def test_ticks_in_reverse_order_match_batch(ticks, market, tmp_path, name):
    make_job, (table,) = JOBS[name]
    reverse_order = -F.pmod(F.unix_seconds("time"), 86_400)
    result = replay(
        make_job, [ticks.tables()[table]], str(tmp_path), reverse_order, runs=3
    )
    assert_equals_batch_result(name, result, market)


def test_ingest_deduplicates_redelivered_ticks(spark, ticks, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(TickIngest, feed="trades"), ["trades"]
    )
    rows = ticks.trades.toArrow()
    for batch in (rows.slice(0, 500), rows, rows.slice(0, 0), rows.slice(300)):
        harness.deliver(batch)
        job = harness.run()
    assert_same_rows(job.result(), ticks.trades.distinct())


def test_late_trade_rewrites_only_its_bucket_and_the_previous_one(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, features.TradeFeatureStream, ["trades"])
    times = ["10:00", "10:10", "10:20", "10:40", "10:50", "10:30"]
    rows = make_tick_rows(
        "trades", [(time, 100, 10.0 + index) for index, time in enumerate(times)]
    )
    for batch in (rows[:-1], rows[-1:]):
        harness.deliver(to_arrow_table("trades", batch))
        job = harness.run()
    rewritten = job.features.batch(1).toArrow()["timed"].to_pylist()
    assert sorted(rewritten) == [
        exchange_timestamp("10:20"),
        exchange_timestamp("10:30"),
    ]


def test_skewed_days_are_detected_from_index(
    spark, ticks, market, tmp_path, as_if_huge
):
    job = features.TradeFeatureStream(spark, str(tmp_path))
    recompute, size_matches = job.recompute, []

    def recompute_spy(stored, buckets, sizes):
        size_matches.append(sizes == KeySizes.of(stored, DAY_KEY))
        return recompute(stored, buckets, sizes)

    job.recompute = recompute_spy
    for batch_id, predicate in enumerate(["seq % 50 > 0", "false", "seq % 50 = 0"]):
        job.process(job.prepare(ticks.trades.where(predicate)), batch_id)
    assert size_matches == [True] * 3
    assert_equals_batch_result("stream_trade_features", job.result(), market)


def test_symbol_filter_matches_special_characters_and_is_pushed_down(
    spark, tmp_path, capsys
):
    # Synthetic symbols containing characters with special meaning in SQL.
    symbols = ["O'B", "A\\n", "${x}", "É%", ""]
    ticks = [("10:00", 100, 10.0)]
    rows = [
        row
        for symbol in [*symbols, "OB", "A\n"]
        for row in make_tick_rows("trades", ticks, symbol)
    ]
    frame(spark, "trades", rows).write.parquet(str(tmp_path / "trades"))
    scan_filter = in_reach_of(frame(spark, "trades", rows[: len(symbols)]), "time")
    matched_df = spark.read.parquet(str(tmp_path / "trades")).where(
        scan_filter.condition
    )
    assert sorted(row.symbol for row in matched_df.collect()) == sorted(symbols)
    matched_df.explain("formatted")
    assert "In(symbol" in capsys.readouterr().out


def test_late_tick_read_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    job = features.TradeFeatureStream(spark, str(tmp_path))
    original_read = BatchTable.read
    read_dfs = []
    listed_paths = []

    def process_batch(batch_id, times, symbols, day):
        ticks = [(time, 100, 10.0) for time in times]
        rows = [
            row
            for symbol in symbols
            for row in make_tick_rows("trades", ticks, symbol, day)
        ]
        job.process(job.prepare(frame(spark, "trades", rows)), batch_id)

    def read_spy(table, *args):
        read_dfs.append(original_read(table, *args))
        return read_dfs[-1]

    def matching_paths_spy(*args):
        listed_paths.extend(paths := matching_paths(*args))
        return paths

    def measure_late_tick_cost(batch_id, symbol):
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "read", read_spy)
            patch.setattr(batch_table, "matching_paths", matching_paths_spy)
            listed_paths.clear()
            read_dfs.clear()
            process_batch(batch_id, ["11:30"], symbol, "2019-02-01")
        input_dirs = {Path(file).parent for df in read_dfs for file in df.inputFiles()}
        return sum(df.count() for df in read_dfs), len(input_dirs), len(listed_paths)

    hours = [f"{hour}:00" for hour in range(10, 16)]
    process_batch(0, hours, "ABCD", "2019-02-01")
    row_count, dir_count, path_count = measure_late_tick_cost(1, "A")
    for batch_id in range(2, 8):
        process_batch(batch_id, hours, "ABCD", f"2019-02-0{batch_id}")
    assert row_count == len(hours) + 3
    # The first late tick added one tick directory and one bucket directory for that date.
    assert measure_late_tick_cost(8, "B") == (row_count, dir_count + 2, path_count)


def test_late_event_merges_two_short_runs_into_a_burst(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, monitors.OrderBurstStream, ["order_events"]
    )
    events = [
        (f"10:00:0{second}", "MAIN", "Buy", "Cancelled", 5.0, -1) for second in "01563"
    ]
    rows = make_tick_rows("order_events", events)
    harness.deliver(to_arrow_table("order_events", rows[:-1]))
    assert harness.run().result().isEmpty()
    harness.deliver(to_arrow_table("order_events", rows[-1:]))
    (burst,) = harness.run().result().toArrow().to_pylist()
    assert (burst["started"], burst["ended"]) == (
        exchange_timestamp("10:00:00"),
        exchange_timestamp("10:00:06"),
    )
    assert burst["event_count"] == burst["cancel_count"] == burst["volume"] == 5
