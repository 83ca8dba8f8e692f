"""Real-time market monitors: latest quotes, sliding-window VWAP and order activity bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.analytics.activity import sums, trade_aggregates, with_vwap
from tickloom.functions import orders
from tickloom.functions.clock import MICROS_PER_SECOND, epoch_period, truncate_timestamp
from tickloom.functions.prices import is_two_sided
from tickloom.operators.order_flow import filter_venue_orders
from tickloom.operators.quotes import with_quote_prices
from tickloom.runtime import checkpoint, get_num_tasks
from tickloom.sources.schemas import DAY_KEY, conform
from tickloom.sources.tables import union_all
from tickloom.streaming.ingest import write_new_ticks
from tickloom.streaming.jobs import TICK_SCHEMA, TableJob, in_reach_of


class LatestQuoteStream(TableJob):
    """Maintains the latest two-sided quote per symbol.

    Late or duplicate quotes never overwrite a newer one.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        quote_schema = (
            "bid_price double, bid_size bigint, ask_price double, ask_size bigint"
        )
        self.quotes = self.table("latest", f"{TICK_SCHEMA}, {quote_schema}", ["symbol"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        # The struct begins with date, time and seq, so its maximum is the latest quote.
        latest = F.max(F.struct(*self.quotes.columns[1:])).alias("quote")
        valid_quotes = conform(feed, "quotes").where(is_two_sided())
        return valid_quotes.groupBy("symbol").agg(latest).select("symbol", "quote.*")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = checkpoint(batch)
        unchanged = self.quotes.read(before=batch_id).join(
            updates, "symbol", "left_anti"
        )
        self.quotes.write(unchanged.unionByName(updates), batch_id, since=0)

    def result(self) -> DataFrame:
        return with_quote_prices(self.quotes.read())


class SlidingVwapStream(TableJob):
    """Maintains the count, volume and VWAP of deduplicated trades over sliding windows.

    Windows are ``minutes`` long and slide by one minute.
    """

    _WINDOW = (*DAY_KEY, "window_start")

    def __init__(self, spark: SparkSession, root: str, minutes: int = 5) -> None:
        super().__init__(spark, root)
        self.minutes = minutes
        self.trades = self.table(
            "trades", f"{TICK_SCHEMA}, trade_size bigint, price double"
        )
        key_schema = "symbol string, date_string string, window_start timestamp"
        totals_schema = "trade_count bigint, volume bigint, value double"
        self.windows = self.table(
            "windows", f"{key_schema}, {totals_schema}", self._WINDOW
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        trades = conform(feed, "trades").select(self.trades.columns)
        return trades.where("price > 0 AND trade_size > 0")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_new_ticks(batch, batch_id, self.trades)
        trades = self.trades.batch(batch_id)
        minute = truncate_timestamp("time", 60).alias("window_start")
        minute_totals = (
            trades.where("time IS NOT NULL")
            .groupBy(*DAY_KEY, minute)
            .agg(*trade_aggregates())
        )
        new_totals = checkpoint(minute_totals.withColumn("new", F.lit(True)))
        scan_filter = in_reach_of(
            new_totals,
            "window_start",
            margin=(self.minutes - 1) * 60 * MICROS_PER_SECOND,
        )
        combined = union_all([new_totals, self.windows.read(batch_id, scan_filter)])
        # Each new minute contributes to every window that overlaps it. Minutes per day are bounded
        # regardless of trade volume, so partitioning by symbol-day is safe from skew.
        fanout_sql = f"if(new, {self.minutes}, 1)"
        start_sql = "unix_seconds(window_start) - 60 * back"
        num_tasks = get_num_tasks(
            self.spark, combined.selectExpr(f"sum({fanout_sql})").first()[0] or 0
        )
        window_totals = (
            combined.repartition(num_tasks, *DAY_KEY)
            .withColumn("back", F.expr(f"explode(sequence(0, {fanout_sql} - 1))"))
            .withColumn("window_start", F.timestamp_seconds(F.expr(start_sql)))
            .groupBy(*self._WINDOW)
            .agg(*sums("trade_count", "volume", "value"), F.max("new").alias("changed"))
        )
        self.windows.write(window_totals.where("changed"), batch_id)

    def result(self) -> DataFrame:
        return with_vwap(self.windows.read())


class OrderBurstStream(TableJob):
    """Detects runs of at least ``min_events`` order events with gaps of at most ``gap_seconds``.

    Shorter runs are also stored, because a late event can extend a run or merge two runs.
    """

    _COUNTS = ("event_count", "cancel_count", "volume")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = 2,
        min_events: int = 5,
        venue: str = orders.LISTING_VENUE,
    ) -> None:
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self.min_events = min_events
        self.venue = venue
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"symbol string, date_string string, started timestamp, ended timestamp, {counts_schema}"
        self.runs = self.table("runs", schema, [*DAY_KEY, "started"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_venue_orders(conform(feed, "order_events"), self.venue)

    def _pieces(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into tumbling windows of ``gap_seconds``.

        Events in one window always belong to the same run, so this safely bounds the number of
        rows per symbol-day.
        """
        return events.groupBy(
            *DAY_KEY, epoch_period("time", self.gap_seconds).alias("period")
        ).agg(
            F.expr("min(time) AS started"),
            F.expr("max(time) AS ended"),
            F.expr("count(*) AS event_count"),
            F.count_if(orders.order_type() == "Cancelled").alias("cancel_count"),
            F.expr("sum(coalesce(abs(book_change), 0)) AS volume"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partial_runs = checkpoint(self._pieces(batch))
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        stored_runs = self.runs.read(
            batch_id, in_reach_of(partial_runs, "started", "ended", gap_micros)
        )
        stored_runs = stored_runs.join(
            partial_runs.select(*DAY_KEY), list(DAY_KEY), "left_semi"
        )

        day_window = Window.partitionBy(*DAY_KEY).orderBy("started", "period")
        max_prev_end = F.max(F.unix_micros("ended")).over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_run_start = F.unix_micros("started") > max_prev_end + gap_micros
        changed_runs = (
            union_all([stored_runs.where("event_count > 0"), partial_runs])
            .withColumn("begins_run", is_run_start)
            .withColumn("run", F.count_if("begins_run").over(day_window))
            .groupBy(*DAY_KEY, "run")
            .agg(
                F.expr("min(started) AS first"),
                F.expr("max(ended) AS ended"),
                *sums(*self._COUNTS),
                F.expr("collect_list(if(period IS NULL, started, NULL)) AS absorbed"),
                F.expr("count(period) AS new_pieces"),
            )
            .where("new_pieces > 0")
        )
        # Write a tombstone (a row with zero events) for each stored run merged into an earlier one.
        updates = changed_runs.selectExpr(
            "*", "explode(array_union(array(first), absorbed)) AS started"
        )
        count_exprs = {
            name: F.expr(f"if(started = first, {name}, 0)") for name in self._COUNTS
        }
        self.runs.write(updates.withColumns(count_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.runs.read().where(F.col("event_count") >= self.min_events)
