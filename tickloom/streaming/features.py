"""Streaming feature jobs whose output matches the batch pipeline after every micro-batch."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, Feature, FeatureSpec
from tickloom.functions.orders import touch_distance
from tickloom.functions.prices import has_positive_price
from tickloom.functions.ticks import first_tick_value
from tickloom.operators.grid import fill_gaps
from tickloom.operators.lookups import LookupTable
from tickloom.operators.order_flow import (
    build_order_arrays,
    order_totals,
    aggregate_price_levels,
    session_orders,
)
from tickloom.operators.ordered import KeySizes
from tickloom.operators.quotes import opening_quotes, quote_bars
from tickloom.operators.trades import trade_bars
from tickloom.runtime import checkpoint, run_concurrently
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.batch_table import BatchTable, ScanFilter
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY, TICK_ORDER, conform
from tickloom.sources.tables import union_all
from tickloom.streaming.jobs import (
    BUCKET_SCHEMA,
    TICK_SCHEMA,
    TableJob,
    in_reach_of,
    build_symbol_day_filter,
)


def _build_feature_schema(features: Sequence[Feature], *extra_columns: str) -> str:
    return ", ".join(
        [BUCKET_SCHEMA, *extra_columns, *(f"{f.name} {f.data_type}" for f in features)]
    )


class FeatureJob(TableJob):
    """Base class for jobs that upsert one ``features`` row per symbol-day and bucket."""

    features: BatchTable

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        session: TradingSession = REGULAR_SESSION,
        spec: FeatureSpec = STANDARD_FEATURES,
    ) -> None:
        super().__init__(spark, root)
        self.session, self.spec = session, spec
        self.declare_tables()

    @abstractmethod
    def declare_tables(self) -> None:
        """Declare ``features`` and any other tables the job needs."""

    def result(self) -> DataFrame:
        return self.features.read()


class _RecomputeScope(NamedTuple):
    """The buckets to reread for a batch, with their time ranges, scan filter and tick counts."""

    buckets: DataFrame
    stretches: LookupTable
    reach: ScanFilter
    sizes: KeySizes


def _get_bucket_ranges(buckets: DataFrame) -> LookupTable:
    """Merge consecutive non-empty buckets into ``first`` to ``last`` ranges per symbol-day."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("timed")
    ranges = (
        buckets.withColumn(
            "skips", ~F.lag("timed").over(day_window).eqNullSafe(F.col("previous"))
        )
        .withColumn("run", F.count_if("skips").over(day_window))
        .groupBy(*DAY_KEY, "run")
        .agg(F.min("timed").alias("first"), F.max("timed").alias("last"))
    )
    return LookupTable.of(ranges.drop("run"), DAY_KEY)


def _get_day_sizes(buckets: DataFrame) -> KeySizes:
    day_counts = buckets.groupBy(*DAY_KEY).agg(F.sum("count").alias("count"))
    return KeySizes(*day_counts.agg(F.sum("count"), F.max("count")).first())


class ReturnFeatureJob(FeatureJob):
    """Base class for jobs whose features compare consecutive ticks, even across micro-batches.

    A new tick affects its own bucket and, through the preceding tick's return, the previous
    non-empty bucket. The job stores its ticks and a bucket index, and recomputes only those two
    buckets from the stored ticks, also reading the next non-empty bucket for its first tick.
    The index holds per-bucket tick counts, so skewed days are detected without scanning the ticks.
    """

    def declare_ticks(self, value_schema: str) -> None:
        """Declare the tick table, with the columns in ``value_schema``, and its bucket index."""
        self.ticks = self.table(
            "ticks", f"{TICK_SCHEMA}, timed timestamp, {value_schema}"
        )
        self.buckets = self.table("buckets", f"{BUCKET_SCHEMA}, count bigint")

    def with_bucket(self, ticks: DataFrame) -> DataFrame:
        """Add ``timed``, clamping out-of-session ticks to one pre-open or one post-close bucket."""
        pre_open_idx = self.session.first_index - 1
        post_close_idx = self.session.last_index + 1
        bucket = self.session.start_of(
            f"least(greatest(time_idx, {pre_open_idx}), {post_close_idx})"
        )
        return ticks.withColumn("time_idx", self.session.index()).withColumn(
            "timed", bucket
        )

    @abstractmethod
    def recompute(
        self, ticks: DataFrame, buckets: DataFrame, sizes: KeySizes
    ) -> DataFrame:
        """Recompute the feature rows that depend on the ``buckets`` flagged as ``changed``."""

    def _affected_buckets(self, batch_id: int) -> DataFrame:
        touched = self.buckets.batch(batch_id).withColumn("touched", F.lit(True))
        existing = self.buckets.read(batch_id, build_symbol_day_filter(touched))
        day_window = Window.partitionBy(*DAY_KEY).orderBy("timed")
        return (
            union_all(
                [
                    touched,
                    existing.join(touched.select(*DAY_KEY), list(DAY_KEY), "left_semi"),
                ]
            )
            .repartition(*DAY_KEY)
            .groupBy(*BUCKET_KEY)
            .agg(F.max("touched").alias("touched"), F.sum("count").alias("count"))
            .withColumn(
                "changed", F.col("touched") | F.lead("touched").over(day_window)
            )
            .withColumn("needed", F.col("changed") | F.lag("changed").over(day_window))
            .withColumn("previous", F.lag("timed").over(day_window))
            .where("needed")
        )

    def _index(self, batch: DataFrame, batch_id: int) -> _RecomputeScope:
        self.buckets.write(batch.groupBy(*BUCKET_KEY).count(), batch_id)
        affected = checkpoint(self._affected_buckets(batch_id))
        scope_fns = (
            _get_bucket_ranges,
            partial(in_reach_of, start="timed"),
            _get_day_sizes,
        )
        return _RecomputeScope(
            affected, *run_concurrently(self.spark, lambda fn: fn(affected), scope_fns)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        steps = self.ticks.write, self._index
        _, scope = run_concurrently(
            self.spark, lambda step: step(batch, batch_id), steps
        )
        stored = self.ticks.read(batch_id + 1, scope.reach)
        ticks = scope.stretches.join(stored).where("timed BETWEEN first AND last")
        ticks = ticks.drop("timed", "first", "last")
        self.features.write(self.recompute(ticks, scope.buckets, scope.sizes), batch_id)


class TradeFeatureStream(ReturnFeatureJob):
    """Maintains trade features for every bucket that has a trade with a positive price."""

    def declare_tables(self) -> None:
        self.declare_ticks("trade_size bigint, price double")
        self.features = self.table(
            "features", _build_feature_schema(self.spec.trades), BUCKET_KEY
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return self.with_bucket(conform(feed, "trades").where(has_positive_price()))

    def recompute(
        self, ticks: DataFrame, buckets: DataFrame, sizes: KeySizes
    ) -> DataFrame:
        bars = trade_bars(ticks, self.session, self.spec.trades, sizes)
        return bars.join(buckets.where("changed"), list(BUCKET_KEY), "left_semi")


class BookFeatureStream(ReturnFeatureJob):
    """Maintains gap-filled book features per bucket, with the source bucket in ``source_timed``."""

    def declare_tables(self) -> None:
        self.declare_ticks(
            "bid_price double, bid_size bigint, ask_price double, ask_size bigint"
        )
        schema = _build_feature_schema(self.spec.book, "source_timed timestamp")
        self.features = self.table("features", schema, BUCKET_KEY)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return self.with_bucket(conform(feed, "quotes"))

    def recompute(
        self, ticks: DataFrame, buckets: DataFrame, sizes: KeySizes
    ) -> DataFrame:
        bars = quote_bars(ticks, self.session, self.spec.book, sizes)
        days = buckets.select(*DAY_KEY).distinct()
        bars = bars.withColumn("source_timed", F.col("timed"))
        filled = fill_gaps(bars, days, self.session, sizes.total or 0)
        source_buckets = buckets.withColumnRenamed("timed", "source_timed")
        # Backfill only from the day's first quoted bucket, which may not be in this subset.
        is_first_bucket = (
            F.coalesce(self.session.index("previous"), F.lit(-1))
            < self.session.first_index
        )
        needs_update = F.col("changed") & (
            F.expr("timed >= source_timed") | is_first_bucket
        )
        joined = filled.join(source_buckets, [*DAY_KEY, "source_timed"], "left")
        return joined.where(needs_update | F.col("source_timed").isNull())


class OrderFlowStream(FeatureJob):
    """Maintains order counts and volumes across all price levels.

    Each batch's totals are added to the stored totals for the same buckets. The query itself is
    stateless, so inactive buckets add no overhead and can still accept late events.
    """

    def declare_tables(self) -> None:
        self.features = self.table(
            "features", _build_feature_schema(self.spec.order_totals), BUCKET_KEY
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return session_orders(
            conform(feed, "order_events"), self.session, self.spec.venue
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(order_totals(batch, self.spec.order_totals))
        stored = self.features.read(batch_id, in_reach_of(batch_totals, "timed"))
        combined = stored.join(batch_totals, list(BUCKET_KEY), "left_semi").unionByName(
            batch_totals
        )
        agg_exprs = [
            F.sum(feature.name).alias(feature.name)
            for feature in self.spec.order_totals
        ]
        self.features.write(combined.groupBy(*BUCKET_KEY).agg(*agg_exprs), batch_id)


class NearTouchStream(FeatureJob):
    """Maintains near-touch order flow for every bucket with both a quote and an order event.

    A late quote can change a bucket's touch (best bid and ask) after its events were counted.
    Each batch is therefore stored, pre-aggregated to price levels and first quotes, and the
    affected buckets are recomputed from those tables.
    """

    _QUOTE = (*TICK_ORDER, "bid_price", "ask_price")

    def declare_tables(self) -> None:
        level_schema = (
            "order_type string, side string, price double, number bigint, volume bigint"
        )
        quote_schema = "timed timestamp, bid_price double, ask_price double"
        self.levels = self.table("levels", f"{BUCKET_SCHEMA}, {level_schema}")
        self.first_quotes = self.table("first_quotes", f"{TICK_SCHEMA}, {quote_schema}")
        schema = f"{BUCKET_SCHEMA}, maxbid double, minask double, orders_near_touch array<bigint>"
        self.features = self.table("features", schema, BUCKET_KEY)

    def prepare(self, quotes: DataFrame, events: DataFrame) -> DataFrame:
        order_flow = session_orders(
            conform(events, "order_events"), self.session, self.spec.venue
        )
        bucketed_quotes = self.session.assign(conform(quotes, "quotes"))
        return union_all(
            [
                bucketed_quotes.select(*BUCKET_KEY, *self._QUOTE),
                order_flow.select(self.levels.columns),
            ]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_quote = F.col("number").isNull()
        first_quote_exprs = [first_tick_value(name).alias(name) for name in self._QUOTE]
        tables = self.first_quotes, self.levels
        aggregates = (
            batch.where(is_quote).groupBy(*BUCKET_KEY).agg(*first_quote_exprs),
            aggregate_price_levels(batch.where(~is_quote), self.session),
        )
        run_concurrently(
            self.spark,
            lambda pair: pair[0].write(pair[1], batch_id),
            zip(tables, aggregates),
        )

        affected = union_all(
            table.batch(batch_id).select(*BUCKET_KEY) for table in tables
        )
        scan_filter = in_reach_of(affected, "timed")
        quotes, levels = (table.read(batch_id + 1, scan_filter) for table in tables)
        touch = opening_quotes(quotes, self.session).join(
            affected.distinct(), list(BUCKET_KEY)
        )
        with_distance = levels.join(touch, list(BUCKET_KEY)).withColumn(
            "distance", touch_distance()
        )
        updates = build_order_arrays(
            with_distance, self.spec.near_touch, touch.columns, self.spec.tick_size
        )
        self.features.write(
            updates.withColumnRenamed("orders", "orders_near_touch"), batch_id
        )
