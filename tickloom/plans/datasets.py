"""Dataset jobs: calendars, request logs, and feature store backfills and reads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import MEASURES, Feature, OrderFlow, Statistic
from tickloom.functions.clock import EXCHANGE_ZONE, is_weekday, format_local_time
from tickloom.functions.ticks import is_late
from tickloom.operators import backfill, layouts, requests
from tickloom.operators.calendar import preset_dates, with_business_days
from tickloom.operators.store_reports import (
    CHECKS,
    content_checks,
    describe_days,
    describe_features,
    describe_minutes,
    load_requests,
)
from tickloom.plans.inputs import build_market_calendar
from tickloom.runtime import checkpoint, new_output_path
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.feature_store import STORED_DAY, FeatureStore
from tickloom.sources.files import write_and_read
from tickloom.sources.schemas import DAY_KEY
from tickloom.sources.tables import Ticks, read_table, symbol_days, union_all

MARKET_DATASET = "market"
TICK_DAYS_DATASET = "tick-days"

# Extra features: mean spread, order flow in five wider price bands, and traded volume.
_WIDE_FLOW_PARAMS = (
    MEASURES,
    (None, "New", "Executed"),
    (None, "Buy", "Sell"),
    (25, 100, 250, 500, 1000),
)
EXTRA_FEATURES = (
    Statistic("book", "mean", "spread"),
    *starmap(OrderFlow, product(*_WIDE_FLOW_PARAMS)),
    Statistic("trades", "sum", "quantity"),
)


def _open_store_and_ticks(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[FeatureStore, Ticks]:
    store = FeatureStore(spark, output or new_output_path(spark, "features"))
    return store, Ticks.from_folder(spark, data_dir)


def _populate_market_dataset(
    store: FeatureStore, ticks: Ticks, session: TradingSession = REGULAR_SESSION
) -> FeatureStore:
    backfill.store_dataset(
        store, ticks, MARKET_DATASET, build_market_calendar(ticks), session
    )
    return store


def _build_report(store: FeatureStore, dataset: str, *extra_columns: str) -> DataFrame:
    day_summaries = describe_days(store, store.dataset_days(dataset))
    return day_summaries.select(*DAY_KEY, "family", *extra_columns, *CHECKS)


def get_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's weekdays from its first to its last tick date, including holidays."""
    days_by_symbol = Ticks.from_folder(spark, data_dir).days().groupBy("symbol")
    date_ranges = days_by_symbol.agg(
        F.min("date_string").alias("first"), F.max("date_string").alias("last")
    )
    return with_business_days(date_ranges, F.col("first"), F.col("last")).drop(
        "first", "last"
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each valid request's business days, and the rejected requests with their reasons."""
    request_log = read_table(spark, data_dir, "dataset_requests")
    output_dir = output or new_output_path(spark, "requests")
    requests.filter_rejected_requests(request_log).write.parquet(
        f"{output_dir}/rejected_requests"
    )
    request_dates = requests.explode_request_dates(
        requests.filter_valid_requests(request_log)
    )
    columns = ("request_id", "day_idx", "date_string", *requests.SERIES_KEYS)
    return write_and_read(request_dates.select(*columns), f"{output_dir}/dates")


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each queued request must compute and the days it skips as already stored."""
    return requests.plan_requests(read_table(spark, data_dir, "dataset_requests"))


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buckets of each requested symbol, session, unit and business day in exchange time."""
    grid = requests.requested_grid(read_table(spark, data_dir, "dataset_requests"))
    local_time = format_local_time("timed", EXCHANGE_ZONE).alias("local_time")
    return grid.select(
        *requests.SERIES_KEYS, "date_string", "time_idx", "timed", local_time
    )


def write_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both feature families for every symbol-day with ticks, and summarize the output."""
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    backfill.store_dataset(store, ticks, TICK_DAYS_DATASET, ticks.days())
    return _build_report(store, TICK_DAYS_DATASET)


def backfill_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all symbols over the market calendar, and summarize each stored day and family."""
    return _build_report(
        _populate_market_dataset(*_open_store_and_ticks(spark, data_dir, output)),
        MARKET_DATASET,
    )


def backfill_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the first week, then extend it to all weekdays, computing only the new days."""
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    backfill.backfill(store, ticks, MARKET_DATASET, preset="1wk")
    return _build_report(
        _populate_market_dataset(store, ticks), MARKET_DATASET, "written_by"
    )


def feature_backfill_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill from on-time ticks, then recompute only the days with late-arriving ticks."""
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    on_time_ticks = ticks.transform(lambda df: df.where(~is_late()))
    backfill.store_dataset(
        store, on_time_ticks, MARKET_DATASET, build_market_calendar(ticks)
    )
    backfill.refresh_late_days(store, ticks)
    return _build_report(store, MARKET_DATASET, "written_by")


def feature_store_add_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[Feature] = EXTRA_FEATURES,
) -> DataFrame:
    """Backfill a store, add ``features`` to every stored day, and summarize each loaded feature.

    The features are added twice to exercise idempotency: the second call writes nothing.
    """
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    _populate_market_dataset(store, ticks)
    for _ in range(2):
        backfill.add_features(store, ticks, features)
    extended_store = store.widened()
    return describe_features(extended_store, extended_store.load(MARKET_DATASET))


def redefine_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one week, then redefine each symbol's dataset as its weekdays with all three feeds.

    The report covers every stored day. Days removed from the dataset load no rows, so their check
    columns are zero.
    """
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    feed_counts = (
        union_all(map(symbol_days, ticks.tables().values())).groupBy(*DAY_KEY).count()
    )
    feed_counts = checkpoint(feed_counts)
    first_week = backfill.calendar_days(feed_counts, preset_dates("1wk"))
    backfill.store_dataset(store, ticks, MARKET_DATASET, first_week)
    complete_days = feed_counts.where(
        (F.col("count") == 3) & is_weekday(F.col("date_string"))
    )
    backfill.store_dataset(
        store, ticks, MARKET_DATASET, complete_days, redefined=feed_counts
    )

    dataset_days = store.dataset_days(MARKET_DATASET)
    feature_rows = (
        store.read_both(dataset_days)
        if dataset_days.isEmpty()
        else store.load(MARKET_DATASET)
    )
    day_checks = feature_rows.groupBy(*DAY_KEY).agg(
        *content_checks(store.spec.features)
    )
    stored_days = store.stored_days("orders").select(
        *DAY_KEY, F.col("run").alias("written_by")
    )
    indexed_days = stored_days.join(
        layouts.with_day_index(dataset_days), list(DAY_KEY), "left"
    )
    return indexed_days.join(day_checks, list(DAY_KEY), "left").fillna(0, list(CHECKS))


def requested_datasets_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all valid requests into one store, and summarize each stored day and family."""
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    request_log = read_table(spark, data_dir, "dataset_requests")
    backfill.serve_requests(store, ticks, request_log)
    day_summaries = describe_days(store).join(
        requests.requested_days(request_log).hint("merge"), STORED_DAY
    )
    return day_summaries.select(*requests.SERIES_KEYS, "date_string", "family", *CHECKS)


def backfill_second_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-second features from 10:00 to 11:00, and summarize them by minute."""
    store, ticks = _open_store_and_ticks(spark, data_dir, output)
    session = TradingSession.preset("1h", "SECOND")
    backfill.store_dataset(store, ticks, TICK_DAYS_DATASET, ticks.days(), session)
    return describe_minutes(store, store.dataset_days(TICK_DAYS_DATASET, session)).drop(
        "session"
    )


def feature_tensor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ``backfill_features`` dataset and load a (day, minute, feature) array per symbol."""
    store = _populate_market_dataset(*_open_store_and_ticks(spark, data_dir, output))
    vectors = layouts.feature_vectors(store.load(MARKET_DATASET))
    return layouts.feature_tensor(vectors, store.dataset_days(MARKET_DATASET))


def read_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each request from a one-hour-session store, rejecting requests with missing days."""
    store = _populate_market_dataset(
        *_open_store_and_ticks(spark, data_dir, output), TradingSession.preset("1h")
    )
    return load_requests(store, read_table(spark, data_dir, "dataset_requests"))
