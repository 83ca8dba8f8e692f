"""Test sessions, calendars, the feature catalog and input schemas, including their validation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.markets import DATES, WINTER_DAY, exchange_timestamp, create_tick_df
from tickloom import (
    STANDARD_FEATURES,
    FeatureSpec,
    SchemaError,
    TradingSession,
    trade_features,
)
from tickloom.catalog import OrderFlow, Statistic
from tickloom.operators.grid import session_grid
from tickloom.operators.order_flow import filter_orders
from tickloom.operators.time_slices import slice_ticks
from tickloom.operators.trades import with_trade_returns
from tickloom.sessions import MultiSessionSchedule
from tickloom.sources.schemas import conform


@pytest.mark.parametrize(
    "build",
    [
        lambda: TradingSession(unit="minute"),
        lambda: TradingSession("11:00", "10:00"),
        lambda: TradingSession("9:30"),
        lambda: TradingSession(end="24:00"),
        lambda: TradingSession(zone="Mars/Olympus"),
        lambda: TradingSession.preset("afternoon"),
        lambda: MultiSessionSchedule([TradingSession(), TradingSession(zone="UTC")]),
        lambda: FeatureSpec(band_types=("new",)),
        lambda: FeatureSpec(band_sides=("Bid",)),
        lambda: FeatureSpec(bands=(5, 5)),
        lambda: FeatureSpec(bands=(-1,)),
        lambda: FeatureSpec(tick_size=0),
        lambda: FeatureSpec(trades=()),
        lambda: FeatureSpec(order_totals=(OrderFlow("number", band=3),)),
        lambda: OrderFlow("value"),
        lambda: Statistic("book", "mode", "spread"),
    ],
)
def test_rejects_invalid_arguments(build):
    with pytest.raises(ValueError):
        build()


def test_filter_orders_rejects_unknown_order_type(ticks):
    with pytest.raises(ValueError, match="order type"):
        filter_orders(ticks.order_events, order_type="Canceled")


@pytest.mark.parametrize(
    ("unit", "buckets"), [("HOUR", 7), ("MINUTE", 391), ("SECOND", 23_401)]
)
def test_session_grid_handles_daylight_saving_time(spark, unit, buckets):
    days_df = spark.sql(
        f"VALUES ('A', '{DATES[0]}'), ('A', '{WINTER_DAY}') AS d(symbol, date_string)"
    )
    grid_by_date = session_grid(days_df, TradingSession(unit=unit)).groupBy(
        "date_string"
    )
    actual = (
        grid_by_date.agg(F.count("*"), F.min("timed")).toArrow().sort_by("date_string")
    )
    assert actual[1].to_pylist() == [buckets, buckets]
    assert [time.strftime("%H:%M") for time in actual[2].to_pylist()] == [
        "13:30",
        "14:30",
    ]


def test_standard_catalog_has_three_families_in_order():
    families = [feature.family for feature in STANDARD_FEATURES.features]
    assert families == ["book"] * 32 + ["orders"] * 96 + ["trades"] * 21
    assert len({feature.label for feature in STANDARD_FEATURES.features}) == 149


def test_different_settings_have_different_names():
    specs = [
        FeatureSpec(),
        FeatureSpec("ALT"),
        FeatureSpec("A/LT"),
        FeatureSpec(tick_size=0.005),
    ]
    sessions = [
        TradingSession(),
        TradingSession(displace_open=True),
        TradingSession(zone="UTC"),
    ]
    assert len({item.name for item in specs + sessions}) == 7


def test_schema_validation_reports_all_errors(ticks):
    invalid_df = ticks.trades.drop("trade_size").withColumn("price", F.lit("1.5"))
    with pytest.raises(
        SchemaError, match="trade_size is missing; price is string, not double"
    ):
        trade_features(invalid_df)


def test_rejects_timestamp_without_time_zone(ticks):
    with pytest.raises(SchemaError, match="time is timestamp_ntz"):
        conform(
            ticks.trades.withColumn("time", F.col("time").cast("timestamp_ntz")),
            "trades",
        )


def test_narrower_types_are_widened(ticks):
    narrow_types = {"date_string": "date", "price": "decimal(12, 3)"}
    trades_df = ticks.trades.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in narrow_types.items()}
    )
    assert_same_rows(conform(trades_df, "trades"), ticks.trades)


def test_ordering_is_deterministic_without_sequence_numbers(ticks):
    no_seq_df = ticks.trades.drop("seq", "load_date")
    first_df, second_df = (
        with_trade_returns(conform(df, "trades"))
        for df in (no_seq_df, no_seq_df.repartition(5))
    )
    assert_same_rows(first_df, second_df)


def test_features_can_be_filtered_by_symbol_and_date(ticks):
    actual_df = trade_features(
        ticks.trades, symbols="C/WT", dates=[WINTER_DAY, "2018-04-03"]
    )
    expected_df = trade_features(ticks.trades).where(
        f"symbol = 'C/WT' AND date_string = '{WINTER_DAY}'"
    )
    assert actual_df.count() == 391
    assert_same_rows(actual_df, expected_df)


def test_time_slice_is_half_open(spark):
    trades_df = create_tick_df(
        spark,
        "trades",
        [(local_time, 1, 1.0) for local_time in ("09:59", "10:00", "11:00")],
    )
    assert [
        row.seq for row in slice_ticks(trades_df, exchange_timestamp("10:00")).collect()
    ] == [1]
    assert [
        row.seq
        for row in slice_ticks(
            trades_df, exchange_timestamp("10:00"), exchange_timestamp("11:00")
        ).collect()
    ] == [2]


@pytest.mark.parametrize(
    "bounds",
    [
        (datetime(2019, 2, 4),),
        (exchange_timestamp("10:00"), datetime(2019, 2, 5)),
        (exchange_timestamp("10:00"), exchange_timestamp("10:00")),
        (exchange_timestamp("11:00"), exchange_timestamp("10:00")),
    ],
)
def test_time_slice_rejects_naive_and_reversed_bounds(ticks, bounds):
    with pytest.raises(ValueError):
        slice_ticks(ticks.trades, *bounds)
