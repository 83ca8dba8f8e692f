"""Test features against hand-computed values for five minutes of one synthetic symbol."""

import pytest

from tests.markets import create_tick_df
from tickloom import (
    FeatureSpec,
    Ticks,
    TradingSession,
    feature_table,
    order_book_features,
)
from tickloom.catalog import build_statistics
from tickloom.operators.order_flow import (
    filter_near_touch,
    filter_orders,
    orders_with_touch,
)

SESSION = TradingSession("10:00", "10:04")

QUOTES = [
    ("09:59:30", 9.90, 100, 9.94, 100),
    ("10:01:05", 10.00, 100, 10.04, 300),
    ("10:01:40", 10.02, 200, 10.04, 200),
    ("10:03:10", 10.04, 300, 10.10, 100),
    ("10:05:00", 10.10, 100, 10.12, 100),
]
ORDERS = [
    ("10:00:10", "MAIN", "Buy", "New Order", 10.00, 100),
    ("10:01:10", "MAIN", "Buy", "New Order", 9.97, 200),
    ("10:01:20", "MAIN", "Sell", "Changed", 10.12, 300),
    ("10:01:30", "MAIN", "Buy", "Cancelled", 10.00, -100),
    ("10:01:45", "MAIN", "Sell", "Partial Fill", 10.04, -50),
    ("10:01:50", "MAIN", "Buy", "New Order", 9.00, 400),
    ("10:01:55", "MAIN", "Buy", "New Order", 0.00, 100),
    ("10:01:56", "ALT", "Buy", "New Order", 10.00, 100),
    ("10:02:15", "MAIN", "Buy", "Filled", 10.01, -100),
    ("10:04:59", "MAIN", "Sell", "Other", 10.40, 10),
]
TRADES = [
    ("10:00:10", 100, 10.00),
    ("10:00:50", 300, 10.04),
    ("10:01:00", 100, 0.00),
    ("10:03:20", 200, 10.02),
    ("10:03:40", 200, 10.08),
]
EXPECTED_BY_MINUTE = {
    "book_maxbid": [10.00, 10.00, 10.00, 10.04, 10.04],
    "book_minask": [10.04, 10.04, 10.04, 10.10, 10.10],
    "book_first_weighted_price": [10.01, 10.01, 10.01, 10.085, 10.085],
    "book_last_bid_price": [10.02, 10.02, 10.02, 10.04, 10.04],
    "book_sum_mid_price_diff2": [0.0017, 0.0017, 0.0017, 0.0016, 0.0016],
    "book_mean_mid_price_logreturn": [
        -0.002489,
        -0.002489,
        -0.002489,
        -0.003964,
        -0.003964,
    ],
    "book_stddev_mid_price_logreturn": [0.002109, 0.002109, 0.002109, None, None],
    "orders_number_all_all": [1, 5, 1, None, 1],
    "orders_volume_all_all": [100, 1050, 100, None, 10],
    "orders_volume_new_all": [100, 900, None, None, None],
    "orders_volume_cancelled_buy": [None, 100, None, None, None],
    "orders_volume_executed_all_touch": [None, 50, 100, None, None],
    "orders_number_all_all_touch": [1, 2, 1, None, None],
    "orders_number_all_all_touch5": [1, 3, 1, None, None],
    "orders_number_all_all_touch10": [1, 4, 1, None, None],
    "orders_number_all_all_touch50": [1, 4, 1, None, 1],
    "trades_count": [2, None, None, 2, None],
    "trades_sum_price_diff2": [0.002, None, None, 0.0036, None],
    "trades_mean_logreturn": [-0.000999, None, None, -0.005970, None],
    "trades_stddev_logreturn": [0.004233, None, None, None, None],
    "trades_vol_weighted_price": [10.03, None, None, 10.05, None],
    "trades_vol_weighted_price_diff2": [0.0007, None, None, 0.0018, None],
}


@pytest.fixture(scope="module")
def example(spark):
    tables = {"quotes": QUOTES, "order_events": ORDERS, "trades": TRADES}
    return Ticks.from_frames(
        *(create_tick_df(spark, name, rows) for name, rows in tables.items())
    )


def columns(df):
    return df.toArrow().sort_by("timed").to_pydict()


@pytest.fixture(scope="module")
def features(example):
    return columns(feature_table(example, SESSION))


@pytest.mark.parametrize("name", EXPECTED_BY_MINUTE)
def test_feature_matches_hand_computed_values(features, name):
    assert features[name] == pytest.approx(EXPECTED_BY_MINUTE[name], abs=1e-6)


def test_displaced_open_bucket_has_no_ticks_but_book_features_are_filled(example):
    result = columns(
        feature_table(example, TradingSession("10:00", "10:04", displace_open=True))
    )
    assert [time.microsecond for time in result["timed"]] == [1000, 0, 0, 0, 0]
    assert result["trades_count"] == [None, None, None, 2, None]
    assert result["orders_number_all_all"] == [None, 5, 1, None, 1]
    assert result["book_maxbid"] == EXPECTED_BY_MINUTE["book_maxbid"]


def test_hourly_buckets_align_to_session_start(example):
    result = columns(feature_table(example, TradingSession("09:30", "11:00", "HOUR")))
    assert result["trades_count"] == [4, None]


def test_spec_selects_venue_bands_and_statistics(example):
    spec = FeatureSpec(
        venue="ALT",
        bands=(3,),
        band_types=("New",),
        band_sides=("Buy",),
        book=build_statistics("book", "mean", "bid_size"),
        order_totals=(),
    )
    result = columns(
        order_book_features(example.quotes, example.order_events, SESSION, spec)
    )
    assert {name: values for name, values in result.items() if name in spec.names} == {
        "book_mean_bid_size": [150, 150, 150, 300, 300],
        "orders_volume_new_buy_touch3": [None, 100, None, None, None],
        "orders_number_new_buy_touch3": [None, 1, None, None, None],
    }
    assert len(result) == 6


def test_day_without_quotes_still_has_order_totals(example):
    result = columns(
        order_book_features(example.quotes.limit(0), example.order_events, SESSION)
    )
    assert (
        result["orders_number_all_all"] == EXPECTED_BY_MINUTE["orders_number_all_all"]
    )
    assert (
        result["orders_number_all_all_touch50"] == result["book_maxbid"] == [None] * 5
    )


def test_band_boundary_is_inclusive(spark):
    quotes = create_tick_df(spark, "quotes", [("10:00", 10.05, 1, 10.06, 1)])
    buys = [
        ("10:00", "MAIN", "Buy", "New Order", price, 1) for price in (9.95, 9.949999)
    ]
    enriched_df = orders_with_touch(create_tick_df(spark, "order_events", buys), quotes)
    assert [row.price for row in filter_near_touch(enriched_df, 10).collect()] == [9.95]


@pytest.mark.parametrize(
    ("order_type", "side", "kept"),
    [("New", "Sell", [3]), ("Executed", None, [5, 9]), (None, "Sell", [3, 5, 10])],
)
def test_orders_are_filtered_by_type_and_side(example, order_type, side, kept):
    rows = filter_orders(example.order_events, order_type, side).collect()
    assert sorted(row.seq for row in rows) == kept
