"""Test physical plan properties and invariants that hold for any input layout."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.markets import WINTER_DAY
from tickloom import (
    STANDARD_FEATURES,
    TradingSession,
    feature_table,
    feature_vectors,
    order_book_features,
    trade_features,
)
from tickloom.operators.quotes import quote_bars
from tickloom.plans.registry import JOBS


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_feature_table_avoids_python_udfs_broadcasts_and_single_partitions(
    ticks, plan_of
):
    assert not re.search(
        "Python|Arrow|Broadcast|SinglePartition", plan_of(feature_table(ticks))
    )


@pytest.mark.parametrize("packed", [False, True])
def test_feature_table_scans_quote_prices_once(ticks, plan_of, configure, packed):
    configure("spark.sql.adaptive.enabled", False)
    plan = plan_of(feature_table(ticks, packed=packed), "formatted")
    assert len(re.findall("ReadSchema:.*bid_price", plan)) == 1


def test_returns_and_bars_share_one_shuffle(ticks, plan_of):
    assert plan_of(quote_bars(ticks.quotes)).count("Exchange") == 1


def test_filters_are_pushed_down_and_columns_are_pruned(ticks, plan_of):
    plan = plan_of(trade_features(ticks.trades, symbols="AAA"), "formatted")
    assert "EqualTo(symbol,AAA)" in plan and "GreaterThan(price,0.0)" in plan
    assert "broker" not in plan


def test_session_filter_is_pushed_down_to_order_events_only(ticks, plan_of):
    session = TradingSession.preset("1h", "SECOND")
    features_df = order_book_features(
        ticks.quotes, ticks.order_events, session, dates=WINTER_DAY
    )
    (filters,) = re.findall(
        r"PushedFilters:.*LessThan\(time.*", plan_of(features_df, "formatted")
    )
    assert "GreaterThanOrEqual(time," in filters and "EqualTo(venue,MAIN)" in filters


@pytest.mark.parametrize("name", ["most_volatile_minutes", "reconstruction_outliers"])
def test_window_group_limit_is_applied_before_shuffle(spark, market, plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(JOBS[name](spark, market)))


@pytest.fixture(scope="module")
def table(ticks):
    return feature_table(ticks).toArrow()


def test_features_are_independent_of_other_symbols_and_row_order(ticks, table):
    symbol_ticks = ticks.select("AAA").transform(lambda df: df.repartition(5))
    symbol_mask = [symbol == "AAA" for symbol in table["symbol"].to_pylist()]
    assert_same_rows(feature_table(symbol_ticks), table.filter(symbol_mask))


def test_side_counts_sum_to_total_and_are_monotonic_in_band_width(table):
    counts = table.to_pandas().fillna(0)
    for order_type in ("all", "new", "executed"):
        previous_total = 0
        for band in ("_touch", "_touch5", "_touch10", "_touch50"):
            names = [
                f"orders_number_{order_type}_{side}{band}"
                for side in ("all", "buy", "sell")
            ]
            total, buy, sell = (counts[name] for name in names)
            assert (total == buy + sell).all() and (total >= previous_total).all()
            previous_total = total
        assert (counts[f"orders_number_{order_type}_all"] >= previous_total).all()


def test_vectors_are_independent_of_column_order(spark, table):
    wide_df = spark.createDataFrame(table.slice(0, 50))
    vectors = feature_vectors(wide_df.select(*reversed(wide_df.columns)))
    assert_same_rows(vectors, feature_vectors(wide_df))
    index = STANDARD_FEATURES.names.index("book_minask")
    actual_df = vectors.select(
        "timed", "symbol", F.col("features")[index].alias("book_minask")
    )
    assert_same_rows(actual_df, wide_df.select("timed", "symbol", "book_minask"))


def test_order_flow_aggregation_avoids_collect_list(ticks, plan_of):
    assert not re.search(
        "ObjectHashAggregate|collect_list", plan_of(feature_table(ticks))
    )
