"""Test estimates, model fits and forecasts against brute-force results and holdout accuracy."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_expected_result, column_to_matrix
from tests.markets import WINTER_DAY, exchange_timestamp, frame, make_tick_rows
from tickloom import STANDARD_FEATURES
from tickloom.analytics.garch import fit_garch
from tickloom.analytics.peers import find_correlated_peers
from tickloom.analytics.quality import validate_ticks
from tickloom.analytics.volatility import compute_ewma_variance
from tickloom.learning import forecasts
from tickloom.plans import features
from tickloom.plans import market as reports

DAY_KEYS = ["symbol", "date_string"]


def assert_is_percentile(value, pct, n, values):
    assert n == len(values)
    if not n:
        assert value is None
        return
    assert np.isclose(values, value, rtol=1e-9, atol=1e-12).any()
    tolerance = 1e-9 * abs(value) + 1e-12
    assert (values < value - tolerance).sum() <= (pct / 100 + 0.005) * n + 1
    assert (values <= value + tolerance).sum() >= (pct / 100 - 0.005) * n - 1


def group_by_day_and_overall(pdf):
    return pd.concat([pdf, pdf.assign(date_string="ALL")]).groupby(DAY_KEYS)


def test_feature_percentiles_are_within_rank_tolerance(spark, market):
    vectors = column_to_matrix(
        get_expected_result("feature_vectors", market)["features"]
    )
    values = dict(zip(STANDARD_FEATURES.names, vectors.T))
    actual = features.approx_feature_quantiles(spark, market).collect()
    assert len(actual) == 5 * 149
    for name, pct, n, value in actual:
        assert_is_percentile(value, pct, n, values[name][~np.isnan(values[name])])


def test_spread_percentiles_are_within_rank_tolerance(spark, market):
    quotes = pd.read_parquet(f"{market}/quotes.parquet").query(
        "0 < bid_price <= ask_price"
    )
    spreads = quotes.eval(
        "bps = 2e4 * (ask_price - bid_price) / (ask_price + bid_price)"
    )
    groups = group_by_day_and_overall(spreads)
    actual = reports.approx_spread_quantiles(spark, market).collect()
    assert len(actual) == 3 * groups.ngroups
    for symbol, date, pct, n, value in actual:
        assert_is_percentile(
            value, pct, n, groups.get_group((symbol, date)).bps.to_numpy()
        )


def test_approx_price_level_counts_are_within_tolerance(spark, market):
    events = pd.read_parquet(f"{market}/order_events.parquet")
    valid_events = events.query(
        "price > 0 and venue.notna() and side in ('Buy', 'Sell')"
    )
    groups = group_by_day_and_overall(valid_events)
    actual = reports.approx_price_levels(spark, market).collect()
    assert len(actual) == groups.ngroups
    for symbol, date, event_count, level_count in actual:
        group = groups.get_group((symbol, date))
        assert event_count == len(group)
        assert level_count == pytest.approx(
            group.groupby(["venue", "side", "price"]).ngroups, rel=0.02
        )


def garch_objective(squared_returns, alpha, beta):
    long_run_variance = variance = squared_returns.mean()
    total = 0.0
    for squared_return in squared_returns:
        total += np.log(variance / long_run_variance) + squared_return / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return total / len(squared_returns)


def test_garch_fit_is_at_least_as_good_as_coarse_grid_search(spark, market):
    trades = pd.read_parquet(f"{market}/trades.parquet").query("price > 0")
    trades = trades.sort_values(["time", "seq"])
    closes = trades.groupby([*DAY_KEYS, trades.time.dt.floor("min")]).price.last()
    squared_returns = (np.log(closes).groupby(DAY_KEYS).diff() ** 2).dropna()
    alphas, betas = (
        np.array([p for p in product(range(20), repeat=2) if sum(p) < 20]).T / 20
    )
    fits = reports.garch_fit(spark, market).collect()
    assert {fit.symbol for fit in fits} == {"AAA", "aaa", "B.UN", "C/WT"}
    for fit in fits:
        symbol_series = squared_returns[fit.symbol].to_numpy()
        assert (fit.n, fit.mean_square) == pytest.approx(
            (len(symbol_series), symbol_series.mean())
        )
        assert fit.objective == pytest.approx(
            garch_objective(symbol_series, fit.alpha, fit.beta)
        )
        assert (
            fit.objective <= garch_objective(symbol_series, alphas, betas).min() + 1e-9
        )


def test_garch_fit_recovers_known_parameters_and_skips_flat_and_short_series(spark):
    rng = np.random.default_rng(0)
    variance = 1.0
    price = 100.0
    rows = []
    local_times = [
        f"{hour:02}:{minute:02}" for hour, minute in product(range(8, 18), range(60))
    ]
    for day in range(1, 21):
        ticks = []
        for local_time in local_times:
            shock = np.sqrt(variance) * rng.normal()
            variance = 0.05 + 0.1 * shock**2 + 0.85 * variance
            price = price * np.exp(shock / 1000)
            ticks.append((local_time, 100, price))
        rows += make_tick_rows("trades", ticks, day=f"2019-01-{day:02}")
    rows += make_tick_rows("trades", ticks[:30], "SHORT")
    rows += make_tick_rows(
        "trades", [(local_time, 100, 5.0) for local_time in local_times], "FLAT"
    )
    (fit,) = fit_garch(frame(spark, "trades", rows)).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.1, 0.85), abs=0.03)


def test_ewma_matches_pandas_across_block_boundaries(ticks):
    """This decay gives a block size of 43 trades, so every active day spans several blocks."""
    decay = 1e-6
    trades = (
        ticks.trades.where("price > 0")
        .toPandas()
        .sort_values([*DAY_KEYS, "time", "seq"])
    )
    trades["r2"] = (
        np.log(trades.price).groupby([trades.symbol, trades.date_string]).diff() ** 2
    )
    r2_by_day = trades.groupby(DAY_KEYS).r2
    trades["smoothed"] = r2_by_day.transform(
        lambda r2: r2.ewm(alpha=1 - decay, adjust=False).mean()
    )
    expected = trades.groupby([*DAY_KEYS, trades.time.dt.floor("min")]).smoothed.last()
    actual = (
        compute_ewma_variance(ticks.trades, decay)
        .toPandas()
        .sort_values([*DAY_KEYS, "timed"])
    )
    np.testing.assert_allclose(actual.variance, expected, rtol=1e-8)


def test_peers_are_independent_of_symbol_grouping(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    peers_df = find_correlated_peers(
        spark.read.parquet(f"{data_dir}/quotes.parquet"), team_size=4
    )
    assert_same_rows(
        peers_df, get_expected_result("symbol_return_peers", data_dir), atol=1e-9
    )


def test_validation_preserves_all_rows_and_accepts_only_valid_ones(
    spark, ticks, tmp_path
):
    validate_ticks(ticks, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "trades"))
    restored_df = stored_df.withColumn("copy", F.expr("explode(sequence(1, copies))"))
    assert_same_rows(restored_df.to(ticks.trades.schema), ticks.trades)
    accepted_df = stored_df.where("status = 'accepted'")
    assert (
        accepted_df.where("price > 0 AND trade_size > 0 AND copies = 1").count()
        == accepted_df.count()
    )


def compute_roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_volatility_forecast_has_no_lookahead_bias(ticks):
    model = forecasts.VolatilityModel.fit(
        forecasts.compute_period_volatility(ticks.trades)
    )
    noon = F.lit(exchange_timestamp("12:00"))
    trades_df = ticks.select(dates=WINTER_DAY).trades
    full_day_df, morning_df = (
        model.predict(forecasts.compute_period_volatility(df)).where(
            F.col("timed") <= noon
        )
        for df in (trades_df, trades_df.where(F.col("time") < noon))
    )
    assert_same_rows(full_day_df.drop("actual"), morning_df.drop("actual"))
