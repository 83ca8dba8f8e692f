"""Test that every job with an exact result matches its DuckDB reference query."""

from datetime import timedelta

import pytest

from tests.comparing import assert_parallel_plan, assert_same_rows, get_expected_result
from tests.markets import (
    WINTER_DAY,
    exchange_timestamp,
    generate_edge_case_ticks,
    write_edge_case_market,
)
from tickloom.plans import latent, sql
from tickloom.plans.registry import JOBS

SQL_BACKED_JOBS = [name for name in JOBS if name in sql.names()]

# Jobs that sort a day's ticks or join them to a lookup table, and so have a code path for skewed keys.
SKEW_SENSITIVE_JOBS = [
    "quote_returns",
    "trade_returns",
    "feature_table",
    "orders_with_touch",
    "requested_datasets_backfill",
    "tick_order_audit",
    "crossed_quote_episodes",
    "daily_symbol_summary",
    "point_in_time_book_features",
    "time_weighted_spread",
    "trades_with_quotes",
    "trade_markouts",
    "order_flow_prevailing_touch",
    "ewma_trade_variance",
    "symbol_return_peers",
    "stream_book_features",
]


def assert_matches_sql(spark, name, data_dir):
    uses_model = (
        JOBS[name].__module__ == latent.__name__ or name == "stream_latent_scoring"
    )
    tolerance = (
        1e-9 if uses_model else 1e-18 if name == "ewma_trade_variance" else 1e-12
    )
    result = JOBS[name](spark, data_dir)
    assert_parallel_plan(result)
    assert_same_rows(result, get_expected_result(name, data_dir), tolerance)


@pytest.fixture(scope="module")
def lopsided_market(tmp_path_factory):
    """Write the edge-case dataset, skewing each table with a hot second and a heavily duplicated row."""
    tables = generate_edge_case_ticks()
    for rows in tables.values():
        hot_key = {"symbol": "AAA", "date_string": WINTER_DAY}
        times = [
            exchange_timestamp("10:30") + timedelta(milliseconds=index % 3)
            for index in range(400)
        ]
        rows += [
            row | hot_key | {"time": time, "seq": -index}
            for index, (row, time) in enumerate(zip(rows, times), 1)
        ]
        valid_row = next(
            row for row in rows[::-1] if all(row.values()) and row.get("price", 1) > 0
        )
        rows += [valid_row] * 300
    return write_edge_case_market(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_job_matches_sql_on_edge_case_data(spark, market, name):
    assert_matches_sql(spark, name, market)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_job_matches_sql_when_skewed_keys_are_split(
    spark, lopsided_market, as_if_huge, name
):
    assert_matches_sql(spark, name, lopsided_market)


@pytest.mark.parametrize(
    "name", ["feature_table", "time_slice", "backfill_plan", "session_grid"]
)
def test_job_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(spark, name, f"{sample_data}/sf0.01")
