"""Test reports against hand-computed values for tied, duplicate and pre-open synthetic ticks."""

from datetime import date

import pytest

from tests.markets import exchange_timestamp, make_tick_rows, write_tables
from tickloom.plans.registry import JOBS

# Sequence numbers are assigned in list order, starting at 1.
QUOTES = [
    ("09:00:00", 10.00, 100, 10.02, 100),
    ("09:30:30", 10.00, 100, 10.10, 100),
    ("09:30:30", 10.02, 100, 10.06, 100),
    ("09:31:00", 10.06, 100, 10.06, 100),
    ("09:31:15", 10.09, 100, 10.06, 100),
    ("09:31:45", None, 100, 10.06, 100),
    ("09:35:00", 10.10, 100, 10.14, 100),
    ("17:00:00", 10.20, 100, 10.10, 100),
]
TRADES = [
    ("08:00:00", 50, 9.00),
    ("09:30:30", 100, 10.02),
    ("09:30:59", 300, 10.04),
    ("09:30:40", 100, 0.0),
    ("09:34:00", 100, 10.05),
]
ORDERS = [
    ("09:00:00", "MAIN", "Buy", "New Order", 10.00, 100),
    ("09:30:00", "MAIN", "Buy", "New Order", 10.01, 200),
    ("09:30:10", "MAIN", "Sell", "Cancelled", 10.05, -300),
    ("09:31:10", "MAIN", "Sell", "New Order", 10.05, 400),
    ("09:31:20", "MAIN", "Buy", "Filled", 10.00, -100),
    ("09:31:30", "ALT", "Buy", "New Order", 10.04, 100),
]
REQUESTS = [
    (1, "AAA", "1wk", "1h", "MINUTE", None),
    (2, "AAA", "1mo", "1h", "MINUTE", False),
    (3, "AAA", "1wk", "1h", "MINUTE", True),
    (4, "AAA", "1wk", "1h", "HOUR", False),
    (5, "AAA", "1yr", "3h", "MINUTE", False),
    (6, "AAA", "1wk", "1h", "MINUTE", False),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job and collects the given columns as sorted tuples."""
    quotes = make_tick_rows("quotes", QUOTES)
    trades = make_tick_rows("trades", TRADES)
    orders = make_tick_rows("order_events", ORDERS)
    trades[4]["load_date"] = date(2019, 2, 5)
    fields = (
        "request_id",
        "symbol",
        "datelenname",
        "timelenname",
        "tsunit",
        "force_overwrite",
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        quotes=[*quotes, quotes[3]],
        trades=[*trades, trades[1]],
        order_events=[*orders, orders[0]],
        dataset_requests=[dict(zip(fields, request)) for request in REQUESTS],
    )

    def run_job(name, columns):
        result_df = (
            JOBS[name](spark, data_dir).orderBy(columns.split()).select(columns.split())
        )
        return [
            tuple(map(rounded, row.values())) for row in result_df.toArrow().to_pylist()
        ]

    return run_job


def rounded(value):
    return round(value, 9) if isinstance(value, float) else value


def test_depth_snapshot_uses_strictly_earlier_events_and_carries_negative_sums(report):
    columns = "timed bid_prices bid_sizes ask_prices ask_sizes"
    assert report("book_depth_snapshots", columns)[:3] == [
        (exchange_timestamp("09:30"), [10.00], [100], [], []),
        (exchange_timestamp("09:31"), [10.01, 10.00], [200, 100], [], []),
        (exchange_timestamp("09:32"), [10.01], [200], [10.05], [100]),
    ]


def test_trade_joins_latest_valid_quote_strictly_before_it(report):
    columns = "seq quote_seq quote_age_us mid_price effective_spread direction"
    assert report("trades_with_quotes", columns) == [
        (1, None, None, None, None, 0),
        (2, 1, 1_830_000_000, 10.01, 0.02, 1),
        (3, 3, 29_000_000, 10.04, 0.0, 1),
        (5, 4, 180_000_000, 10.06, 0.02, -1),
    ]


def test_markouts_include_quote_exactly_at_horizon(report):
    # Mid prices for the three trades: 10.04, 10.06, 10.06 at 1s; 10.06, 10.06, 10.12 at 60s; 10.12 at 300s.
    columns = "horizon_seconds trade_count volume price_impact realized_spread"
    assert report("trade_markouts", columns) == [
        (1, 3, 500, 0.036, -0.028),
        (60, 3, 500, 0.02, -0.012),
        (300, 3, 500, 0.116, -0.108),
    ]


def test_time_weighted_spread_gives_zero_weight_to_superseded_and_crossed_quotes(
    report,
):
    rows = report("time_weighted_spread", "timed covered_us spread mid_price")
    assert [*rows[:3], rows[-1]] == [
        (exchange_timestamp("09:30"), 60_000_000, 0.03, 10.025),
        (exchange_timestamp("09:31"), 15_000_000, 0.0, 10.06),
        (exchange_timestamp("09:32"), 0, None, None),
        (exchange_timestamp("16:00"), 60_000_000, 0.04, 10.12),
    ]


def test_realized_variance_grows_when_sampling_skips_intermediate_prices(report):
    # The mid price moves from 10.01 to 10.04 at 09:30:30, 10.06 at 09:31 and 10.12 at 09:35.
    assert report(
        "variance_signature", "step_seconds return_count realized_variance"
    ) == [
        (1, 23_400, 0.0049),
        (10, 2340, 0.0049),
        (60, 390, 0.0061),
        (300, 78, 0.0121),
        (1800, 13, 0.0121),
    ]


def test_point_in_time_features_exclude_boundary_quote_and_count_duplicates(report):
    columns = "timed bid_price ask_price age_us quote_count realized_variance"
    assert report("point_in_time_book_features", columns)[:3] == [
        (exchange_timestamp("09:30"), 10.00, 10.02, 1_800_000_000, 0, 0.0),
        (exchange_timestamp("09:31"), 10.02, 10.06, 30_000_000, 2, 0.0017),
        (exchange_timestamp("09:32"), 10.06, 10.06, 60_000_000, 2, 0.0004),
    ]


def test_locked_quote_starts_an_episode_and_a_null_price_ends_it(report):
    assert report(
        "crossed_quote_episodes", "first_seq started ended quote_count max_overlap"
    ) == [
        (4, exchange_timestamp("09:31:00"), exchange_timestamp("09:31:45"), 2, 0.03),
        (8, exchange_timestamp("17:00:00"), None, 1, 0.10),
    ]


def test_audit_counts_ties_and_delays_but_not_duplicates(report):
    columns = "table_name ticks tied out_of_order max_delay_us late_loaded"
    assert report("tick_order_audit", columns) == [
        ("order_events", 6, 0, 0, 0, 0),
        ("quotes", 8, 2, 0, 0, 0),
        ("trades", 5, 0, 1, 19_000_000, 1),
    ]


def test_gaps_ignore_quotes_outside_the_session(report):
    assert report("quote_gaps", "gap_start minute_count kind source_timed") == [
        (exchange_timestamp("09:32"), 3, "inner", exchange_timestamp("09:31")),
        (exchange_timestamp("09:36"), 385, "trailing", exchange_timestamp("09:35")),
    ]


def test_backfill_plan_skips_previously_requested_days_unless_forced(report):
    assert report(
        "backfill_plan", "request_id status days_listed days_computed days_skipped"
    ) == [
        (1, "ok", 5, 5, 0),
        (2, "ok", 22, 17, 5),
        (3, "ok", 5, 5, 0),
        (4, "ok", 5, 5, 0),
        (5, "bad_dates", 0, 0, 0),
        (6, "ok", 5, 0, 5),
    ]
