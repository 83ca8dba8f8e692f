"""Test jobs on minimal input: a single quote, with every other table empty."""

import pytest

from tests.comparing import assert_same_rows, get_expected_result
from tests.markets import make_tick_rows, write_tables
from tickloom.plans import sql
from tickloom.plans.registry import JOBS

SQL_BACKED_JOBS = [
    "dataset_manifest",
    "feature_backfill_overwrite",
    "requested_datasets_backfill",
    "tick_validation",
    "trade_markouts",
    "symbol_return_peers",
    "model_inputs",
    "generated_feature_fit",
    "similar_past_minutes",
    "feature_correlations",
    *(name for name in sql.names() if name.startswith("stream_")),
]


@pytest.fixture(scope="module")
def lone_quote(tmp_path_factory):
    quotes = make_tick_rows("quotes", [("10:00", 5.0, 100, 5.1, 100)])
    return write_tables(tmp_path_factory.mktemp("lone"), quotes=quotes)


@pytest.mark.parametrize("name", SQL_BACKED_JOBS)
def test_job_matches_reference_sql(spark, lone_quote, name):
    assert_same_rows(
        JOBS[name](spark, lone_quote), get_expected_result(name, lone_quote), atol=1e-9
    )
