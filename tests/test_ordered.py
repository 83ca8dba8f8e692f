"""Test that sliced window functions match a pure-Python reference and split skewed keys."""

from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tickloom.operators import ordered
from tickloom.operators.lookups import BROADCAST_BYTES_SETTING, LookupTable
from tickloom.operators.ordered import OrderedFrame
from tickloom.runtime import create_small_df

values = st.one_of(st.none(), st.integers(-5, 5))
positions = st.tuples(st.sampled_from("aaab"), st.integers(0, 200))
tables = st.dictionaries(
    positions, st.tuples(values, st.integers(1, 3)), min_size=30, max_size=80
)


def compute_windows_reference(rows):
    for _, group in groupby(sorted(rows, key=lambda row: row[:2]), lambda row: row[0]):
        group = list(group)
        series = [value for _, _, value in group]
        non_null_prefixes = [
            [v for v in series[:end] if v is not None] for end in range(len(series) + 1)
        ]
        yield from zip(
            *zip(*group),
            range(1, len(series) + 1),
            [*series[1:], None],
            [None, *series],
            accumulate(value or 0 for value in series),
            (max(prefix, default=None) for prefix in non_null_prefixes[1:]),
            (prefix[-1] if prefix else None for prefix in non_null_prefixes[1:]),
        )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(tables)
@example(
    {("a", 1): (None, 1), ("a", 2): (3, 60), ("a", 3): (None, 40), ("b", 0): (1, 1)}
)
@example({})
def test_window_functions_match_reference(spark, as_if_huge, table):
    rows = [
        (*position, value)
        for position, (value, copies) in table.items()
        for _ in range(copies)
    ]
    records = [dict(zip(("key", "place", "value"), row)) for row in rows]
    df = create_small_df(spark, records, "key string, place int, value int")
    windowed = OrderedFrame.of(df, ["key"], ["place"]).with_columns(
        row_no=ordered.row_number(),
        following=ordered.lead("value"),
        preceding=ordered.lag("value"),
        total=ordered.running_sum(F.zeroifnull("value")),
        peak=ordered.running_max("value"),
        latest=ordered.last_non_null(F.col("value")),
    )
    assert windowed.rows.orderBy("key", "row_no").collect() == list(
        compute_windows_reference(rows)
    )


@pytest.mark.parametrize(
    "place", ["id", "7L"], ids=["distinct rows", "copies of one row"]
)
def test_skewed_key_is_split_into_small_slices(spark, configure, place):
    configure(ordered.MIN_SLICE_ROWS_SETTING, 100)
    key_expr = "if(id % 3 = 0, -1, id % 500) AS key"
    df = spark.range(90_000).selectExpr(key_expr, f"{place} AS place")
    sliced = OrderedFrame.of(df, ["key"], ["place"])
    max_slice_rows = (
        sliced.frame.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 90_000 / 8


def test_uniformly_distributed_keys_are_not_split(spark, configure):
    configure(ordered.MIN_SLICE_ROWS_SETTING, 100)
    df = spark.range(90_000).selectExpr("id % 100 AS key", "id")
    assert not OrderedFrame.of(df, ["key"], ["id"]).sliced


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_salted_join_matches_broadcast_join(ticks, configure, how):
    lookup = LookupTable.of(
        ticks.days().where("symbol <> 'AAA'"), ["symbol", "date_string"]
    )
    broadcast_join_df = lookup.join(ticks.trades, how)
    configure(BROADCAST_BYTES_SETTING, lookup.size_bytes - 1)
    assert_same_rows(lookup.join(ticks.trades, how), broadcast_join_df)
