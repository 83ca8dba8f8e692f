"""Test store maintenance: adding features, compaction and copying, including interrupted jobs."""

from pathlib import Path

import pytest
from tickloom import (
    compact,
    feature_table,
)
from tickloom.catalog import STANDARD_FEATURES, parse_feature

SPREAD, FLOW, VOLUME = map(
    parse_feature,
    ("book:mean:spread", "orders:volume:cancelled:buy:25", "trades:sum:quantity"),
)


def stop(*_):
    raise ConnectionError("a failure made up for the test")


def test_feature_definitions_round_trip():
    assert all(
        parse_feature(feature.definition) == feature
        for feature in STANDARD_FEATURES.features
    )


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        ("book:median:spread", "unknown aggregate"),
        ("trades:mean:spread", "unknown column"),
        ("book:vol_weighted:spread", "only trades"),
        ("orders:value:all:all", "unknown measure"),
        ("orders:volume:old:all", "order type"),
        ("orders:volume:all:bid", "side"),
        ("quotes:mean:spread", "does not define"),
    ],
)
def test_invalid_feature_definition_raises(definition, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_feature(definition)
