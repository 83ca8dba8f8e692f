"""Array expressions for packing feature columns and looking up literals by index."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.catalog import Feature


def pack_features(features: Sequence[Feature]) -> Column:
    """Pack the feature columns into one array of doubles, in the order given."""
    elements_sql = ", ".join(f"double({feature.name})" for feature in features)
    return F.expr(f"array({elements_sql})")


def unpack_features(array_col: str, features: Sequence[Feature]) -> list[str]:
    """Return SQL expressions for ``selectExpr`` that reverse ``pack_features``."""
    return [
        f"{f.data_type}({array_col}[{index}]) AS {f.name}"
        for index, f in enumerate(features)
    ]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to Spark in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_name(names: Sequence[str], index_col: str = "feature_idx") -> Column:
    """Look up the entry of ``names`` at the zero-based index stored in ``index_col``."""
    return F.get(array_literal(names, "string"), index_col)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
