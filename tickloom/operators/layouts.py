"""Reshape the feature table into vectors, long format, daily matrices or an indexed tensor.

Positions always come from the catalog, never from the order of a table's columns or rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.functions.vectors import lookup_name, pack_features
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import BUCKET_KEY, DAY_KEY


def feature_vectors(
    table: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    keys: Sequence[str] = BUCKET_KEY,
) -> DataFrame:
    """Return ``keys`` and a ``features`` array of doubles per row of a packed or unpacked table.

    Missing values become null elements.
    """
    if "book" in table.columns:
        vector = F.concat(
            "book", F.col("orders").cast("array<double>"), pack_features(spec.trades)
        )
    else:
        vector = pack_features(spec.features)
    return table.select(*keys, vector.alias("features"))


def to_long_format(
    vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Unpivot to one row per bucket and feature, with ``feature_idx``, ``name`` and ``value``."""
    exploded = vectors.select(
        *BUCKET_KEY, F.posexplode("features").alias("feature_idx", "value")
    )
    return exploded.select(
        *BUCKET_KEY, "feature_idx", lookup_name(spec.names).alias("name"), "value"
    )


def with_day_index(days: DataFrame) -> DataFrame:
    """Add ``day_idx``, the zero-based index of each symbol's dates, to distinct symbol-days."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy("date_string"))
    return days.select(*DAY_KEY, (rank - 1).alias("day_idx"))


def day_sequences(vectors: DataFrame, days: DataFrame) -> DataFrame:
    """Collect each symbol-day's vectors, in time order, into a bucket-by-feature ``matrix``.

    A full day of one-minute buckets is under 0.5 MB. With one-second buckets it is 28 MB, so prefer
    ``feature_tensor`` at that resolution.
    """
    sorted_vectors = F.sort_array(F.collect_list(F.struct("timed", "features")))
    matrices = (
        vectors.repartition(*DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(sorted_vectors["features"].alias("matrix"))
    )
    indexed_days = with_day_index(days).hint("shuffle_hash")
    return matrices.join(indexed_days, list(DAY_KEY)).select(
        *DAY_KEY, "day_idx", "matrix"
    )


def feature_tensor(
    vectors: DataFrame, days: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Index each symbol's vectors by ``[day_idx, time_idx]``."""
    time_idx = session.index("timed").cast("int").alias("time_idx")
    indexed_vectors = vectors.join(with_day_index(days), list(DAY_KEY), "left")
    return indexed_vectors.select(
        "symbol", "day_idx", time_idx, "date_string", "features"
    )
