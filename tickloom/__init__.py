"""Market-microstructure features and their latent representations, on Spark."""

import sys

from pyspark import cloudpickle

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.operators.features import (
    feature_table,
    order_book_features,
    trade_features,
)
from tickloom.operators.layouts import day_sequences, feature_tensor, feature_vectors
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.compaction import compact, copy_store
from tickloom.sources.schemas import SchemaError
from tickloom.sources.tables import Ticks

__all__ = [
    "REGULAR_SESSION",
    "STANDARD_FEATURES",
    "FeatureSpec",
    "SchemaError",
    "Ticks",
    "TradingSession",
    "compact",
    "copy_store",
    "day_sequences",
    "feature_table",
    "feature_tensor",
    "feature_vectors",
    "order_book_features",
    "trade_features",
]

# Pickle library code by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
