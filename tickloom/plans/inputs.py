"""Input helpers shared by the predefined jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES
from tickloom.functions.clock import is_weekday
from tickloom.learning.inference import validate_input_width, encode
from tickloom.learning.matrices import MatrixBlocks
from tickloom.learning.models import network_from_table
from tickloom.learning.network import Network
from tickloom.learning.scaling import ModelInputs
from tickloom.operators.backfill import calendar_days
from tickloom.operators.calendar import preset_dates
from tickloom.plans.features import feature_vectors
from tickloom.runtime import checkpoint
from tickloom.sources.tables import Ticks, read_table


def build_market_calendar(ticks: Ticks) -> DataFrame:
    """Pair every symbol with the one-week preset's business days and every weekday with ticks."""
    days = checkpoint(ticks.days())
    weekdays = days.where(is_weekday(F.col("date_string")))
    (tick_dates,) = weekdays.agg(F.collect_set("date_string")).first()
    return calendar_days(days, [*preset_dates("1wk"), *tick_dates])


def load_scaled_features(spark: SparkSession, data_dir: str) -> ModelInputs:
    """The filled and scaled features of every session minute."""
    return ModelInputs.fit(feature_vectors(spark, data_dir))


def load_network(spark: SparkSession, data_dir: str, model_name: str) -> Network:
    """Load a network from ``model_weights`` and check it against the standard feature count."""
    network = network_from_table(
        read_table(spark, data_dir, "model_weights"), model_name
    )
    validate_input_width(network, len(STANDARD_FEATURES.features))
    return network


def encode_by_day(inputs: ModelInputs, network: Network) -> MatrixBlocks:
    """Encode all inputs and pack the latent vectors into matrix blocks by symbol-day."""
    return MatrixBlocks.by_day(
        encode(inputs, network), "z", network.shape.latent, inputs.count
    )
