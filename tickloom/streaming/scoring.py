"""Streaming inference that encodes and scores feature rows with a frozen autoencoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.learning.inference import reconstruct
from tickloom.learning.network import Network
from tickloom.learning.scaling import ScaledVectors, FeatureScaler
from tickloom.sources.files import read_existing
from tickloom.sources.schemas import BUCKET_KEY
from tickloom.streaming.jobs import BUCKET_SCHEMA, StreamJob

VECTOR_SCHEMA = f"{BUCKET_SCHEMA}, features array<double>"


class LatentScoringStream(StreamJob):
    """Appends the latent state ``z`` and the ``loss`` of each row of a ``VECTOR_SCHEMA`` feed.

    Rows are scored independently, so Spark's file sink alone provides exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, root: str, network: Network, scaling: FeatureScaler
    ) -> None:
        super().__init__(spark, root)
        self.network, self.scaling = network, scaling
        self.path = f"{root}/latent_states"

    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        (vectors,) = feeds
        inputs = ScaledVectors(vectors.select(*BUCKET_KEY, "features"), self.scaling)
        sink = reconstruct(inputs, self.network, "z", "loss").writeStream.format(
            "parquet"
        )
        return sink.partitionBy("date_string").option("path", self.path)

    def result(self) -> DataFrame:
        schema = f"{BUCKET_SCHEMA}, z array<double>, loss double"
        return read_existing(self.spark, schema, self.path).select(
            *BUCKET_KEY, "z", "loss"
        )
