"""Streaming jobs replayed over the stored ticks, each with a stop and restart midway."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.learning.scaling import FeatureScaler
from tickloom.plans.features import feature_vectors
from tickloom.plans.inputs import load_network
from tickloom.runtime import checkpoint, run_concurrently, new_output_path
from tickloom.sources.schemas import DAY_KEY, TICK_TABLES
from tickloom.sources.tables import read_tables, union_all
from tickloom.streaming import features, monitors
from tickloom.streaming.ingest import TickIngest
from tickloom.streaming.jobs import StreamJob
from tickloom.streaming.replay import replay
from tickloom.streaming.scoring import LatentScoringStream


def _run_replay(
    job: Callable[[SparkSession, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *tables: str,
) -> DataFrame:
    return replay(
        job,
        read_tables(spark, data_dir, *tables),
        output or new_output_path(spark, "stream"),
    )


def stream_tick_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the three tick feeds, then summarize each stored symbol-day."""
    output_dir = output or new_output_path(spark, "stream")

    def ingest_table(table: str) -> DataFrame:
        job = partial(TickIngest, feed=table)
        ingested_df = _run_replay(job, spark, data_dir, f"{output_dir}/{table}", table)
        return ingested_df.select(
            F.lit(table).alias("table_name"), *DAY_KEY, "time", "load_date"
        )

    return (
        union_all(run_concurrently(spark, ingest_table, TICK_TABLES))
        .groupBy("table_name", *DAY_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("load_date").alias("last_load"),
        )
    )


def stream_trade_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute the 21 trade features for each minute with trades."""
    return _run_replay(features.TradeFeatureStream, spark, data_dir, output, "trades")


def stream_book_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute the 32 gap-filled book features for each minute from quotes."""
    features_df = _run_replay(
        features.BookFeatureStream, spark, data_dir, output, "quotes"
    )
    return features_df.drop("source_timed")


def stream_order_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute the 24 order counts and volumes for each minute with order events."""
    return _run_replay(
        features.OrderFlowStream, spark, data_dir, output, "order_events"
    )


def stream_order_flow_near_touch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the 72 near-touch order counts and volumes from the quote and order streams."""
    return _run_replay(
        features.NearTouchStream, spark, data_dir, output, "quotes", "order_events"
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each symbol's latest best bid and offer; late quotes never overwrite newer ones."""
    return _run_replay(monitors.LatestQuoteStream, spark, data_dir, output, "quotes")


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute VWAP over a five-minute window that slides every minute."""
    return _run_replay(monitors.SlidingVwapStream, spark, data_dir, output, "trades")


def stream_order_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of five or more order events with gaps of at most two seconds."""
    return _run_replay(
        monitors.OrderBurstStream, spark, data_dir, output, "order_events"
    )


def stream_latent_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the latent state and loss of incoming feature rows with a frozen autoencoder."""
    network = load_network(spark, data_dir, "ae")
    vectors_df = checkpoint(feature_vectors(spark, data_dir))
    job = partial(
        LatentScoringStream, network=network, scaling=FeatureScaler.fit(vectors_df)
    )
    return replay(
        job,
        [vectors_df],
        output or new_output_path(spark, "stream"),
        F.unix_seconds("timed"),
    )
