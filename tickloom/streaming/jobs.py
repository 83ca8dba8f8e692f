"""Base classes and helpers for streaming jobs: sources, storage layout, startup and recovery."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import epoch_period
from tickloom.functions.filters import (
    build_symbol_filter,
    any_of,
    timestamp_literal,
    symbol_summary,
)
from tickloom.runtime import get_parallelism
from tickloom.sources.batch_table import BatchTable, ScanFilter
from tickloom.sources.files import Schema

BUCKET_SCHEMA = "symbol string, date_string string, timed timestamp"
TICK_SCHEMA = "symbol string, date_string string, time timestamp, seq bigint"

_settings_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``. For ticks, use a schema from ``SCHEMAS``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def in_reach_of(
    batch: DataFrame, start: str, end: str | None = None, margin: int = 0
) -> ScanFilter:
    """Build a scan filter for the stored rows that overlap the batch's time ranges.

    ``start`` names a timestamp column or, together with ``end``, the bounds of an interval. Each
    date and hour in the batch gets its own symbol and time range predicate, padded by ``margin``
    microseconds, so one late tick does not force a scan of the hours between or of other symbols.
    """
    end = end or start
    hourly_ranges = batch.groupBy("date_string", epoch_period(start, 3600) % 24).agg(
        symbol_summary(),
        F.unix_micros(F.min(start)).alias("first"),
        F.unix_micros(F.max(end)).alias("last"),
    )
    dates, conditions = set(), []
    for row in hourly_ranges.collect():
        earliest = timestamp_literal(row.first - margin)
        latest = timestamp_literal(row.last + margin)
        conditions.append(
            build_symbol_filter(row.symbols)
            & (F.col(end) >= earliest)
            & (F.col(start) <= latest)
        )
        dates.add(row.date_string)
    return ScanFilter(frozenset(dates), any_of(conditions))


def build_symbol_day_filter(batch: DataFrame) -> ScanFilter:
    """Build a scan filter for all stored rows of the batch's symbol-days."""
    symbols_by_date = dict(batch.groupBy("date_string").agg(symbol_summary()).collect())
    conditions = [
        (F.col("date_string") == date) & build_symbol_filter(symbols)
        for date, symbols in symbols_by_date.items()
    ]
    return ScanFilter(frozenset(symbols_by_date), any_of(conditions))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set. A query copies them at startup."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``root``.

    Starting a job on a previously used ``root`` resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @abstractmethod
    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def settings(self) -> dict[str, str]:
        """Return the job's default Spark settings. Values set on the session take precedence."""
        return {"spark.sql.shuffle.partitions": str(get_parallelism(self.spark))}

    def start(self, *feeds: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if omitted, process available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.writer(*feeds).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with _with_default_settings(self.spark, self.settings()):
            return writer.trigger(**trigger).start()


class TableJob(StreamJob):
    """Base class for jobs that write their micro-batches to ``BatchTable`` tables."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.tables: list[BatchTable] = []

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        """Declare one of the job's tables."""
        self.tables.append(BatchTable(self.spark, f"{self.root}/{name}", schema, keys))
        return self.tables[-1]

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        prepared = self.prepare(*feeds)
        return prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            self.process
        )

    def compact(self) -> list[str]:
        """Compact recent batches, e.g. after market close, and return the obsolete directories."""
        return [folder for table in self.tables for folder in table.compact()]
