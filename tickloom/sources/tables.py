"""Schema-validated readers for the input tables, from Parquet or the session catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import run_concurrently
from tickloom.sources.schemas import DAY_KEY, TICK_TABLES, conform

Names = str | Iterable[str] | None


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) and validate its schema."""
    return conform(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with ``read_table``, listing their files concurrently."""
    return run_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def as_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def filter_symbol_days(
    df: DataFrame, symbols: Names = None, dates: Names = None
) -> DataFrame:
    """Filter by symbol and date using predicates that can be pushed down. ``None`` keeps all."""
    for column, values in zip(DAY_KEY, (symbols, dates)):
        if values is not None:
            df = df.where(F.col(column).isin(as_list(values)))
    return df


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def symbol_days(*frames: DataFrame) -> DataFrame:
    """The distinct ``(symbol, date_string)`` pairs found in any of the frames."""
    return union_all(df.select(*DAY_KEY) for df in frames).distinct()


@dataclass(frozen=True)
class Ticks:
    """The three tick tables of one market."""

    quotes: DataFrame
    order_events: DataFrame
    trades: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Ticks:
        """Read ``quotes.parquet``, ``order_events.parquet`` and ``trades.parquet``."""
        return cls(*read_tables(spark, data_dir, *TICK_TABLES))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, names: Sequence[str] = TICK_TABLES
    ) -> Ticks:
        """Read the catalog tables or views that hold the quotes, order events and trades."""
        return cls.from_frames(*map(spark.table, names))

    @classmethod
    def from_frames(
        cls, quotes: DataFrame, order_events: DataFrame, trades: DataFrame
    ) -> Ticks:
        """Create an instance from existing DataFrames, validating their schemas."""
        return cls(*map(conform, (quotes, order_events, trades), TICK_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(zip(TICK_TABLES, (self.quotes, self.order_events, self.trades)))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Ticks:
        """Apply the same transformation to all three tables."""
        return Ticks(*map(func, self.tables().values()))

    def select(self, symbols: Names = None, dates: Names = None) -> Ticks:
        """Filter all three tables by symbol and date. ``None`` keeps all."""
        return self.transform(lambda df: filter_symbol_days(df, symbols, dates))

    def days(self) -> DataFrame:
        """Return the distinct symbol-days that have a tick in any table."""
        return symbol_days(*self.tables().values())
