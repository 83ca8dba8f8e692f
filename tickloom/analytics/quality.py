"""Data quality checks for tick feeds: invalid rows, out-of-order ticks, quote gaps, crossed markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import orders
from tickloom.functions.clock import EXCHANGE_ZONE, local_date
from tickloom.functions.ticks import is_late
from tickloom.operators.ordered import (
    OrderedFrame,
    lead,
    last_non_null,
    lag,
    running_max,
)
from tickloom.runtime import run_concurrently
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.files import repartition_by_date, read_existing, write_clustered
from tickloom.sources.schemas import DAY_KEY, TICK_KEY, TICK_ORDER, TICK_TABLES, conform
from tickloom.sources.tables import Ticks, union_all


def _get_validation_rules(table: str, zone: str) -> dict[str, Column]:
    """Return the validity conditions for ``table`` in priority order, keyed by failure verdict."""
    common_rules = {
        "wrong_day": local_date("time", zone) == F.col("date_string").cast("date")
    }
    if table == "quotes":
        return common_rules | {
            "bad_price": F.expr("bid_price > 0 AND ask_price > 0"),
            "bad_size": F.expr("bid_size > 0 AND ask_size > 0"),
            "crossed": F.expr("bid_price <= ask_price"),
        }
    if table == "order_events":
        return common_rules | {
            "bad_price": F.expr("price > 0"),
            "bad_size": F.expr("book_change <> 0"),
            "bad_code": orders.side_or_null().isNotNull()
            & orders.order_type().isNotNull(),
        }
    return common_rules | {
        "bad_price": F.expr("price > 0"),
        "bad_size": F.expr("trade_size > 0"),
    }


def with_validation_results(
    df: DataFrame, table: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Deduplicate ticks and add a ``verdict``: ``ok`` or the first failed validation rule.

    A duplicated tick gets a second row with verdict ``repeat``. ``copies`` is the number of input
    rows an output row represents, so a tick yields at most two rows however often it repeats. The
    result is partitioned by date, in partitions of bounded size.
    """
    df = conform(df, table)
    failures = [
        F.when(is_valid, None).otherwise(name)
        for name, is_valid in _get_validation_rules(table, zone).items()
    ]
    first_occurrence = F.struct(
        F.coalesce(*failures, F.lit("ok")).alias("verdict"), F.expr("1L AS copies")
    )
    duplicates = F.expr("struct('repeat' AS verdict, count - 1 AS copies)")
    tick_counts = (
        repartition_by_date(df, TICK_KEY).groupBy("_task", *df.columns).count()
    )
    return tick_counts.select(
        *df.columns, F.inline(F.array(first_occurrence, duplicates))
    ).where("copies > 0")


def validate_ticks(ticks: Ticks, root: str, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Validate and write the feeds to ``<root>/<table>/status=accepted`` and ``status=quarantined``.

    Returns the number of input rows per table, date and verdict, counted from the written output.
    """
    spark = ticks.quotes.sparkSession

    def validate_table(table: str) -> DataFrame:
        status = F.expr("if(verdict = 'ok', 'accepted', 'quarantined')")
        validated = with_validation_results(
            ticks.tables()[table], table, zone
        ).withColumn("status", status)
        path = f"{root}/{table}"
        partition_cols = ("status", "date_string")
        write_clustered(
            validated, path, partition_cols, ("symbol", *TICK_ORDER), gathered=True
        )
        written = read_existing(spark, validated.schema, path)
        return written.select(
            F.lit(table).alias("table_name"), "date_string", "verdict", "copies"
        )

    results = union_all(run_concurrently(spark, validate_table, TICK_TABLES))
    return results.groupBy("table_name", "date_string", "verdict").agg(
        F.sum("copies").alias("row_count")
    )


def audit_tick_order(ticks: Ticks) -> DataFrame:
    """Count tied, out-of-order and late-loaded distinct ticks per table and symbol-day.

    A tick's delay is how far its timestamp lags the maximum timestamp seen so far in ``seq`` order.
    """
    keys = ("table_name", *DAY_KEY)
    all_ticks = union_all(
        df.select(
            F.lit(table).alias("table_name"),
            *DAY_KEY,
            *TICK_ORDER,
            is_late().alias("late"),
        )
        for table, df in ticks.tables().items()
    )
    ordered_by_seq = OrderedFrame.of(all_ticks, keys, order=("seq",), distinct=True)
    timestamp_stats = (
        ordered_by_seq.with_columns(front=running_max("time"))
        .rows.withColumn("delay", F.expr("unix_micros(front) - unix_micros(time)"))
        .groupBy(*keys, "time")
        .agg(
            F.expr("count(*) AS ticks"),
            F.expr("count_if(delay > 0) AS out_of_order"),
            F.expr("max(delay) AS delay"),
            F.expr("count_if(late) AS late"),
        )
    )
    return timestamp_stats.groupBy(*keys).agg(
        F.expr("sum(ticks) AS ticks"),
        F.expr("sum(if(ticks > 1, ticks, 0)) AS tied"),
        F.expr("sum(out_of_order) AS out_of_order"),
        F.expr("max(delay) AS max_delay_us"),
        F.expr("sum(late) AS late_loaded"),
    )


def quote_gaps(
    quotes: DataFrame, days: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Find runs of buckets without quotes in the sessions of ``days``, and each run's fill source."""
    end_index = session.last_index + 1
    sentinels = days.select(
        *DAY_KEY, F.expr(f"explode(array(-1L, {end_index}L)) AS time_idx")
    )
    quoted_buckets = session.assign(quotes).select(*DAY_KEY, "time_idx")
    next_index = F.lead("time_idx").over(
        Window.partitionBy(*DAY_KEY).orderBy("time_idx")
    )
    gaps = (
        quoted_buckets.union(sentinels)
        .distinct()
        .withColumn("after", next_index)
        .where("after > time_idx + 1")
    )

    is_leading = F.col("time_idx") < 0
    is_trailing = F.col("after") == end_index
    gap_type = F.when(is_leading & is_trailing, "whole_day").when(is_leading, "leading")
    fill_source = F.when(~is_leading, session.start_of()).when(
        ~is_trailing, session.start_of("after")
    )
    return gaps.select(
        *DAY_KEY,
        session.start_of("time_idx + 1").alias("gap_start"),
        F.expr("after - time_idx - 1 AS bucket_count"),
        gap_type.when(is_trailing, "trailing").otherwise("inner").alias("kind"),
        fill_source.alias("source_timed"),
    )


def find_crossed_quote_runs(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive distinct quotes that are locked or crossed (bid >= ask > 0)."""
    overlap = F.expr(
        "if(bid_price >= ask_price AND ask_price > 0, bid_price - ask_price, NULL)"
    )
    is_crossed = F.col("overlap").isNotNull()
    crossed_quotes = (
        OrderedFrame.of(
            quotes.select(*DAY_KEY, *TICK_ORDER, overlap.alias("overlap")),
            distinct=True,
        )
        .with_columns(before=lag("overlap"), next_time=lead("time"))
        .where(is_crossed)
        .with_columns(first_seq=last_non_null(F.expr("if(before IS NULL, seq, NULL)")))
        .rows
    )
    return crossed_quotes.groupBy(*DAY_KEY, "first_seq").agg(
        F.expr("min(time) AS started"),
        F.expr("if(count(next_time) = count(*), max(next_time), NULL) AS ended"),
        F.expr("count(*) AS quote_count"),
        F.expr("max(overlap) AS max_overlap"),
    )
