"""Resolve a log of dataset requests into dates, session grids and a backfill plan.

A request specifies a symbol, a date range (``datelenname``), a session (``timelenname``) and a
bucket unit (``tsunit``). All ranges share a start date, so a longer one contains every shorter one.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.calendar import (
    DATE_PRESETS,
    PRESET_START,
    preset_dates,
    with_business_days,
)
from tickloom.operators.grid import session_grid
from tickloom.sessions import (
    SESSION_PRESETS,
    UNIT_SECONDS,
    MultiSessionSchedule,
    TradingSession,
)

SERIES_KEYS = ("symbol", "timelenname", "tsunit")
DATASET_KEYS = (*SERIES_KEYS, "datelenname")

PRESET_SESSIONS = {
    f"{preset} {unit}": TradingSession.preset(preset, unit)
    for preset, unit in product(SESSION_PRESETS, UNIT_SECONDS)
}


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def session_name() -> Column:
    """Map a request's session preset and bucket unit to its ``TradingSession.name``."""
    names = {key: session.name for key, session in PRESET_SESSIONS.items()}
    return _map_lookup(F.concat_ws(" ", "timelenname", "tsunit"), names)


def _last_date(start: str) -> Column:
    end_dates = {name: preset_dates(name, start)[-1] for name in DATE_PRESETS}
    return _map_lookup(F.col("datelenname"), end_dates)


def with_status(requests: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the error code of the first null or unrecognized field.

    Preset and unit names must match exactly.
    """
    checks = {
        "bad_symbol": F.col("symbol").isNotNull(),
        "bad_dates": F.col("datelenname").isin(*DATE_PRESETS),
        "bad_session": F.col("timelenname").isin(*SESSION_PRESETS),
        "bad_unit": F.col("tsunit").isin(*UNIT_SECONDS),
    }
    errors = [
        F.when(is_valid, None).otherwise(status) for status, is_valid in checks.items()
    ]
    return requests.withColumn("status", F.coalesce(*errors, F.lit("ok")))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation."""
    return with_status(requests).where("status = 'ok'").drop("status")


def filter_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the reason in ``status``."""
    return with_status(requests).where("status <> 'ok'")


def explode_request_dates(
    valid_requests: DataFrame, start: str = PRESET_START
) -> DataFrame:
    """Explode each request to one row per business day, adding ``day_idx`` and ``date_string``."""
    return with_business_days(valid_requests, F.lit(start), _last_date(start))


def requested_days(requests: DataFrame, start: str = PRESET_START) -> DataFrame:
    """Return the distinct (series, date) pairs covered by valid requests, with their ``session``."""
    end_dates = (
        filter_valid_requests(requests)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(_last_date(start)).alias("last"))
    )
    days = with_business_days(end_dates, F.lit(start), F.col("last"))
    return days.select(*SERIES_KEYS, "date_string", session_name().alias("session"))


def requested_grid(requests: DataFrame, start: str = PRESET_START) -> DataFrame:
    """Build the bucket grid for all ``requested_days``."""
    return session_grid(
        requested_days(requests, start),
        MultiSessionSchedule([*PRESET_SESSIONS.values()]),
    )


def plan_requests(requests: DataFrame, start: str = PRESET_START) -> DataFrame:
    """Count the days each request computes and skips when run in ID order on an empty store.

    Only the first request for each series and date range can have missing days, so the log is
    reduced to those requests before the window sort.
    """
    preset_lengths = {name: len(preset_dates(name, start)) for name in DATE_PRESETS}
    days_listed = F.when(
        F.col("status") == "ok", _map_lookup(F.col("datelenname"), preset_lengths)
    )
    validated = with_status(requests).withColumn(
        "days_listed", days_listed.otherwise(0).cast("long")
    )

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("request_id")
    days_stored = F.max("days_listed").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_missing = F.greatest(
        F.col("days_listed") - F.coalesce(days_stored, F.lit(0)), F.lit(0)
    )
    first_requests = (
        validated.where("status = 'ok'")
        .groupBy(*SERIES_KEYS, "days_listed")
        .agg(F.min("request_id").alias("request_id"))
        .select("request_id", days_missing.alias("days_missing"))
    )
    days_computed_sql = "if(force_overwrite, days_listed, coalesce(days_missing, 0))"
    return validated.join(first_requests, "request_id", "left").selectExpr(
        "request_id",
        "status",
        "days_listed",
        f"{days_computed_sql} AS days_computed",
        f"days_listed - {days_computed_sql} AS days_skipped",
    )
