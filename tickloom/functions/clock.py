"""Timestamp arithmetic that is independent of the Spark session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ZONED_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def epoch_period(time: Column | str, seconds: int) -> Column:
    """Return the index, from the epoch, of the ``seconds``-long period containing ``time``."""
    return F.floor(F.unix_micros(time) / (seconds * MICROS_PER_SECOND))


def truncate_timestamp(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds``."""
    return F.timestamp_seconds(epoch_period(time, seconds) * seconds)


def local_date(time: Column | str, zone: str) -> Column:
    """Return the calendar date of ``time`` in ``zone``."""
    epoch_days = epoch_period(F.from_utc_timestamp(time, zone), SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def format_local_time(time: Column | str, zone: str, seconds: bool = True) -> Column:
    """Format ``time`` in ``zone`` as ``HH:MM:SS``, or as ``HH:MM`` if ``seconds`` is false."""
    second_of_day = F.pmod(
        epoch_period(F.from_utc_timestamp(time, zone), 1), SECONDS_PER_DAY
    )
    parts = [
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    output_parts = parts if seconds else parts[:2]
    return F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in output_parts)
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or a UTC offset; return null otherwise.

    Strings without a time zone yield null so that they are never parsed in the session time zone.
    """
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_weekday(date: Column) -> Column:
    """Return whether ``date`` falls on Monday to Friday."""
    return F.weekday(date.cast("date")) < 5
