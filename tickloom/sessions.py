"""Trading sessions: which stretch of each day is cut into buckets, and how finely."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_DAY, EXCHANGE_ZONE, MICROS_PER_SECOND
from tickloom.functions.filters import any_of, timestamp_literal
from tickloom.operators.lookups import LookupTable
from tickloom.sources.schemas import DAY_KEY

UNIT_SECONDS = {"HOUR": 3600, "MINUTE": 60, "SECOND": 1}

# Named sessions, as start and end in exchange time.
SESSION_PRESETS = {
    "1h": ("10:00", "11:00"),
    "2h": ("10:00", "12:00"),
    "morning": ("09:30", "12:00"),
    "fullday": ("09:30", "16:00"),
}

OPEN_DISPLACEMENT_MICROS = 1_000


class BucketSchedule:
    """Maps instants to the buckets of each row's day, and back.

    Subclasses give the shape of the session, as constants or as SQL over the row, and ``keys``,
    the columns that identify one series of buckets. Methods take column names or SQL.
    """

    keys: tuple[str, ...] = DAY_KEY
    zone: str
    displace_open: bool
    opening_second: int | str
    step_seconds: int | str
    last_index: int | str
    sessions: Sequence[TradingSession]

    @property
    def bucket_keys(self) -> list[str]:
        """The columns that identify one bucket."""
        return [*self.keys, "timed"]

    @property
    def first_index(self) -> int:
        """The first bucket that takes ticks."""
        return 1 if self.displace_open else 0

    @property
    def _open_micros(self) -> str:
        clock = f"unix_date(cast(date_string AS date)) * {SECONDS_PER_DAY}L + {self.opening_second}"
        return (
            f"unix_micros(to_utc_timestamp(timestamp_seconds({clock}), '{self.zone}'))"
        )

    @property
    def _step_micros(self) -> str:
        return f"({self.step_seconds} * {MICROS_PER_SECOND}L)"

    def elapsed_micros(self, time: str = "time") -> Column:
        """Microseconds from the open on the row's ``date_string`` to ``time``."""
        return F.expr(f"unix_micros({time}) - {self._open_micros}")

    def index(self, time: str = "time", opens: str | None = None) -> Column:
        """Number of the bucket that holds ``time``. It runs on beyond both ends of the session.

        ``opens`` names a column that already holds the day's open, in microseconds.
        """
        elapsed = f"unix_micros({time}) - {opens or self._open_micros}"
        return F.expr(f"floor(({elapsed}) / {self._step_micros})")

    def start_of(self, index: str = "time_idx", opens: str | None = None) -> Column:
        """The instant that names bucket number ``index``."""
        offset = f"({index}) * {self._step_micros}"
        if self.displace_open:
            offset = f"if(({index}) = 0, {OPEN_DISPLACEMENT_MICROS}, {offset})"
        return F.expr(f"timestamp_micros({opens or self._open_micros} + {offset})")

    def assign(self, ticks: DataFrame) -> DataFrame:
        """Keep the ticks that fall in a bucket of their day; add its ``time_idx`` and ``timed``."""
        # Coming out of a generator, the open is not worked out anew wherever it is used.
        return (
            ticks.withColumn("_opens", F.expr(f"explode(array({self._open_micros}))"))
            .withColumn("time_idx", self.index(opens="_opens"))
            .where(f"time_idx BETWEEN {self.first_index} AND {self.last_index}")
            .withColumn("timed", self.start_of(opens="_opens"))
            .drop("_opens")
        )

    def hours_on(self, dates: Sequence[str]) -> Column:
        """Literal bounds on ``time`` that admit every tick in a bucket of these dates."""
        time, stretches = F.col("time"), []
        for date in sorted(dates):
            starts, ends = zip(
                *(session.extent_micros(date) for session in self.sessions)
            )
            stretches.append(
                (time >= timestamp_literal(min(starts)))
                & (time < timestamp_literal(max(ends)))
            )
        return any_of(stretches)


def _parse_second_of_day(clock: str) -> int:
    match = re.fullmatch(r"([01]\d|2[0-3]):([0-5]\d)", clock)
    if not match:
        raise ValueError(f"a session bound must be HH:MM, not {clock!r}")
    return int(match[1]) * 3600 + int(match[2]) * 60


@dataclass(frozen=True)
class TradingSession(BucketSchedule):
    """Buckets of ``step`` times ``unit``, starting from ``start`` up to and including ``end``.

    The bucket that starts at ``end`` is a whole one, so 10:00 to 11:00 has 61 minutes and reaches
    to 11:01. With ``displace_open`` the first bucket is named one millisecond late and takes no
    ticks, which keeps the opening auction out of the features.
    """

    start: str = "09:30"
    end: str = "16:00"
    unit: str = "MINUTE"
    zone: str = EXCHANGE_ZONE
    displace_open: bool = False
    step: int = 1

    def __post_init__(self) -> None:
        if not isinstance(self.step, int) or self.step < 1:
            raise ValueError(
                f"the step must be a positive whole number, not {self.step!r}"
            )
        if self.unit not in UNIT_SECONDS:
            raise ValueError(
                f"unknown unit {self.unit!r}; use one of {list(UNIT_SECONDS)}"
            )
        if _parse_second_of_day(self.start) > _parse_second_of_day(self.end):
            raise ValueError(
                f"the session ends at {self.end}, before it starts at {self.start}"
            )
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error

    @classmethod
    def preset(cls, name: str, unit: str = "MINUTE") -> TradingSession:
        """One of the named sessions in ``SESSION_PRESETS``."""
        if name not in SESSION_PRESETS:
            raise ValueError(
                f"unknown session {name!r}; use one of {list(SESSION_PRESETS)}"
            )
        return cls(*SESSION_PRESETS[name], unit)

    @property
    def name(self) -> str:
        """A folder-safe name that differs between any two different sessions."""
        step = self.unit if self.step == 1 else f"{self.step}{self.unit}"
        parts = [self.start, self.end, step, self.zone] + [
            "displaced"
        ] * self.displace_open
        return "-".join(parts).replace(":", "").replace("/", ".")

    @property
    def opening_second(self) -> int:
        return _parse_second_of_day(self.start)

    @property
    def step_seconds(self) -> int:
        return self.step * UNIT_SECONDS[self.unit]

    @property
    def length_seconds(self) -> int:
        return _parse_second_of_day(self.end) - self.opening_second

    @property
    def last_index(self) -> int:
        return self.length_seconds // self.step_seconds

    @property
    def sessions(self) -> Sequence[TradingSession]:
        return [self]

    def extent_micros(self, date: str) -> tuple[int, int]:
        """When the first bucket of a date starts and the last one ends."""
        opens = datetime.fromisoformat(f"{date}T{self.start}").replace(
            tzinfo=ZoneInfo(self.zone)
        )
        start = round(opens.timestamp())
        return (
            start * MICROS_PER_SECOND,
            (start + (self.last_index + 1) * self.step_seconds) * MICROS_PER_SECOND,
        )


REGULAR_SESSION = TradingSession()


class MultiSessionSchedule(BucketSchedule):
    """Several sessions at once, so that one pass over the ticks serves them all.

    Each row names its own in the column ``session``. To assign ticks, give ``wanted``: the
    ``(symbol, date_string, session)`` series to build. A tick goes to every series of its day.
    """

    keys = (*DAY_KEY, "session")

    def __init__(
        self, sessions: Sequence[TradingSession], wanted: LookupTable | None = None
    ) -> None:
        shared = {(session.zone, session.displace_open) for session in sessions}
        if len(shared) != 1:
            raise ValueError(
                "mixed sessions must agree on the zone and on displacing the open"
            )
        self.zone, self.displace_open = shared.pop()
        self.sessions, self.wanted = sessions, wanted

        def per_row(attribute: str) -> str:
            cases = " ".join(
                f"WHEN '{s.name}' THEN {getattr(s, attribute)}" for s in sessions
            )
            return f"CASE session {cases} END"

        self.opening_second = per_row("opening_second")
        self.step_seconds = per_row("step_seconds")
        self.last_index = per_row("last_index")

    def assign(self, ticks: DataFrame) -> DataFrame:
        return super().assign(ticks if self.wanted is None else self.wanted.join(ticks))
