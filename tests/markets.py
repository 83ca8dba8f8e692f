"""Test data builders. All symbols, brokers, prices and data quality issues are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import count, product
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.learning.network import NetworkShape
from tickloom.sources.schemas import SCHEMAS, TICK_TABLES

WINTER_DAY = "2019-02-04"
DATES = ("2018-04-02", "2018-04-05", "2018-04-07", WINTER_DAY)
PRICE_LEVELS = {"AAA": 50.0, "aaa": 50.5, "B.UN": 0.45, "C/WT": 12.0}


def exchange_timestamp(local_time: str, day: str = WINTER_DAY) -> datetime:
    """Convert an exchange-local time such as ``10:01:05`` to a UTC timestamp."""
    local_dt = datetime.fromisoformat(f"{day}T{local_time}").replace(
        tzinfo=ZoneInfo("America/New_York")
    )
    return local_dt.astimezone(UTC)


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_tick_rows(
    table: str, ticks: list[tuple], symbol: str = "AAA", day: str = WINTER_DAY
) -> list[dict]:
    """Build rows from ``(local_time, *values)`` tuples, assigning ``seq`` in input order."""
    value_columns = SCHEMAS[table].names[4:-1]
    common_fields = {
        "symbol": symbol,
        "date_string": day,
        "load_date": date.fromisoformat(day),
    }
    return [
        {
            **common_fields,
            "time": exchange_timestamp(local_time, day),
            "seq": seq,
            **dict(zip(value_columns, values)),
        }
        for seq, (local_time, *values) in enumerate(ticks, 1)
    ]


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def create_tick_df(
    spark: SparkSession, table: str, ticks: list[tuple], **day: str
) -> DataFrame:
    return frame(spark, table, make_tick_rows(table, ticks, **day))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for ``model_weights``."""
    tables.setdefault("model_weights", model_weights())
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def model_weights() -> list[dict]:
    rng, rows = np.random.default_rng(1), []
    for name in ("ae", "vae"):
        for layer, (inputs, units) in NetworkShape.for_features(
            149, name == "vae"
        ).layers.items():
            for unit in range(units):
                bias, *weights = rng.uniform(-0.15, 0.15, inputs + 1)
                keys = {"model_name": name, "layer": layer, "unit_idx": unit}
                rows.append(keys | {"bias": bias, "weights": weights})
    rng.shuffle(rows)
    return rows


class _DirtyDayGenerator:
    """Generate random ticks for one symbol-day, with about 10% invalid or edge-case values."""

    def __init__(self, symbol: str, day: str) -> None:
        self.symbol, self.day = symbol, day
        self.random = random.Random(symbol + day)
        self.mid = PRICE_LEVELS[symbol]

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.random.choice(edge_cases) if self.random.random() < 0.1 else default

    def price(self, max_offset_cents: int) -> float:
        self.mid = max(
            0.3, round(self.mid + self.random.choice((-0.01, 0, 0, 0.01)), 2)
        )
        return round(
            self.mid + self.random.randint(-max_offset_cents, max_offset_cents) / 100, 2
        )

    def size(self) -> int | None:
        return self.mostly(100 * self.random.randint(1, 9), None, 0, 3_000_000_000)

    def times(self, min_count: int) -> list[datetime]:
        """Generate bursts of timestamps, including ties and minute and session boundaries."""
        boundaries = (
            "09:29:59.999999",
            "09:30:00",
            "10:00:00",
            "16:00:59.999999",
            "16:01:00",
            "20:30",
        )
        times = [
            exchange_timestamp(local_time, self.day)
            for local_time in self.random.sample(boundaries, 4)
        ]
        times.append(exchange_timestamp("12:00", self.day) - timedelta(days=1))
        while len(times) < min_count:
            start = exchange_timestamp("09:00", self.day) + timedelta(
                minutes=self.random.randint(0, 450)
            )
            times.append(start + timedelta(seconds=self.random.choice((0, 1.5, 58))))
            for _ in range(self.random.randint(0, 6)):
                gap = self.random.choice((0, 0.25, 1, 2, 2.000001, 60))
                times.append(times[-1] + timedelta(seconds=gap))
        return times

    def quotes(self) -> dict:
        bid = self.price(0)
        ask = round(bid + self.mostly(0.02, 0, -0.01, 0.005), 3)
        sizes = self.mostly((self.size(), self.size()), (0, 0))
        bid = self.mostly(bid, None, 0.0)
        ask = self.mostly(ask, None, 0.0)
        return {
            "bid_price": bid,
            "ask_price": ask,
            "bid_size": sizes[0],
            "ask_size": sizes[1],
        }

    def order_events(self) -> dict:
        reason = self.random.choice(
            ("New Order", "Changed", "Cancelled", "Filled", "Partial Fill")
        )
        size = self.size()
        return {
            "venue": self.mostly("MAIN", "ALT", "main", None),
            "side": self.mostly(
                self.random.choice(("Buy", "Sell")), "buy", " Sell", "All", None
            ),
            "reason": self.mostly(reason, "Expired", "", None),
            "price": self.mostly(
                self.price(12), None, 0.0, -1.0, self.price(0) + 0.5, 900.0
            ),
            "book_change": size and size * self.random.choice((1, 1, -1)),
        }

    def trades(self) -> dict:
        brokers = [
            self.mostly(self.random.choice(("001", "002")), "1", "", None)
            for _ in range(2)
        ]
        return {
            "trade_size": self.size(),
            "price": self.mostly(self.price(1), None, 0.0, -5.0, self.mid + 0.005),
            "buy_broker": brokers[0],
            "sell_broker": brokers[1],
            "trade_condition": self.mostly(
                "Regular", "Cross", "", "(none)", None, "é" * 3000
            ),
        }

    def rows(self, table: str, min_count: int) -> list[dict]:
        rows = []
        for index, time in enumerate(sorted(self.times(min_count))):
            load_date = date.fromisoformat(self.day) + timedelta(
                days=self.is_late(table)
            )
            seq = 1000 * (index + self.mostly(0, 40)) + index
            keys = {
                "symbol": self.symbol,
                "date_string": self.day,
                "time": time,
                "seq": seq,
            }
            rows += [
                keys | getattr(self, table)() | {"load_date": load_date}
            ] * self.mostly(1, 2, 3)
        self.random.shuffle(rows)
        return rows

    def is_late(self, table: str) -> bool:
        is_delayed_feed = (self.symbol, table) in {
            ("AAA", "quotes"),
            ("B.UN", "trades"),
        }
        return is_delayed_feed and self.day != WINTER_DAY and self.random.random() < 0.2


def generate_edge_case_ticks() -> dict[str, list[dict]]:
    """Generate ticks for four active symbols over four days, plus symbol-days with missing data."""
    missing = {("aaa", DATES[0], "quotes"), ("B.UN", DATES[1], "trades")}
    missing |= {("C/WT", DATES[2], table) for table in TICK_TABLES}
    tables = {table: [] for table in TICK_TABLES}
    for symbol, day, table in product(PRICE_LEVELS, DATES, TICK_TABLES):
        if (symbol, day, table) not in missing:
            tables[table] += _DirtyDayGenerator(symbol, day).rows(table, 160)
    tables["quotes"] += make_tick_rows(
        "quotes", [("08:00", 5.0, 100, 5.1, 100)], "EARLY"
    )
    tables["trades"] += make_tick_rows(
        "trades", [("11:00", 100, 0.0)], "UNPRICED", DATES[1]
    )
    tables["trades"] += make_tick_rows(
        "trades", [("11:00", 100, 7.0)], "LONE", DATES[0]
    )
    return tables


def _make_request_rows() -> list[dict]:
    requests = [
        ("AAA", "1wk", "1h", "MINUTE", False),
        ("AAA", "1mo", "1h", "MINUTE", None),
        ("AAA", "1wk", "1h", "MINUTE", True),
        ("AAA", "1mo", "1h", "MINUTE", False),
        ("AAA", "1wk", "fullday", "HOUR", False),
        ("C/WT", "1mo", "morning", "HOUR", False),
        ("C/WT", "1wk", "morning", "HOUR", False),
        ("C/WT", "1wk", "1h", "MINUTE", False),
        ("B.UN", "1wk", "1h", "SECOND", False),
        ("NOBODY", "1wk", "2h", "MINUTE", False),
        (None, "2wk", "1h", "MINUTE", False),
        ("AAA", "1WK", None, "MINUTE", False),
        ("AAA", "1wk", " 1h", "minute", True),
        ("AAA", "1wk", "1h", None, True),
    ]
    columns = SCHEMAS["dataset_requests"].names
    return [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(requests)
    ]


def _make_slice_rows() -> list[dict]:
    time_ranges = [
        ("10:00:00-05:00", "16:00:00Z"),
        ("10:00:00-05:00", None),
        ("09:30:00-05:00", "10:00:00-05:00"),
        ("20:15:00+05:45", "23:59:59-18:00"),
        ("10:00:00-05:00", "15:00:00Z"),
        ("12:00:00-05:00", "11:00:00-05:00"),
        ("10:00:00", None),
        ("10:00:00Z\n", None),
        ("10:00:00.5Z", None),
        ("24:00:00Z", None),
        ("10:00:60Z", None),
        ("10:00:00Z", "11:00:00+18:01"),
        ("10:00:00+05:60", None),
        (None, "11:00:00Z"),
    ]
    bounds = [
        [time and f"{WINTER_DAY}T{time}" for time in pair] for pair in time_ranges
    ]
    bounds += [
        ["2019-02-30T10:00:00Z", None],
        ["noon", None],
        ["9999-01-01T00:00:00Z", None],
    ]
    days = [
        ("AAA", WINTER_DAY),
        ("NOBODY", WINTER_DAY),
        (None, WINTER_DAY),
        ("AAA", None),
    ]
    columns = SCHEMAS["time_slices"].names
    ids = count()
    return [
        dict(zip(columns, (next(ids), *day, *pair)))
        for day, pair in product(days, bounds)
    ]


def _make_latent_point_rows() -> list[dict]:
    states = np.random.default_rng(2).standard_normal((20, 64)).tolist()
    states += [
        states[0],
        [0.0] * 64,
        [40.0] * 64,
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
    ]
    return [{"point_id": point_id, "z": z} for point_id, z in enumerate(states)]


def write_edge_case_market(
    output_dir: Path, ticks: dict[str, list[dict]] | None = None
) -> str:
    """Write all input tables, using ``generate_edge_case_ticks`` if ``ticks`` is not given."""
    other_tables = {
        "dataset_requests": _make_request_rows(),
        "time_slices": _make_slice_rows(),
        "latent_points": _make_latent_point_rows(),
    }
    return write_tables(
        output_dir, **(ticks or generate_edge_case_ticks()), **other_tables
    )
