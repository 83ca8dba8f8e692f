"""As-of join that matches each event with its prevailing quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_two_sided
from tickloom.operators.ordered import OrderedFrame, last_non_null
from tickloom.sources.schemas import DAY_KEY, TICK_ORDER
from tickloom.sources.tables import union_all


def with_prevailing_quote(
    events: DataFrame,
    quotes: DataFrame,
    inclusive: bool = False,
    distinct: bool = False,
) -> OrderedFrame:
    """Add ``quote_time``, ``quote_seq``, ``bid_price`` and ``ask_price`` to each event.

    The values come from the symbol-day's last two-sided quote before the event (or at the same time
    if ``inclusive``), and are null if there is none. Events and quotes are unioned into one
    timeline and scanned once, so each event matches at most one quote. The result stays ordered
    for further scans over the events. With ``distinct``, events are deduplicated.
    """
    quote_columns = {
        "quote_time": "time",
        "quote_seq": "seq",
        "bid_price": "bid_price",
        "ask_price": "ask_price",
    }
    valid_quotes = quotes.where(is_two_sided()).select(
        *DAY_KEY, *TICK_ORDER, "bid_price", "ask_price"
    )
    timeline = union_all(
        [
            events.withColumn("turn", F.lit(0)),
            valid_quotes.withColumn("turn", F.lit(-1 if inclusive else 1)),
        ]
    )
    is_quote = F.col("turn") != 0
    scans = {
        name: last_non_null(F.when(is_quote, F.col(source)))
        for name, source in quote_columns.items()
    }
    ordered = OrderedFrame.of(
        timeline, order=("time", "turn", "seq"), distinct=distinct
    )
    return ordered.with_columns(**scans).where(~is_quote)
