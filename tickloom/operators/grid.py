"""Build the regular bucket grid and align sparse per-bucket rows ("bars") to it.

A day has a fixed number of buckets regardless of its tick volume, so there is no key skew from
this stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.runtime import get_num_tasks
from tickloom.sessions import REGULAR_SESSION, BucketSchedule

# Cost of one bucket with all its features, measured in ticks. Used to size tasks.
TICKS_PER_BUCKET = 4


def estimate_grid_ticks(
    days: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> int:
    """Estimate the size of the grid for ``days`` as an equivalent tick count, for task sizing."""
    return (
        TICKS_PER_BUCKET
        * days.count()
        * max(s.last_index + 1 for s in session.sessions)
    )


def _repartition_days(
    df: DataFrame, session: BucketSchedule, num_ticks: int = 0
) -> DataFrame:
    """Repartition by day before each day is exploded into hundreds or thousands of rows."""
    return df.repartition(get_num_tasks(df.sparkSession, num_ticks), *session.keys)


def _explode_buckets(
    df: DataFrame, first_idx: int | str, last_idx: int | str, session: BucketSchedule
) -> DataFrame:
    indices = F.expr(f"explode(sequence(int({first_idx}), int({last_idx})))")
    return df.withColumn("time_idx", indices).withColumn("timed", session.start_of())


def session_grid(
    days: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> DataFrame:
    """Explode ``days`` into one row per bucket, with index ``time_idx`` and start ``timed``."""
    return _explode_buckets(
        _repartition_days(days, session), 0, session.last_index, session
    )


def attach_bars(
    df: DataFrame, bars: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> DataFrame:
    """Left join ``bars`` to ``df`` on the bucket keys.

    Bars grow with the number of symbols and days, and Spark's size estimates ignore exploded rows,
    so a sort-merge join is forced.
    """
    return df.join(bars.hint("merge"), session.bucket_keys, "left")


def union_with_grid(
    grid: DataFrame,
    df: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    num_ticks: int = 0,
) -> DataFrame:
    """Union ``df`` with a ``grid`` that was gap-filled with the same ``num_ticks``.

    ``df`` is co-partitioned with the grid by day. Unlike a join, a per-bucket window or aggregation
    can then combine the two without shuffling the grid.
    """
    return _repartition_days(df, session, num_ticks).unionByName(
        grid, allowMissingColumns=True
    )


def align_to_grid(
    bars: DataFrame, days: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> DataFrame:
    """Return one row per bucket of ``days``, with nulls for buckets that have no bar."""
    return attach_bars(session_grid(days, session).drop("time_idx"), bars, session)


def fill_gaps(
    bars: DataFrame,
    days: DataFrame | None = None,
    session: BucketSchedule = REGULAR_SESSION,
    num_ticks: int = 0,
) -> DataFrame:
    """Forward-fill bars to one row per bucket, backfilling leading gaps from the day's first bar.

    Bars are copied whole, so a null inside a bar stays null. A day in ``days`` with no bars is
    filled with nulls. Without ``days``, only days that have a bar are returned. If ``num_ticks`` is
    the number of ticks sorted to build the bars, the bars keep their existing partitioning.
    """
    day_window = Window.partitionBy(*session.keys).orderBy("timed")
    bucket_idx = session.index("timed")
    spans = _repartition_days(bars, session, num_ticks).withColumns(
        {
            "_first": F.when(F.lag("timed").over(day_window).isNotNull(), bucket_idx),
            "_last": F.lead(bucket_idx).over(day_window) - 1,
        }
    )
    if days is not None:
        spans = _repartition_days(days, session, num_ticks).join(
            spans.hint("merge"), list(session.keys), "left"
        )
    first_idx = "coalesce(_first, 0)"
    last_idx = f"coalesce(_last, {session.last_index})"
    value_columns = [name for name in bars.columns if name not in session.bucket_keys]
    return _explode_buckets(spans, first_idx, last_idx, session).selectExpr(
        *session.bucket_keys, *value_columns
    )
