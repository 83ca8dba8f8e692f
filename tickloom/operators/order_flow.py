"""Aggregate order-book events into counts and volumes by type, side and distance from the touch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.catalog import ORDER_TOTALS, STANDARD_FEATURES, FeatureSpec, OrderFlow
from tickloom.functions import orders
from tickloom.functions.prices import has_positive_price
from tickloom.operators.quotes import touch_prices
from tickloom.operators.salting import skewed_join
from tickloom.sessions import REGULAR_SESSION, BucketSchedule
from tickloom.sources.schemas import BUCKET_KEY


def filter_venue_orders(
    events: DataFrame, venue: str = orders.LISTING_VENUE
) -> DataFrame:
    """Keep the events of one venue that have a positive price."""
    return events.where((F.col("venue") == venue) & has_positive_price())


def filter_orders(
    events: DataFrame, order_type: str | None = None, side: str | None = None
) -> DataFrame:
    """Keep the events of one type and side. ``None`` keeps all, including unknown codes."""
    orders.validate_order_class(order_type, side)
    if order_type is not None:
        events = events.where(F.col("reason").isin(*orders.ORDER_TYPES[order_type]))
    return events if side is None else events.where(F.col("side") == side)


def filter_near_touch(
    events: DataFrame, max_ticks: int = 0, tick_size: float = orders.TICK_SIZE
) -> DataFrame:
    """Keep the rows of ``orders_with_touch`` priced at most ``max_ticks`` behind the touch."""
    return events.where(
        orders.within_band(orders.touch_distance(), max_ticks, tick_size)
    )


def session_orders(
    events: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
) -> DataFrame:
    """Apply ``filter_venue_orders`` in-session; add bucket, type, ``number`` (1) and ``volume``."""
    return session.assign(filter_venue_orders(events, venue)).withColumns(
        {
            "order_type": orders.order_type(),
            "number": F.lit(1),
            "volume": F.abs("book_change"),
        }
    )


def orders_with_touch(
    events: DataFrame,
    quotes: DataFrame,
    session: BucketSchedule = REGULAR_SESSION,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Return ``session_orders`` with the bucket's ``maxbid``, ``minask`` and narrowest ``band``.

    The join is skew-aware, so the events of a hot bucket are spread over several tasks regardless
    of downstream operations.
    """
    order_flow = session_orders(events, session, spec.venue)
    touch = touch_prices(quotes, session)
    joined = skewed_join(order_flow, touch, session.bucket_keys, "left")
    band = orders.narrowest_band(orders.touch_distance(), spec.bands, spec.tick_size)
    return joined.withColumn("band", band)


def aggregate_price_levels(
    order_flow: DataFrame, session: BucketSchedule = REGULAR_SESSION
) -> DataFrame:
    """Sum ``number`` and ``volume`` per bucket, order type, side and price.

    Every order feature can be derived from these sums. Partial aggregation runs before the shuffle,
    so the data combined with the touch scales with a bucket's price levels, not its event count.
    """
    side = orders.side_or_null().alias("side")
    return order_flow.groupBy(*session.bucket_keys, "order_type", side, "price").agg(
        F.sum("number").alias("number"), F.sum("volume").alias("volume")
    )


def order_totals(
    order_flow: DataFrame, features: Sequence[OrderFlow] = ORDER_TOTALS
) -> DataFrame:
    """Aggregate one column per bucket for each of ``features``, which must not have a band.

    This is a single aggregation over events or price levels, so it also runs on a stream.
    """

    def sum_feature(feature: OrderFlow) -> Column:
        filters = {"order_type": feature.order_type, "side": feature.side}
        predicate = " AND ".join(
            f"{name} = '{value}'" for name, value in filters.items() if value
        )
        return F.expr(
            f"sum(if({predicate or 'true'}, {feature.measure}, NULL)) AS {feature.name}"
        )

    return order_flow.groupBy(*BUCKET_KEY).agg(*map(sum_feature, features))


def build_order_arrays(
    levels: DataFrame,
    features: Sequence[OrderFlow],
    group_keys: Sequence[str] = BUCKET_KEY,
    tick_size: float = orders.TICK_SIZE,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the ``orders`` array of ``features`` per group; features with no input rows are null.

    ``levels`` is the output of ``aggregate_price_levels`` plus the ``distance`` from the touch. It
    is first aggregated per order class (type and side), with one sum per measure and band. A
    group's few classes are then rolled up across types and sides, and each feature selects its sum.
    Each of ``passthrough_columns`` must be non-null in at most one row per group; that value is
    preserved.
    """
    measure_bands = list(
        dict.fromkeys((feature.measure, feature.band) for feature in features)
    )
    order_classes = product((None, *orders.ORDER_TYPES), (None, *orders.SIDES))
    class_columns = {
        order_class: f"_class{index}" for index, order_class in enumerate(order_classes)
    }
    passthrough_aggs = [F.first(name, True).alias(name) for name in passthrough_columns]

    def sum_within_band(measure: str, band: int | None) -> Column:
        if band is None:
            return F.sum(measure)
        return F.sum(
            F.when(
                orders.within_band(F.col("distance"), band, tick_size), F.col(measure)
            )
        )

    def encode_ordinal(column: str, categories: Iterable[str]) -> str:
        cases = " ".join(
            f"WHEN '{value}' THEN {index}" for index, value in enumerate(categories, 1)
        )
        return f"CASE {column} {cases} ELSE 0 END"

    def get_rollup_name(feature: OrderFlow) -> str:
        return f"_{feature.order_type}_{feature.side}"

    def sum_matching_classes(feature: OrderFlow) -> Column:
        first, *rest = (
            name
            for order_class, name in class_columns.items()
            if feature.admits(*order_class)
        )
        add_arrays = (
            "(x, y) -> coalesce(zip_with(x, y, (a, b) -> coalesce(a + b, a, b)), x, y)"
        )
        return F.expr(
            f"aggregate(array({', '.join(rest)}), {first}, {add_arrays})"
            if rest
            else first
        )

    type_offset = (
        f"{encode_ordinal('order_type', orders.ORDER_TYPES)} * {len(orders.SIDES) + 1}"
    )
    pivot_aggs = (
        F.expr(f"first(if(_kind = {index}, _sums, NULL), true) AS {name}")
        for index, name in enumerate(class_columns.values())
    )
    feature_exprs = (
        f"{get_rollup_name(f)}[{measure_bands.index((f.measure, f.band))}]"
        for f in features
    )
    return (
        levels.groupBy(*group_keys, "order_type", "side")
        .agg(
            F.array(*starmap(sum_within_band, measure_bands)).alias("_sums"),
            *passthrough_aggs,
        )
        .withColumn(
            "_kind", F.expr(f"{type_offset} + {encode_ordinal('side', orders.SIDES)}")
        )
        .groupBy(*group_keys)
        .agg(*pivot_aggs, *passthrough_aggs)
        .withColumns(
            {
                get_rollup_name(feature): sum_matching_classes(feature)
                for feature in features
            }
        )
        .selectExpr(
            *group_keys,
            f"array({', '.join(feature_exprs)}) AS orders",
            *passthrough_columns,
        )
    )
