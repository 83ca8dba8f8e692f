"""Forecasts from tick data: the next price move's direction and the next period's volatility.

Every input is known before the period it predicts, so there is no look-ahead. Models are fitted
from sums over all samples, with an L2 penalty towards prior weights, so the same method works for
twenty samples or a billion. Predictions are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.execution import get_closing_quotes
from tickloom.analytics.volatility import compute_squared_trade_returns
from tickloom.functions import orders
from tickloom.functions.prices import to_price_micros
from tickloom.functions.vectors import array_literal
from tickloom.learning.parameters import SavedArrays
from tickloom.learning.training import TrainingStalled
from tickloom.operators.order_flow import session_orders
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import DAY_KEY

# Strength of the prior on the weights, as an approximate equivalent number of samples.
PRIOR_SAMPLE_SIZE = 20
MAX_NEWTON_STEPS = 50


def split_latest_date(
    samples: DataFrame, dates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split samples into those before and those on the latest ``date_string`` in ``dates_df``."""
    latest_date = dates_df.agg(F.max("date_string")).first()[0]
    return samples.where(F.col("date_string") < latest_date), samples.where(
        F.col("date_string") == latest_date
    )


def _compute_normal_equations(
    samples: DataFrame, feature_exprs: Sequence[str], weight: Column, residual: Column
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the sample count and the sums of weight * x * x' and residual * x."""
    features = [F.expr(expr) for expr in feature_exprs]
    products = [[*(weight * a * b for b in features), residual * a] for a in features]
    sums = [
        F.coalesce(F.sum(product), F.lit(0.0)) for row in products for product in row
    ]
    count, *totals = samples.agg(F.count("*"), *sums).first()
    augmented_matrix = np.reshape(totals, (len(features), -1))
    return count, augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _linear_combination(feature_exprs: Sequence[str], weights: np.ndarray) -> Column:
    return sum(
        F.expr(expr) * float(weight) for expr, weight in zip(feature_exprs, weights)
    )


def build_direction_samples(
    quotes: DataFrame,
    events: DataFrame,
    session: TradingSession = REGULAR_SESSION,
    venue: str = orders.LISTING_VENUE,
) -> DataFrame:
    """Return buckets whose closing mid price differs from the next one's, with their order flow.

    ``went_up`` is the label. The ``net_`` columns count Buy minus Sell events of each type.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("time_idx")
    is_next_adjacent = F.lead("time_idx").over(day_window) == F.col("time_idx") + 1
    price_moves_df = (
        get_closing_quotes(quotes, session)
        .withColumn("close", to_price_micros("close"))
        .withColumn(
            "next_close", F.when(is_next_adjacent, F.lead("close").over(day_window))
        )
        .where("next_close <> close")
    )
    net_columns = {
        "net_orders": "New",
        "net_cancelled": "Cancelled",
        "net_executed": "Executed",
    }
    order_flow_df = (
        session_orders(events, session, venue)
        .withColumn("sign", orders.side_sign())
        .groupBy(*DAY_KEY, "time_idx")
        .agg(
            F.expr("count_if(order_type = 'New') AS new_orders"),
            *(
                F.expr(
                    f"sum(if(order_type = '{net_columns[name]}', sign, 0)) AS {name}"
                )
                for name in net_columns
            ),
        )
    )
    return (
        price_moves_df.join(order_flow_df, [*DAY_KEY, "time_idx"], "left")
        .fillna(0, ["new_orders", *net_columns])
        .withColumns(
            {"timed": session.start_of(), "went_up": F.expr("next_close > close")}
        )
        .drop("close", "next_close")
    )


@dataclass(frozen=True)
class DirectionModel(SavedArrays):
    """Logistic regression of ``went_up`` on order-flow and quote-size imbalances."""

    weights: np.ndarray

    INPUTS = (
        "asinh(net_orders / sqrt(greatest(new_orders, 1)))",
        "asinh(net_orders)",
        "asinh(net_cancelled)",
        "asinh(net_executed)",
        "coalesce(try_divide(bid_size - ask_size, abs(bid_size) + abs(ask_size)), 0)",
    )
    STARTING_WEIGHTS = (0.1, 0, 0, 0, 0)

    @classmethod
    def fit(cls, samples: DataFrame) -> DirectionModel:
        """Fit on ``build_direction_samples`` output. No intercept: balanced flow gives p = 0.5."""
        prior = np.array(cls.STARTING_WEIGHTS)
        probability = F.col("probability")
        # A sample at p = 0.5 has a Hessian weight of p * (1 - p) = 1/4.
        weights = prior
        penalty = PRIOR_SAMPLE_SIZE / 4 * np.eye(len(prior))
        variance = probability * (1 - probability)
        residual = F.col("went_up").cast("int") - probability
        for _ in range(MAX_NEWTON_STEPS):
            scored_df = cls(weights).predict(samples)
            _, hessian, gradient = _compute_normal_equations(
                scored_df, cls.INPUTS, variance, residual
            )
            step = np.linalg.solve(
                hessian + penalty, gradient - penalty @ (weights - prior)
            )
            weights = weights + step / max(1, np.linalg.norm(step))
            if np.abs(step).max() < 1e-4:
                return cls(weights)
        raise TrainingStalled(f"the weights still move after {MAX_NEWTON_STEPS} steps")

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add the ``probability`` of a price increase."""
        log_odds = _linear_combination(self.INPUTS, self.weights)
        return samples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def compute_period_volatility(
    trades: DataFrame,
    period_buckets: int = 30,
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Compute the realized volatility ``actual`` of each ``period`` of ``period_buckets`` buckets.

    It is the square root of the summed squared trade-to-trade log returns, or 0 if there are none.
    """
    num_periods = session.last_index // period_buckets
    period = F.least(
        F.greatest(F.floor(session.index() / period_buckets), F.lit(-1)),
        F.lit(num_periods),
    )
    daily_df = (
        compute_squared_trade_returns(trades)
        .groupBy(*DAY_KEY, period.cast("int").alias("period"))
        .agg(F.expr("sqrt(sum(r2)) AS actual"))
        .groupBy(*DAY_KEY)
        .agg(F.expr("map_from_entries(collect_list((period, actual))) AS traded"))
    )
    return daily_df.withColumn(
        "period", F.expr(f"explode(sequence(0, {num_periods - 1}))")
    ).select(
        *DAY_KEY,
        "period",
        session.start_of(f"period * {period_buckets}").alias("timed"),
        F.expr("coalesce(traded[period], 0) AS actual"),
    )


@dataclass(frozen=True)
class VolatilityModel(SavedArrays):
    """A heterogeneous autoregression (Corsi, 2009) on top of a time-of-day ``profile``.

    It combines three predictors: the previous period's volatility, the day's volatility so far, and
    the market average for the period. The first two are seasonally adjusted using the profile.
    """

    profile: np.ndarray
    weights: np.ndarray

    INPUTS = ("from_previous", "from_day", "usual")
    STARTING_WEIGHTS = (0.5, 0.5, 0)

    @staticmethod
    def _with_inputs(periods: DataFrame, profile: np.ndarray) -> DataFrame:
        day_window = Window.partitionBy(*DAY_KEY).orderBy("period")
        past_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
        baseline = F.col("usual")
        previous = F.lag("actual").over(day_window)
        predictors = {
            "previous": previous,
            "from_previous": baseline * previous / F.lag(baseline).over(day_window),
            "from_day": baseline
            * F.sum("actual").over(past_window)
            / F.sum(baseline).over(past_window),
        }
        profile_value = F.coalesce(
            F.get(array_literal(profile, "double"), "period"), F.lit(1.0)
        )
        return (
            periods.withColumn("usual", profile_value)
            .withColumns(predictors)
            .where("period > 0")
        )

    @classmethod
    def fit(cls, periods: DataFrame) -> VolatilityModel:
        """Fit on ``compute_period_volatility`` output."""
        by_period = sorted(periods.groupBy("period").agg(F.avg("actual")).collect())
        means = np.array([mean for _, mean in by_period])
        # The lower bound prevents division by zero for periods with no trades.
        profile = np.maximum(
            means, means.mean() / 10 if means.any() else np.finfo(float).eps
        )
        prior = np.array(cls.STARTING_WEIGHTS)
        samples = cls._with_inputs(periods, profile)
        residual = F.col("actual") - _linear_combination(cls.INPUTS, prior)
        count, gram, cross_products = _compute_normal_equations(
            samples, cls.INPUTS, F.lit(1.0), residual
        )
        mean_square = np.trace(gram) / (len(prior) * max(count, 1)) or 1.0
        penalty = PRIOR_SAMPLE_SIZE * mean_square * np.eye(len(prior))
        return cls(profile, prior + np.linalg.solve(gram + penalty, cross_products))

    def predict(self, periods: DataFrame) -> DataFrame:
        """Add ``previous`` and ``predicted`` volatility, dropping the first period of each day."""
        predicted = F.greatest(
            _linear_combination(self.INPUTS, self.weights), F.lit(0.0)
        )
        return self._with_inputs(periods, self.profile).withColumn(
            "predicted", predicted
        )
