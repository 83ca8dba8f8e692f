"""GARCH(1,1) with variance targeting (Bollerslev, 1986), fitted per symbol by grid search.

Let ``q`` be the squared return divided by its mean ``s``. The model's variance is
``s * (1 + alpha * d)``, where the excess variance ``d`` starts at 0 and follows
``d = beta * d + (q - 1)``. The recursion is linear, so each day can be processed independently
given its initial ``d``. No task needs a symbol's full return series in memory; the only sequential
per-symbol step scans one small summary per day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import epoch_period
from tickloom.functions.prices import has_positive_price, log_ratio, squared
from tickloom.functions.ticks import last_tick_value
from tickloom.functions.vectors import array_literal
from tickloom.runtime import checkpoint, get_parallelism
from tickloom.sources.schemas import DAY_KEY

# Parameter grid in hundredths: steps of 0.05, refined to 0.01 where fitted values usually lie.
_ALPHAS = sorted({*range(0, 100, 5), *range(20)})
_BETAS = sorted({*range(0, 100, 5), *range(80, 100)})
_PAIRS = [(alpha, beta) for alpha in _ALPHAS for beta in _BETAS if alpha + beta < 100]

BETAS = np.array(_BETAS) / 100
PAIR_ALPHAS = np.array([alpha for alpha, _ in _PAIRS]) / 100
PAIR_BETA_INDEX = np.array([_BETAS.index(beta) for _, beta in _PAIRS])


def _compute_excess_variance(
    q: np.ndarray, inherited: np.ndarray | float
) -> np.ndarray:
    """Compute ``d`` before each return and after the last, with one column per beta."""
    excess = np.empty((len(q) + 1, len(BETAS)))
    excess[0] = inherited
    for step, value in enumerate(q):
        excess[step + 1] = BETAS * excess[step] + (value - 1)
    return excess


def _compute_day_end_excess(days: pd.Series) -> pd.Series:
    return days.map(lambda q: _compute_excess_variance(q, 0.0)[-1])


def _propagate_excess_across_days(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date_string")
    initial_excess = [np.zeros(len(BETAS))]
    for num_returns, day_end_excess in zip(days["returns"], days["left_over"]):
        initial_excess.append(initial_excess[-1] * BETAS**num_returns + day_end_excess)
    return days[list(DAY_KEY)].assign(inherited=initial_excess[:-1])


def _compute_daily_losses(days: pd.Series, inherited: pd.Series) -> pd.Series:
    def compute_day_losses(q: np.ndarray, initial_excess: np.ndarray) -> np.ndarray:
        variance = (
            1
            + PAIR_ALPHAS
            * _compute_excess_variance(q, initial_excess)[:-1, PAIR_BETA_INDEX]
        )
        return (np.log(variance) + q[:, None] / variance).sum(axis=0)

    return pd.Series(map(compute_day_losses, days, inherited))


def compute_squared_minute_returns(trades: DataFrame) -> DataFrame:
    """Collect time-ordered squared log returns between traded minutes' closes, per symbol-day."""
    closes = (
        trades.where(has_positive_price())
        .groupBy(*DAY_KEY, epoch_period("time", 60).alias("minute"))
        .agg(last_tick_value("price").alias("close"))
        .repartition(get_parallelism(trades.sparkSession), *DAY_KEY)
    )
    prev_close = F.lag("close").over(Window.partitionBy(*DAY_KEY).orderBy("minute"))
    returns = closes.withColumn("r2", squared(log_ratio("close", prev_close))).dropna(
        subset="r2"
    )
    sorted_returns = F.sort_array(F.collect_list(F.struct("minute", "r2")))
    return returns.groupBy(*DAY_KEY).agg(
        sorted_returns["r2"].alias("squares"), F.sum("r2").alias("total")
    )


def fit_garch(trades: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit each symbol's ``alpha`` and ``beta`` by minimising the mean of ``ln(h / s) + r2 / h``."""
    squared_returns = checkpoint(compute_squared_minute_returns(trades))
    symbol_stats = (
        squared_returns.groupBy("symbol")
        .agg(F.expr("sum(size(squares)) AS n"), F.expr("sum(total) / n AS mean_square"))
        .where(f"n >= {min_returns} AND mean_square > 0")
    )
    scaled = squared_returns.join(symbol_stats, "symbol").withColumn(
        "q", F.expr("transform(squares, r2 -> r2 / mean_square)")
    )
    day_end_excess = F.pandas_udf(_compute_day_end_excess, "array<double>")("q").alias(
        "left_over"
    )
    initial_excess = (
        scaled.select(*DAY_KEY, F.size("q").alias("returns"), day_end_excess)
        .groupBy("symbol")
        .applyInPandas(
            _propagate_excess_across_days,
            "symbol string, date_string string, inherited array<double>",
        )
    )
    losses = F.pandas_udf(_compute_daily_losses, "array<double>")("q", "inherited")
    fits = (
        scaled.join(initial_excess, list(DAY_KEY))
        .repartition(get_parallelism(trades.sparkSession), *DAY_KEY)
        .select(*symbol_stats.columns, F.posexplode(losses).alias("pair", "loss"))
        .groupBy(*symbol_stats.columns, "pair")
        .agg(F.expr("sum(loss) / n AS objective"))
        .groupBy(*symbol_stats.columns)
        .agg(F.min(F.struct("objective", "pair")).alias("best"))
    )
    param_grid = {"alpha": PAIR_ALPHAS, "beta": BETAS[PAIR_BETA_INDEX]}
    best_params = [
        F.get(array_literal(values, "double"), "best.pair").alias(name)
        for name, values in param_grid.items()
    ]
    return fits.select(*symbol_stats.columns, *best_params, "best.objective")
