"""Model diagnostics: reconstruction error, latent dimension usage and generated sample quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.vectors import lookup_name
from tickloom.learning.inference import encode, reconstruct
from tickloom.learning.network import Network
from tickloom.learning.scaling import ModelInputs
from tickloom.operators.ordered import OrderedFrame, running_sum
from tickloom.runtime import checkpoint, create_small_df

# Losses equal to this many decimals are ranked by time. Forward-filled inactive buckets often tie.
TIE_DECIMALS = 6


def find_highest_loss_buckets(
    inputs: ModelInputs, network: Network, top_n: int = 10
) -> DataFrame:
    """Return each symbol's ``top_n`` buckets by reconstruction loss, with their worst feature.

    Spark applies the rank limit in every task before the shuffle, so no single task has to
    process all rows for a symbol.
    """
    loss_desc = F.round("loss", TIE_DECIMALS).desc()
    rank_window = Window.partitionBy("symbol").orderBy(
        loss_desc, "date_string", "timed"
    )
    worst_feature = lookup_name(inputs.scaling.names, "worst_idx").alias(
        "worst_feature"
    )
    return (
        reconstruct(inputs, network, "loss", "worst_idx", "worst_error")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select(
            "symbol",
            "rank_no",
            "date_string",
            "timed",
            "loss",
            worst_feature,
            "worst_error",
        )
    )


def compute_error_by_feature(inputs: ModelInputs, network: Network) -> DataFrame:
    """Compute each feature's mean reconstruction error, MSE and fraction of variance explained."""
    feature_means = inputs.scaling.centre

    def sum_error_terms(x: np.ndarray) -> np.ndarray:
        error = network.decode(network.encode(x)) - x
        return np.array(
            [term.sum(axis=0) for term in (error, error**2, (x - feature_means) ** 2)]
        )

    mean_error, mse, variance = inputs.mean(sum_error_terms).reshape(3, -1)
    rows = [
        {
            "feature_idx": i,
            "name": name,
            "mean_error": mean_error[i],
            "mse": mse[i],
            "variance": variance[i],
            "explained": 1 - mse[i] / variance[i] if variance[i] else None,
        }
        for i, name in enumerate(inputs.scaling.names)
    ]
    metrics_schema = "mean_error double, mse double, variance double, explained double"
    return create_small_df(
        inputs.vectors.sparkSession,
        rows,
        f"feature_idx int, name string, {metrics_schema}",
    )


def profile_latent_dimensions(inputs: ModelInputs, network: Network) -> DataFrame:
    """Moments of each latent dimension of a variational network.

    A collapsed dimension has a ``variance_z`` and ``mean_kl`` near 0 and a ``mean_noise`` near 1.
    """
    return (
        encode(inputs, network)
        .selectExpr("z_log_var", "posexplode(z_mean) AS (dim_idx, m)")
        .withColumn("v", F.expr("z_log_var[dim_idx]"))
        .groupBy("dim_idx")
        .agg(
            F.expr("avg(m) AS mean_z"),
            F.expr("var_pop(m) AS variance_z"),
            F.expr("1 + avg(expm1(v)) AS mean_noise"),
            F.expr("avg(m * m + (expm1(v) - v)) / 2 AS mean_kl"),
        )
    )


def compare_distributions(real: ModelInputs, generated: DataFrame) -> DataFrame:
    """Compare the decoded vectors ``y`` of ``generated`` with real vectors, per scaled feature.

    Returns means, standard deviations and the exact Kolmogorov-Smirnov distance. Equal values are
    pre-aggregated into counts, and cumulative counts are computed with an ``OrderedFrame`` scan,
    so at scale no single task sorts all values of a feature.
    """
    row_counts = {"real": real.count, "generated": generated.count()}
    generated_values_df = generated.selectExpr(
        "posexplode(y) AS (feature_idx, value)", "false AS is_real"
    )
    value_counts_df = checkpoint(
        generated_values_df.union(real.cells.selectExpr("feature_idx", "value", "true"))
        .groupBy("feature_idx", "value")
        .agg(
            F.expr("count_if(is_real) AS real"),
            F.expr("count_if(NOT is_real) AS generated"),
        )
    )
    running_counts = {f"{name}_so_far": running_sum(name) for name in row_counts}
    cumulative_df = (
        OrderedFrame.of(value_counts_df, ["feature_idx"], ["value"])
        .with_columns(**running_counts)
        .rows
    )

    cdf_exprs = [
        f"try_divide({name}_so_far, {row_count})"
        for name, row_count in row_counts.items()
    ]
    means_df = cumulative_df.groupBy("feature_idx").agg(
        *(
            F.expr(f"try_divide(sum({name} * value), sum({name})) AS {name}_mean")
            for name in row_counts
        ),
        F.expr(f"max(abs({cdf_exprs[0]} - {cdf_exprs[1]})) AS ks_distance"),
    )
    sum_of_squares = {
        name: f"sum({name} * pow(value - {name}_mean, 2))" for name in row_counts
    }
    # ``means_df`` is safe to broadcast: it has one row per feature regardless of input size.
    moments_df = (
        value_counts_df.join(F.broadcast(means_df), "feature_idx")
        .groupBy(*means_df.columns)
        .agg(
            *(
                F.expr(f"sqrt(try_divide({sum_of_squares[n]}, sum({n}))) AS {n}_stddev")
                for n in row_counts
            )
        )
    )
    metric_cols = [
        "real_mean",
        "generated_mean",
        "real_stddev",
        "generated_stddev",
        "ks_distance",
    ]
    return moments_df.select(
        "feature_idx", lookup_name(real.scaling.names).alias("name"), *metric_cols
    )
