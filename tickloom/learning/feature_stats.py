"""Statistics of the features: coverage, range, drift, correlation and principal components."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.functions.quantiles import estimate_percentiles, explode_percentiles
from tickloom.functions.vectors import lookup_name
from tickloom.learning.scaling import ModelInputs
from tickloom.runtime import create_small_df

MIN_DRIFT_STDDEV = 1e-6
MAX_SKETCH_GROUPS = 64


def compute_feature_coverage(
    vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Return each feature's index, family, name, label and non-null row count."""
    entries = [
        {"feature_idx": index, "family": f.family, "name": f.name, "label": f.label}
        for index, f in enumerate(spec.features)
    ]
    schema = "feature_idx int, family string, name string, label string"
    exploded_df = vectors.selectExpr("posexplode(features) AS (feature_idx, value)")
    counts_df = exploded_df.groupBy("feature_idx").agg(
        F.count("value").alias("filled_rows")
    )
    catalog_df = create_small_df(vectors.sparkSession, entries, schema)
    return catalog_df.join(counts_df, "feature_idx", "left").fillna(0, ["filled_rows"])


def profile_features(
    vectors: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Compute coverage, range, mean and sample stddev of each unscaled feature, per symbol."""
    stats_df = (
        vectors.selectExpr("symbol", "posexplode(features) AS (feature_idx, value)")
        .groupBy("symbol", "feature_idx")
        .agg(
            F.expr("count(value) AS filled_rows"),
            F.expr("count(*) - count(value) AS missing_rows"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS stddev_value"),
        )
    )
    return stats_df.select(
        "symbol", lookup_name(spec.names).alias("name"), *stats_df.columns[2:]
    )


def estimate_feature_percentiles(
    vectors: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    spec: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Return approximate percentiles and the exact non-null count ``n`` of each unscaled feature.

    Sketches are merged in groups of a few features, in separate tasks. One group per feature would
    exceed the threshold at which Spark falls back to sort-based aggregation.
    """
    num_features = len(spec.features)
    group_size = math.ceil(num_features / MAX_SKETCH_GROUPS)
    # A null vector ensures that every feature appears in the output, even if the input is empty.
    null_df = vectors.sparkSession.range(1).select(F.lit(None).cast("array<double>"))
    group_starts = F.explode(
        F.sequence(F.lit(0), F.lit(num_features - 1), F.lit(group_size))
    )
    grouped = (
        vectors.select("features")
        .union(null_df)
        .withColumn("first", group_starts)
        .groupBy("first")
    )
    sketches = [
        F.struct(
            F.expr(f"count({value}) AS n"),
            estimate_percentiles(value, percents).alias("estimates"),
        )
        for value in (
            f"get(features, first + {offset})" for offset in range(group_size)
        )
    ]
    sketch_df = grouped.agg(F.array(*sketches).alias("sketches"))
    sketch_df = sketch_df.selectExpr("first", "posexplode(sketches) AS (place, f)")
    sketch_df = sketch_df.withColumn("feature_idx", F.expr("first + place")).where(
        f"feature_idx < {num_features}"
    )
    percentiles_df = sketch_df.select(
        lookup_name(spec.names).alias("name"),
        "f.n",
        explode_percentiles("f.estimates", percents, "value"),
    )
    return percentiles_df.select("name", "pct", "n", "value")


def compute_drift_by_date(inputs: ModelInputs) -> DataFrame:
    """Compute the z-score of each scaled feature's daily mean against all earlier rows."""
    daily_df = inputs.cells.groupBy("date_string", "feature_idx").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS day_mean"),
        F.expr("var_pop(value) AS day_variance"),
    )
    date_window = Window.partitionBy("feature_idx").orderBy("date_string")
    past_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def weighted_past_mean(value: str) -> Column:
        return F.sum(F.expr(f"n * ({value})")).over(past_window) / F.sum("n").over(
            past_window
        )

    # Subtract the first date's mean to avoid catastrophic cancellation: the variance could
    # otherwise be a tiny difference of two numbers near 1.
    moments_df = daily_df.withColumn(
        "origin", F.first("day_mean").over(date_window)
    ).withColumns(
        {
            "offset": weighted_past_mean("day_mean - origin"),
            "square": weighted_past_mean("day_variance + pow(day_mean - origin, 2)"),
            "name": lookup_name(inputs.scaling.names),
        }
    )
    z_score = "(day_mean - past_mean) / past_stddev"
    return moments_df.selectExpr(
        "date_string",
        "feature_idx",
        "name",
        "day_mean",
        "origin + offset AS past_mean",
        "sqrt(abs(square - offset * offset)) AS past_stddev",
        f"if(past_stddev >= {MIN_DRIFT_STDDEV}, {z_score}, NULL) AS shift",
    )


def compute_covariance(inputs: ModelInputs) -> np.ndarray:
    """Compute the population covariance matrix of the scaled features in a single pass."""
    mean_vector = inputs.scaling.centre

    def scatter_matrix(x: np.ndarray) -> np.ndarray:
        centred = x - mean_vector
        return centred.T @ centred

    return inputs.mean(scatter_matrix).reshape(inputs.width, -1)


def compute_correlations(inputs: ModelInputs) -> DataFrame:
    """Compute the Pearson correlation of each feature pair; null if either feature is constant."""
    covariance = compute_covariance(inputs)
    names = inputs.scaling.names
    stddevs = np.sqrt(np.diag(covariance))
    stddev_products = np.outer(stddevs, stddevs)
    correlations = np.clip(
        covariance / np.where(stddev_products > 0, stddev_products, 1), -1, 1
    )
    rows = [
        {
            "idx_a": a,
            "idx_b": b,
            "name_a": names[a],
            "name_b": names[b],
            "correlation": correlations[a, b] if stddev_products[a, b] else None,
        }
        for a, b in zip(*np.triu_indices(inputs.width, 1))
    ]
    schema = "idx_a int, idx_b int, name_a string, name_b string, correlation double"
    return create_small_df(inputs.vectors.sparkSession, rows, schema)


def compute_principal_components(
    inputs: ModelInputs, num_components: int = 64
) -> DataFrame:
    """Return the top principal components and the PCA reconstruction loss at each rank.

    An autoencoder is worth its cost if it beats the ``residual_loss`` at its latent dimension.
    """
    covariance = compute_covariance(inputs)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(eigenvalues[::-1], 0)
    loadings = eigenvectors.T[::-1]
    residuals = np.maximum(np.trace(covariance) - np.cumsum(variances), 0)
    rows = [
        {
            "component": i + 1,
            "variance": variances[i],
            "residual_loss": residuals[i],
            "loadings": loadings[i],
        }
        for i in range(min(num_components, inputs.width))
    ]
    schema = (
        "component int, variance double, residual_loss double, loadings array<double>"
    )
    return create_small_df(inputs.vectors.sparkSession, rows, schema)
