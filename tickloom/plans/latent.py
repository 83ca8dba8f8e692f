"""Jobs that apply the networks in the ``model_weights`` table to the scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import diagnostics, feature_stats, inference
from tickloom.learning.history import find_similar_historical_buckets
from tickloom.learning.neighbors import nearest_other_symbol
from tickloom.learning.regimes import find_regimes
from tickloom.learning.scaling import FeatureScaler
from tickloom.plans.features import feature_vectors
from tickloom.plans.inputs import encode_by_day, load_scaled_features, load_network
from tickloom.runtime import new_output_path
from tickloom.sources.tables import read_table


def model_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and scale each minute's features to [-1, 1], and save the scaler for reuse."""
    inputs = load_scaled_features(spark, data_dir)
    inputs.scaling.save(spark, output or new_output_path(spark, "scaling"))
    return inputs.rows


def ae_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each minute as a latent vector with the saved autoencoder."""
    network = load_network(spark, data_dir, "ae")
    return inference.encode(load_scaled_features(spark, data_dir), network)


def ae_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row of ``latent_points`` into scaled features with the saved autoencoder."""
    points = read_table(spark, data_dir, "latent_points")
    return inference.decode(points, load_network(spark, data_dir, "ae")).drop("z")


def ae_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved autoencoder's reconstruction loss per minute, and the mean loss."""
    network = load_network(spark, data_dir, "ae")
    scored = inference.reconstruct(
        load_scaled_features(spark, data_dir), network, "loss"
    )
    return inference.with_mean_loss(scored)


def vae_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's latent mean and log variance with the saved variational autoencoder."""
    network = load_network(spark, data_dir, "vae")
    return inference.encode(load_scaled_features(spark, data_dir), network)


def vae_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw one reproducible sample per minute from the VAE encoder's distribution."""
    network = load_network(spark, data_dir, "vae")
    return inference.sample_states(load_scaled_features(spark, data_dir), network, seed)


def vae_loss(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each minute's sampled reconstruction error plus KL divergence from the prior."""
    network = load_network(spark, data_dir, "vae")
    scored = inference.variational_loss(
        load_scaled_features(spark, data_dir), network, seed
    )
    return inference.with_mean_loss(scored)


def vae_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row of ``latent_points`` with the VAE into features in their original units."""
    points = read_table(spark, data_dir, "latent_points")
    decoded = inference.decode(points, load_network(spark, data_dir, "vae"))
    scaler = FeatureScaler.fit(feature_vectors(spark, data_dir))
    return decoded.select("point_id", "valid", scaler.undo("y").alias("features"))


def reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's ten highest-loss minutes and the top contributing feature for each."""
    network = load_network(spark, data_dir, "ae")
    return diagnostics.find_highest_loss_buckets(
        load_scaled_features(spark, data_dir), network
    )


def reconstruction_error_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved autoencoder's reconstruction error per feature."""
    network = load_network(spark, data_dir, "ae")
    return diagnostics.compute_error_by_feature(
        load_scaled_features(spark, data_dir), network
    )


def latent_dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the saved VAE's latent dimensions to show which are informative."""
    network = load_network(spark, data_dir, "vae")
    return diagnostics.profile_latent_dimensions(
        load_scaled_features(spark, data_dir), network
    )


def generated_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between decoded ``latent_points`` and observed data."""
    points = read_table(spark, data_dir, "latent_points")
    decoded = inference.decode(points, load_network(spark, data_dir, "vae"))
    observed = load_scaled_features(spark, data_dir)
    return diagnostics.compare_distributions(observed, decoded.where("valid"))


def similar_past_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute of a symbol's latest day, find the three most similar in its own history."""
    network = load_network(spark, data_dir, "ae")
    return find_similar_historical_buckets(
        encode_by_day(load_scaled_features(spark, data_dir), network)
    )


def approx_latent_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minute's approximate nearest neighbor in latent space among other symbols."""
    return nearest_other_symbol(ae_encode(spark, data_dir))


def latent_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the per-minute latent vectors into eight regimes, and save the centroids."""
    network = load_network(spark, data_dir, "ae")
    inputs = load_scaled_features(spark, data_dir)
    regimes = find_regimes(inference.encode(inputs, network), rows=inputs.count)
    regimes.centres.coalesce(1).write.parquet(
        output or new_output_path(spark, "regimes")
    )
    return regimes.labels


def feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 64 principal components of the scaled features as a linear autoencoder baseline."""
    return feature_stats.compute_principal_components(
        load_scaled_features(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return feature_stats.compute_correlations(load_scaled_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each date's feature drift against all earlier dates to detect a stale model."""
    return feature_stats.compute_drift_by_date(load_scaled_features(spark, data_dir))
