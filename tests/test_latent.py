"""Test latent-state jobs with random or non-unique results using brute force and invariants."""

from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows, sort_by_exact_columns, column_to_matrix
from tests.markets import exchange_timestamp
from tests.shuffles import shuffles
from tickloom.learning import history, inference, regimes
from tickloom.learning.matrices import MatrixBlocks
from tickloom.learning.network import Network, NetworkShape
from tickloom.learning.regimes import find_regimes
from tickloom.learning.scaling import ScaledVectors
from tickloom.plans import latent as jobs
from tickloom.plans.inputs import load_network
from tickloom.runtime import create_small_df


@pytest.fixture(scope="module")
def x(inputs):
    return column_to_matrix(sort_by_exact_columns(inputs.rows)["x"])


@pytest.fixture(scope="module")
def z(spark, market, x):
    return load_network(spark, market, "ae").encode(x)


@pytest.fixture(scope="module")
def vae(spark, market):
    return load_network(spark, market, "vae")


def create_states_df(spark, states_by_symbol):
    """Create a DataFrame of latent states from one matrix per symbol."""
    rows = [
        {"symbol": symbol, "date_string": "2019-02-04", "timed": time, "z": state}
        for symbol, states in states_by_symbol.items()
        for minute, state in enumerate(states)
        for time in [exchange_timestamp("09:30") + timedelta(minutes=minute)]
    ]
    schema = "symbol string, date_string string, timed timestamp, z array<double>"
    return create_small_df(spark, rows, schema)


def test_samples_are_independent_normal_draws(spark, market, x, vae):
    samples = sort_by_exact_columns(jobs.vae_sample(spark, market))
    noise, (mean, log_var), std_error = (
        column_to_matrix(samples["noise"]),
        vae.heads(x),
        1 / np.sqrt(len(x)),
    )
    np.testing.assert_allclose(
        column_to_matrix(samples["z"]), mean + np.exp(log_var / 2) * noise, atol=1e-9
    )
    assert len(np.unique(noise, axis=0)) == len(x)
    assert np.abs(noise.mean(axis=0)).max() < 6 * std_error
    assert np.abs(noise.var(axis=0) - 1).max() < 9 * std_error
    assert np.abs(np.corrcoef(noise.T) - np.eye(64)).max() < 7 * std_error


def test_sample_depends_only_on_key_and_seed(inputs, vae):
    subset = ScaledVectors(
        inputs.vectors.where("symbol = 'AAA'").repartition(3), inputs.scaling
    )
    expected_df = inference.sample_states(inputs, vae).where("symbol = 'AAA'")
    assert_same_rows(inference.sample_states(subset, vae), expected_df)
    assert inference.sample_states(subset, vae, seed=1).intersect(expected_df).isEmpty()


def test_vae_loss_matches_returned_latent_state(spark, market, x, vae):
    losses = sort_by_exact_columns(jobs.vae_loss(spark, market))
    mean, log_var = vae.heads(x)
    kl = -0.5 * (1 + log_var - mean**2 - np.exp(log_var)).sum(axis=1)
    reconstruction = np.square(x - vae.decode(column_to_matrix(losses["z"]))).sum(
        axis=1
    )
    np.testing.assert_allclose(losses["kl"], kl)
    np.testing.assert_allclose(losses["reconstruction"], reconstruction)
    np.testing.assert_allclose(losses["loss"], kl + reconstruction)
    np.testing.assert_allclose(losses["mean_loss"], (kl + reconstruction).mean())


def test_rejects_incompatible_network(spark, market, inputs):
    with pytest.raises(ValueError, match="takes 21 features, not 149"):
        inference.encode(
            inputs, Network.initial(NetworkShape.for_features(21), np.zeros(21), seed=0)
        )
    with pytest.raises(ValueError, match="only a variational network"):
        inference.sample_states(inputs, load_network(spark, market, "ae"))


def test_principal_components_are_covariance_eigenvectors(spark, market, x):
    actual = sort_by_exact_columns(jobs.feature_pca(spark, market))
    covariance = np.cov(x.T, bias=True)
    variances = np.linalg.eigvalsh(covariance)[::-1][:64]
    loadings = column_to_matrix(actual["loadings"])
    np.testing.assert_allclose(actual["variance"], variances, atol=1e-9)
    residuals = covariance.trace() - variances.cumsum()
    np.testing.assert_allclose(actual["residual_loss"], residuals, atol=1e-9)
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(64), atol=1e-9)
    np.testing.assert_allclose(
        loadings @ covariance, variances[:, None] * loadings, atol=1e-9
    )


def assert_approx_nearest_neighbors(matches, z):
    matches = sort_by_exact_columns(matches).to_pandas()
    index_by_key = {key: i for i, key in enumerate(zip(matches.symbol, matches.timed))}
    match_indices = [
        index_by_key[key] for key in zip(matches.match_symbol, matches.match_timed)
    ]
    assert len(matches) == len(z) and (matches.symbol != matches.match_symbol).all()
    np.testing.assert_allclose(
        matches.distance, np.linalg.norm(z - z[match_indices], axis=1), atol=1e-6
    )
    symbols = matches.symbol.factorize()[0]
    squared_norms = np.square(z).sum(axis=1)
    squared_distances = squared_norms[:, None] + squared_norms - 2 * z @ z.T
    min_distances = np.sqrt(
        np.where(symbols[:, None] == symbols, np.inf, squared_distances)
        .min(axis=1)
        .clip(0)
    )
    assert (matches.distance <= 1.25 * min_distances + 1e-6).mean() >= 0.9


def test_approx_nearest_neighbors_are_within_tolerance(spark, market, z):
    assert_approx_nearest_neighbors(jobs.approx_latent_neighbor(spark, market), z)


def test_regime_clustering_converges(spark, market, z, tmp_path):
    labels = sort_by_exact_columns(
        jobs.latent_regimes(spark, market, str(tmp_path / "centres"))
    )
    symbols = np.array(labels["symbol"])
    regime_ids = np.array(labels["regime"])
    means = {symbol: z[symbols == symbol].mean(axis=0) for symbol in set(symbols)}
    points = z - np.array([means[symbol] for symbol in symbols])
    centroids = np.array(
        [points[regime_ids == regime_id].mean(axis=0) for regime_id in range(8)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    cluster_sizes = np.bincount(regime_ids).tolist()
    assert len(cluster_sizes) == 8 and cluster_sizes == sorted(
        cluster_sizes, reverse=True
    )
    assert (squared_distances.argmin(axis=1) == regime_ids).mean() >= 0.98
    np.testing.assert_allclose(
        labels["distance2"], squared_distances[np.arange(len(z)), regime_ids], atol=1e-6
    )
    np.testing.assert_allclose(
        labels["total_distance2"], np.square(points).sum(axis=1), atol=1e-9
    )
    stored_centroids = sort_by_exact_columns(
        spark.read.parquet(str(tmp_path / "centres"))
    )
    np.testing.assert_allclose(
        column_to_matrix(stored_centroids["centre"]), centroids, atol=1e-8
    )


def test_regime_count_is_capped_by_distinct_points(spark):
    states_by_symbol = {"A": np.repeat(np.eye(3), [5, 3, 1], axis=0)}
    labels = sort_by_exact_columns(
        find_regimes(create_states_df(spark, states_by_symbol)).labels
    )
    assert labels["regime"].to_pylist() == [0] * 5 + [1] * 3 + [2]


def test_rare_points_get_separate_regimes_in_skewed_data(spark):
    points = np.outer([0, 0.01, 0.02, 0.1, 0.2, 1, 2, 10, 100], np.ones(3))
    states_by_symbol = {"A": np.repeat(points, [300] + [1] * 8, axis=0)}
    assert (
        find_regimes(create_states_df(spark, states_by_symbol))
        .labels.select("regime")
        .distinct()
        .count()
        == 8
    )


@pytest.fixture(scope="module")
def wandering_days(spark):
    """Synthetic days of AR(1) states with coefficient 0.8 around a per-symbol mean."""
    series = np.random.default_rng(0).normal(size=(30, 200, 4))
    for step in range(1, 200):
        series[:, step] += 0.8 * series[:, step - 1]
    states_by_symbol = {f"S{i:02}": states + 10 * i for i, states in enumerate(series)}
    return MatrixBlocks.by_day(
        create_states_df(spark, states_by_symbol), "z", 4
    ), np.array(list(states_by_symbol.values()))


def test_regime_clustering_runs_few_spark_jobs(spark):
    rng = np.random.default_rng(3)
    sc = spark.sparkContext
    states_df = create_states_df(
        spark, {symbol: rng.normal(size=(3000, 6)) for symbol in "AB"}
    )
    sc.setLocalProperty("spark.jobGroup.id", "regimes")
    try:
        result = find_regimes(states_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.centres.count() == 8
    assert len(sc.statusTracker().getJobIdsForGroup("regimes")) < 25


def test_points_missing_from_sample_get_separate_regimes(spark, monkeypatch):
    monkeypatch.setattr(regimes, "SAMPLE_ROWS", 20)
    states_by_symbol = {"A": np.repeat(np.eye(3), [997, 2, 1], axis=0)}
    labels = sort_by_exact_columns(
        find_regimes(create_states_df(spark, states_by_symbol)).labels
    )
    assert labels["regime"].to_pylist() == [0] * 997 + [1] * 2 + [2]


@pytest.mark.parametrize("group_days", [4, 32])
def test_history_search_shuffles_each_prior_day_once(spark, monkeypatch, group_days):
    monkeypatch.setattr(history, "GROUP_DAYS", group_days)
    z = np.random.default_rng(4).normal(size=(9, 20, 256))
    minute_expr = (
        f"(unix_seconds(timed) - {int(exchange_timestamp('09:30').timestamp())}) DIV 60"
    )
    states_df = create_states_df(spark, {"A": np.vstack(z)}).selectExpr(
        "symbol",
        f"concat('2019-02-1', {minute_expr} DIV 20) AS date_string",
        "timed",
        "z",
    )
    daily_blocks = MatrixBlocks.by_day(states_df, "z", 256)
    with shuffles(spark) as shuffle_metrics:
        actual = sort_by_exact_columns(
            history.find_similar_historical_buckets(daily_blocks)
        )
    squared_distances = np.square(z[-1][:, None] - np.vstack(z[:-1])).sum(axis=2)
    np.testing.assert_allclose(
        actual["distance2"], np.sort(squared_distances)[:, :3].ravel()
    )
    assert shuffle_metrics.size < 1.5 * z.nbytes
