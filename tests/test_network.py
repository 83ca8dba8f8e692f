"""Test network shapes, losses and gradients, and deterministic per-key noise generation."""

import numpy as np
import pytest

from tickloom.learning.network import Network, NetworkShape, kl_divergence
from tickloom.learning.noise import standard_normal


@pytest.mark.parametrize(
    ("features", "widths"), [(149, (128, 64)), (64, (64, 32)), (8, (8, 4)), (1, (1, 1))]
)
def test_layer_widths_are_derived_from_feature_count(features, widths):
    shape = NetworkShape.for_features(features)
    assert (shape.hidden, shape.latent) == widths


def test_standard_networks_have_expected_parameter_counts():
    assert [
        NetworkShape.for_features(149, variational).size
        for variational in (False, True)
    ] == [54_997, 63_253]


def test_losses_match_known_values():
    shape = NetworkShape.for_features(6, variational=True)
    x = np.full((1, 6), 0.5)
    assert Network(shape, np.zeros(shape.size)).loss(x) == pytest.approx(6 * 0.25)
    assert kl_divergence(np.ones(4), np.zeros(4)) == pytest.approx(4 * 0.5)


@pytest.mark.parametrize("variational", [False, True])
def test_gradient_matches_finite_differences(variational):
    rng = np.random.default_rng(0)
    shape = NetworkShape.for_features(6, variational)
    parameters = rng.uniform(-0.7, 0.7, shape.size)
    x = rng.uniform(-1, 1, (9, 6))
    noise = rng.standard_normal((9, shape.latent))

    def loss_at(offset):
        return Network(shape, parameters + offset).loss(x, noise).sum()

    loss, gradient = Network(shape, parameters).loss_and_gradient(x, noise)
    numerical_gradient = [
        (loss_at(step) - loss_at(-step)) / 2e-6 for step in 1e-6 * np.eye(shape.size)
    ]
    assert loss == pytest.approx(loss_at(0))
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_initial_network_reconstructs_feature_mean():
    mean = np.linspace(-1, 0.9, 20)
    network = Network.initial(NetworkShape.for_features(20), mean, seed=0)
    np.testing.assert_allclose(network.decode(network.encode(mean)), mean, atol=1e-5)


def test_noise_is_standard_normal_even_for_consecutive_keys():
    num_rows = 40_000
    noise = standard_normal(np.arange(-num_rows, num_rows).reshape(-1, 2), 16)
    std_error = 1 / np.sqrt(num_rows)
    assert np.abs(noise.mean(axis=0)).max() < 5 * std_error
    assert np.abs(np.cov(noise.T) - np.eye(16)).max() < 7 * std_error
    assert np.abs((np.abs(noise) <= 1).mean(axis=0) - 0.6827).max() < 3 * std_error
