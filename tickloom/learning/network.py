"""Per-batch autoencoder computations that run inside a task: outputs, losses and gradients.

The encoder is a tanh layer and a linear head; the decoder is two tanh layers. A variational
network (Kingma and Welling, 2014) has two heads, for the latent mean and log variance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """A network's layer widths and whether it is variational."""

    inputs: int
    hidden: int
    latent: int
    variational: bool = False

    @classmethod
    def for_features(
        cls, num_features: int, variational: bool = False, latent_dim: int | None = None
    ) -> NetworkShape:
        """Derive the layer widths from the number of features.

        The hidden width is the largest power of two up to ``num_features``. The latent width
        defaults to half of that.
        """
        hidden_dim = 1 << (num_features.bit_length() - 1)
        return cls(
            num_features, hidden_dim, latent_dim or max(1, hidden_dim // 2), variational
        )

    @property
    def heads(self) -> tuple[str, ...]:
        return ("z_mean", "z_log_var") if self.variational else ("enc_z",)

    @property
    def layers(self) -> dict[str, tuple[int, int]]:
        """Each layer's number of inputs and units."""
        return {
            "enc_hidden": (self.inputs, self.hidden),
            **dict.fromkeys(self.heads, (self.hidden, self.latent)),
            "dec_hidden": (self.latent, self.hidden),
            "dec_out": (self.hidden, self.inputs),
        }

    @property
    def size(self) -> int:
        """The total number of weights and biases."""
        return sum((inputs + 1) * units for inputs, units in self.layers.values())


def squared_error(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each row's reconstruction loss: the sum, not the mean, of its squared errors."""
    return np.square(x - y).sum(axis=-1)


def kl_divergence(z_mean: np.ndarray, z_log_var: np.ndarray) -> np.ndarray:
    """Return each row's Kullback-Leibler divergence from the standard normal prior."""
    return 0.5 * (np.square(z_mean) + np.expm1(z_log_var) - z_log_var).sum(axis=-1)


def reparameterize(
    z_mean: np.ndarray, z_log_var: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Sample a latent state from the encoder's distribution using standard normal ``noise``."""
    return z_mean + np.exp(z_log_var / 2) * noise


@dataclass(frozen=True, eq=False)
class Network:
    """An autoencoder whose parameters are one flat vector, which is easy to average and store."""

    shape: NetworkShape
    parameters: np.ndarray

    @classmethod
    def initial(cls, shape: NetworkShape, input_mean: np.ndarray, seed: int) -> Network:
        """Create a network with Glorot-uniform weights, biased to predict ``input_mean``.

        Most scaled features are close to -1, where tanh saturates. With zero biases, training would
        spend its first several hundred steps just learning the mean.
        """
        network = cls(shape, np.zeros(shape.size))
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers.values():
            weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(
                6 / sum(weights.shape)
            )
        network.layers["dec_out"][0][:] /= 10
        return network.recentred(np.zeros_like(input_mean), input_mean)

    def recentred(self, old_mean: np.ndarray, new_mean: np.ndarray) -> Network:
        """Return a copy with its biases adjusted for a shift in the input mean."""
        adjusted = replace(self, parameters=self.parameters.copy())
        weights, bias = adjusted.layers["enc_hidden"]
        bias -= (new_mean - old_mean) @ weights
        old_offset, new_offset = np.arctanh(
            np.clip([old_mean, new_mean], -1 + 1e-6, 1 - 1e-6)
        )
        _, bias = adjusted.layers["dec_out"]
        bias += new_offset - old_offset
        return adjusted

    def __reduce__(self) -> tuple:
        return type(self), (self.shape, self.parameters)

    @cached_property
    def layers(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights (inputs x units) and biases, as views of ``parameters``."""
        views, offset = {}, 0
        for name, (inputs, units) in self.shape.layers.items():
            params = self.parameters[offset : offset + (inputs + 1) * units].reshape(
                -1, units
            )
            views[name] = params[:-1], params[-1]
            offset += params.size
        return views

    def _dense(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        weights, bias = self.layers[layer]
        return inputs @ weights + bias

    def heads(self, x: np.ndarray) -> list[np.ndarray]:
        """Return the encoder outputs: ``[z]``, or ``[z_mean, z_log_var]`` if variational."""
        hidden = np.tanh(self._dense("enc_hidden", x))
        return [self._dense(head, hidden) for head in self.shape.heads]

    def encode(self, x: np.ndarray) -> np.ndarray:
        """The latent state; for a variational network, its mean."""
        return self.heads(x)[0]

    def decode(self, z: np.ndarray) -> np.ndarray:
        """Reconstruct the scaled features, between -1 and 1, from a latent state."""
        return np.tanh(self._dense("dec_out", np.tanh(self._dense("dec_hidden", z))))

    def loss(self, x: np.ndarray, noise: np.ndarray | float = 0.0) -> np.ndarray:
        """Each row's training loss. Only a variational network uses ``noise``."""
        heads = self.heads(x)
        if not self.shape.variational:
            return squared_error(x, self.decode(heads[0]))
        return squared_error(
            x, self.decode(reparameterize(*heads, noise))
        ) + kl_divergence(*heads)

    def loss_and_gradient(
        self, x: np.ndarray, noise: np.ndarray | float = 0.0
    ) -> tuple[float, np.ndarray]:
        """Return ``loss`` summed over the rows, and its gradient with respect to ``parameters``."""
        gradient = replace(self, parameters=np.empty_like(self.parameters))

        def store_gradient(layer: str, inputs: np.ndarray, delta: np.ndarray) -> None:
            d_weights, d_bias = gradient.layers[layer]
            np.matmul(inputs.T, delta, out=d_weights)
            delta.sum(axis=0, out=d_bias)

        def backprop(layer: str, inputs: np.ndarray, delta: np.ndarray) -> np.ndarray:
            store_gradient(layer, inputs, delta)
            return delta @ self.layers[layer][0].T

        encoded = np.tanh(self._dense("enc_hidden", x))
        heads = [self._dense(head, encoded) for head in self.shape.heads]
        z = reparameterize(*heads, noise) if self.shape.variational else heads[0]
        decoded = np.tanh(self._dense("dec_hidden", z))
        y = np.tanh(self._dense("dec_out", decoded))
        loss = squared_error(x, y).sum()

        d_decoded = backprop("dec_out", decoded, 2 * (y - x) * (1 - y * y))
        d_z = backprop("dec_hidden", z, d_decoded * (1 - decoded * decoded))
        d_heads = [d_z]
        if self.shape.variational:
            z_mean, z_log_var = heads
            loss += kl_divergence(z_mean, z_log_var).sum()
            d_heads = [d_z + z_mean, (d_z * (z - z_mean) + np.expm1(z_log_var)) / 2]
        d_encoded = sum(
            backprop(head, encoded, d) for head, d in zip(self.shape.heads, d_heads)
        )
        store_gradient("enc_hidden", x, d_encoded * (1 - encoded * encoded))
        return float(loss), gradient.parameters
