"""Network inference on batch or streaming DataFrames. Unused columns are passed through.

Feature vectors are scaled in the same task that runs the network, at negligible cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.learning.matrices import MatrixBlocks, map_matrices
from tickloom.learning.network import (
    Network,
    kl_divergence,
    reparameterize,
    squared_error,
)
from tickloom.learning.noise import noise_key, standard_normal
from tickloom.learning.scaling import ScaledVectors, FeatureScaler
from tickloom.runtime import checkpoint
from tickloom.sources.schemas import BUCKET_KEY

Outputs = dict[str, np.ndarray]

_SCALAR_OUTPUT_TYPES = {"worst_idx": "int"} | dict.fromkeys(
    ("loss", "baseline_loss", "kl", "reconstruction", "worst_error"), "double"
)


def _build_output_schema(*output_cols: str) -> str:
    return ", ".join(
        f"{name} {_SCALAR_OUTPUT_TYPES.get(name, 'array<double>')}"
        for name in output_cols
    )


def validate_input_width(network: Network, num_features: int) -> None:
    """Raise ``ValueError`` if the network expects a different number of features."""
    if network.shape.inputs != num_features:
        raise ValueError(
            f"the model takes {network.shape.inputs} features, not {num_features}"
        )


def _require_variational(network: Network) -> None:
    if not network.shape.variational:
        raise ValueError("only a variational network has a distribution to draw from")


def _run_inference(
    inputs: ScaledVectors,
    network: Network,
    compute: Callable[..., Outputs],
    output_cols: Sequence[str],
    seed: int | None = None,
) -> DataFrame:
    """Replace ``features`` with ``compute`` of the scaled rows, passing noise too if seeded."""
    validate_input_width(network, inputs.width)
    df = inputs.vectors
    scaling = inputs.scaling
    input_cols = ["features"]
    if seed is not None:
        _require_variational(network)
        df = df.withColumn("key", noise_key(seed, *BUCKET_KEY))
        input_cols = ["features", "key"]

    def scale_and_compute(features: np.ndarray, *keys: np.ndarray) -> Outputs:
        noise = [standard_normal(key, network.shape.latent) for key in keys]
        return compute(scaling.apply_to(features), *noise)

    return map_matrices(
        df, input_cols, scale_and_compute, _build_output_schema(*output_cols)
    )


def encode(inputs: ScaledVectors, network: Network) -> DataFrame:
    """Each row's ``z``, or for a variational network its ``z_mean`` and ``z_log_var``."""
    output_cols = network.shape.heads if network.shape.variational else ("z",)
    return _run_inference(
        inputs, network, lambda x: dict(zip(output_cols, network.heads(x))), output_cols
    )


def encode_days(
    days: MatrixBlocks, scaling: FeatureScaler, network: Network
) -> MatrixBlocks:
    """Encode daily feature blocks into daily blocks of latent vectors, without a shuffle."""
    validate_input_width(network, days.width)
    return days.derive(
        lambda day: network.encode(scaling.apply_to(day)), network.shape.latent
    )


def decode(latent_df: DataFrame, network: Network) -> DataFrame:
    """Decode ``z`` into scaled features ``y``, and flag whether ``z`` was ``valid``.

    A ``z`` that is null, has a null element or has the wrong length gives a null ``y``.
    """
    latent_dim = network.shape.latent
    is_valid = F.expr(
        f"coalesce(size(z) = {latent_dim} AND forall(z, value -> value IS NOT NULL), false)"
    )
    z_or_zeros = F.expr(f"if(valid, z, array_repeat(0D, {latent_dim}))")
    validated_df = latent_df.withColumn("valid", is_valid).withColumn(
        "state", z_or_zeros
    )
    decoded_df = map_matrices(
        validated_df,
        ["state"],
        lambda z: {"y": network.decode(z)},
        _build_output_schema("y"),
    )
    return decoded_df.withColumn("y", F.expr("if(valid, y, NULL)"))


def reconstruct(
    inputs: ScaledVectors, network: Network, *output_cols: str
) -> DataFrame:
    """Encode and decode each row, and return the requested ``output_cols``.

    Choose from the latent vector ``z``, the reconstruction ``y``, its ``loss``, the
    ``baseline_loss`` of predicting the mean vector, and the worst feature's index and squared
    error, ``worst_idx`` and ``worst_error``. Only the requested columns are serialized.
    """
    mean_vector = inputs.scaling.centre

    def compute(x: np.ndarray) -> Outputs:
        z = network.encode(x)
        y = network.decode(z)
        errors = np.square(x - y)
        return {
            "z": z,
            "y": y,
            "loss": errors.sum(axis=1),
            "baseline_loss": squared_error(x, mean_vector),
            "worst_idx": errors.argmax(axis=1).astype(np.int32),
            "worst_error": errors.max(axis=1),
        }

    return _run_inference(inputs, network, compute, output_cols)


def sample_states(inputs: ScaledVectors, network: Network, seed: int = 0) -> DataFrame:
    """Sample ``z`` for each row from a variational encoder, and include the ``noise`` used."""

    def compute(x: np.ndarray, noise: np.ndarray) -> Outputs:
        return {"noise": noise, "z": reparameterize(*network.heads(x), noise)}

    return _run_inference(inputs, network, compute, ("noise", "z"), seed)


def variational_loss(
    inputs: ScaledVectors, network: Network, seed: int = 0
) -> DataFrame:
    """Sample ``z`` as in ``sample_states``, and compute ``loss = kl + reconstruction`` per row."""

    def compute(x: np.ndarray, noise: np.ndarray) -> Outputs:
        heads = network.heads(x)
        z = reparameterize(*heads, noise)
        kl = kl_divergence(*heads)
        error = squared_error(x, network.decode(z))
        return {"z": z, "kl": kl, "reconstruction": error, "loss": kl + error}

    return _run_inference(
        inputs, network, compute, ("z", "kl", "reconstruction", "loss"), seed
    )


def sample_prior(df: DataFrame, network: Network, seed: int = 0) -> DataFrame:
    """Sample a standard normal ``z`` for each distinct row of ``df``, and decode it into ``y``."""
    _require_variational(network)

    def compute(keys: np.ndarray) -> Outputs:
        z = standard_normal(keys, network.shape.latent)
        return {"z": z, "y": network.decode(z)}

    keyed_df = df.withColumn("key", noise_key(seed, *df.columns))
    return map_matrices(keyed_df, ["key"], compute, _build_output_schema("z", "y"))


def with_mean_loss(scored_df: DataFrame) -> DataFrame:
    """Add ``mean_loss``, the mean ``loss`` over all rows, checkpointing to avoid rescoring."""
    scored_df = checkpoint(scored_df)
    mean_loss = scored_df.agg(F.avg("loss")).first()[0]
    return scored_df.withColumn("mean_loss", F.lit(mean_loss).cast("double"))
