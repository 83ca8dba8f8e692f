"""Model persistence, and training that resumes from checkpoints.

A saved model is one Parquet row that holds the network and its optimiser state, as raw doubles, the
scaler with the feature order, and the feature and training settings, so that they are always loaded
together. Networks can also be imported and exported as a human-readable weights table with one
row per unit.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.learning.inference import reconstruct, sample_prior
from tickloom.learning.matrices import MatrixBlocks
from tickloom.learning.network import Network, NetworkShape
from tickloom.learning.scaling import (
    RANGES_COLUMN_DDL,
    ModelInputs,
    ScaledVectors,
    FeatureScaler,
)
from tickloom.learning.training import (
    DEFAULT_SCHEDULE,
    Schedule,
    Scores,
    Trainer,
    evaluate,
    exact_step,
    fit_autoencoder,
)
from tickloom.runtime import get_parallelism, create_small_df
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.files import matching_paths, read_existing

SHAPE_TYPE = "struct<inputs: int, hidden: int, latent: int, variational: boolean>"
MODEL_SCHEMA = (
    f"shape {SHAPE_TYPE}, rate double, state binary,"
    f" settings string, training string, {RANGES_COLUMN_DDL}"
)
WEIGHTS_SCHEMA = "layer string, unit_idx int, bias double, weights array<double>"


def get_feature_settings_key(spec: FeatureSpec, session: TradingSession) -> str:
    """Return a key for the settings that determine features: venue, definitions, hours and step."""
    return f"{spec.name}/{session.name}"


STANDARD_SETTINGS_KEY = get_feature_settings_key(STANDARD_FEATURES, REGULAR_SESSION)


@dataclass(frozen=True)
class Model:
    """A trained network, its input scaler, and its key from ``get_feature_settings_key``.

    ``training`` holds the hyperparameters from the ``Schedule`` it was trained with.
    """

    trainer: Trainer
    scaling: FeatureScaler
    settings: str = STANDARD_SETTINGS_KEY
    training: dict[str, float] = field(default_factory=dict)

    @property
    def network(self) -> Network:
        return self.trainer.network

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        spec: FeatureSpec = STANDARD_FEATURES,
        variational: bool = False,
        schedule: Schedule = DEFAULT_SCHEDULE,
        session: TradingSession = REGULAR_SESSION,
    ) -> tuple[Model, Scores]:
        """Scale feature vectors built with ``spec`` and ``session``, and train an autoencoder."""
        inputs = ModelInputs.fit(vectors, spec)
        blocks = schedule.blocks_of(inputs)
        mean_vector = inputs.scaling.centre
        trainer, scores = fit_autoencoder(blocks, mean_vector, variational, schedule)
        settings_key = get_feature_settings_key(spec, session)
        return cls(trainer, inputs.scaling, settings_key, asdict(schedule)), scores

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with the latent vector ``z`` and the reconstruction ``loss``."""
        return reconstruct(
            ScaledVectors(vectors, self.scaling), self.network, "z", "loss"
        )

    def check_features(
        self, spec: FeatureSpec, session: TradingSession = REGULAR_SESSION
    ) -> None:
        """Raise if the feature names, order, venue, hours or step differ from those in training."""
        if (settings_key := get_feature_settings_key(spec, session)) != self.settings:
            raise ValueError(
                f"trained on different features: {self.settings}, not {settings_key}"
            )

    def generate(
        self, spark: SparkSession, num_samples: int, seed: int = 0
    ) -> DataFrame:
        """Sample standard normal latent vectors ``z``, and decode them into unscaled ``features``.

        Raises ``ValueError`` for a non-variational model, which has no such prior.
        """
        sample_ids_df = spark.range(
            num_samples, numPartitions=get_parallelism(spark)
        ).toDF("sample_idx")
        decoded_df = sample_prior(sample_ids_df, self.network, seed)
        return decoded_df.select(
            "sample_idx", "z", self.scaling.undo("y").alias("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        row = {
            "shape": asdict(self.network.shape),
            "rate": self.trainer.rate,
            "state": self.trainer.state().tobytes(),
            "settings": self.settings,
            "training": json.dumps(self.training),
            "ranges": self.scaling.ranges,
        }
        create_small_df(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, symbol: str | None = None) -> Model:
        """Load a saved model, or the model for ``symbol`` from a table of per-symbol models."""
        models_df = read_existing(spark, f"symbol string, {MODEL_SCHEMA}", path)
        rows = models_df.where(F.col("symbol").eqNullSafe(symbol)).take(2)
        if len(rows) != 1:
            raise ValueError(
                f"{path} does not hold exactly one model for symbol {symbol}"
            )
        (row,) = rows
        shape = NetworkShape(**row["shape"].asDict())
        initial_trainer = Trainer.start(
            Network(shape, np.zeros(shape.size)), row["rate"]
        )
        scaling = FeatureScaler(
            [feature_range.asDict() for feature_range in row["ranges"]]
        )
        trainer = initial_trainer.with_state(np.frombuffer(row["state"]))
        return cls(
            trainer, scaling, row["settings"], json.loads(row["training"] or "{}")
        )


def network_to_table(spark: SparkSession, network: Network) -> DataFrame:
    """Return one row per layer and unit, with the unit's bias and input weights."""
    rows = [
        {
            "layer": layer,
            "unit_idx": unit,
            "bias": biases[unit],
            "weights": weights[:, unit],
        }
        for layer, (weights, biases) in network.layers.items()
        for unit in range(len(biases))
    ]
    return create_small_df(spark, rows, WEIGHTS_SCHEMA)


def network_from_table(weights_df: DataFrame, model_name: str) -> Network:
    """Build the network ``model_name`` from a weights table, whose rows may be in any order."""
    units = (
        weights_df.where(F.col("model_name") == model_name)
        .toArrow()
        .sort_by("unit_idx")
    )
    layer_names = set(units["layer"].to_pylist())
    layers = {name: units.filter(pc.field("layer") == name) for name in layer_names}
    try:
        input_dim = len(layers["dec_out"])
        hidden_dim = len(layers["enc_hidden"])
        latent_dim = len(layers["dec_hidden"]["weights"][0])
        shape = NetworkShape(
            input_dim, hidden_dim, latent_dim, variational="z_log_var" in layers
        )
        network = Network(shape, np.zeros(shape.size))
        for name, (weights, biases) in network.layers.items():
            loaded_weights = np.array(
                layers[name]["weights"].to_pylist(), dtype=float
            ).T
            if loaded_weights.shape != weights.shape:
                raise ValueError(
                    f"layer {name} has shape {loaded_weights.shape}, not {weights.shape}"
                )
            weights[:], biases[:] = loaded_weights, layers[name]["bias"]
    except KeyError as missing_layer:
        raise ValueError(f"model {model_name!r} has no layer {missing_layer}") from None
    return network


def load_latest_checkpoint(spark: SparkSession, checkpoint_dir: str) -> Model | None:
    """Load the fully written checkpoint with the highest step, or return ``None`` if none exist."""
    success_markers = matching_paths(spark, checkpoint_dir, "step-*/_SUCCESS")
    if not success_markers:
        return None
    latest_marker = max(
        success_markers, key=lambda path: int(re.findall(r"step-(\d+)-", path)[-1])
    )
    return Model.load(spark, latest_marker.removesuffix("/_SUCCESS"))


def train_with_checkpoints(
    blocks: MatrixBlocks,
    checkpoint_dir: str,
    total_steps: int,
    start: Model | None = None,
    save_interval: int = 5,
) -> dict[int, float]:
    """Run full-batch Adam up to ``total_steps``, checkpointing every ``save_interval`` steps.

    Resumes from the latest checkpoint in ``checkpoint_dir``, and uses ``start`` only if there is
    none. Returns the mean losses from this run, keyed by the number of completed steps.
    """
    spark = blocks.frame.sparkSession
    model = load_latest_checkpoint(spark, checkpoint_dir) or start
    if model is None:
        raise ValueError(
            f"{checkpoint_dir} holds no checkpoint, and no starting model was given"
        )
    trainer, losses = model.trainer, {}
    for step in range(trainer.step, total_steps):
        losses[step], trainer = exact_step(blocks, trainer)
        if trainer.step % save_interval == 0 or trainer.step == total_steps:
            path = f"{checkpoint_dir}/step-{trainer.step}-{uuid.uuid4().hex}"
            replace(model, trainer=trainer).save(spark, path)
    losses[trainer.step] = evaluate(
        blocks, [trainer.network], model.scaling.centre, None
    ).losses[0]
    return losses
