"""Train directly from a feature store with standard mini-batch Adam.

Each batch is a subset of the session's buckets, across all symbols and days, and takes one step on
its exact mean gradient. A batch spans as many blocks as its rows need, so a step uses the whole
cluster, and the losses match single-machine training. This costs one Spark job per step, whereas
``Model.fit`` takes many steps per job.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from tickloom.catalog import FeatureSpec
from tickloom.learning.inference import validate_input_width
from tickloom.learning.matrices import MatrixBlocks
from tickloom.learning.models import Model, get_feature_settings_key
from tickloom.learning.network import Network, NetworkShape
from tickloom.learning.scaling import ModelInputs
from tickloom.learning.training import LEARNING_RATE, Trainer, evaluate, exact_step
from tickloom.operators.layouts import feature_vectors
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.feature_store import FeatureStore
from tickloom.sources.tables import Names


@dataclass(frozen=True)
class BatchSchedule:
    """A schedule of ``epochs`` epochs, each of ``batches`` Adam steps at learning rate ``rate``.

    ``seed`` is the random seed for the variational noise.
    """

    rate: float = LEARNING_RATE
    batches: int = 8
    epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rate <= 0 or self.batches < 1 or self.epochs < 0:
            raise ValueError(
                "rate and batches must be positive, and epochs not negative"
            )


@dataclass(frozen=True)
class StoredDataset:
    """A feature store dataset, loaded and scaled once for reuse across fits.

    After ``packed_for``, ``blocks`` holds the rows grouped by bucket index modulo ``waves``.
    """

    inputs: ModelInputs
    spec: FeatureSpec
    session: TradingSession
    blocks: MatrixBlocks | None = None
    waves: int = 1

    @classmethod
    def load(
        cls,
        store: FeatureStore,
        dataset: str,
        session: TradingSession = REGULAR_SESSION,
        symbols: Names = None,
    ) -> StoredDataset:
        """Load every listed day. Raise ``MissingDaysError`` if either feature family lacks one."""
        vectors = feature_vectors(
            store.load(dataset, session, symbols), store.full_spec
        )
        return cls(ModelInputs.fit(vectors, store.full_spec), store.full_spec, session)

    def new_network(self, variational: bool = False, seed: int = 0) -> Network:
        """Create an untrained network sized for this dataset's features."""
        shape = NetworkShape.for_features(self.inputs.width, variational)
        return Network.initial(shape, self.inputs.scaling.centre, seed)

    def packed_for(self, schedules: Iterable[BatchSchedule]) -> StoredDataset:
        """Shuffle the rows once, into blocks from which all ``schedules`` can form batches."""
        waves = math.lcm(*(schedule.batches for schedule in schedules))
        if self.blocks and self.waves % waves == 0:
            return self
        non_empty_waves = min(waves, self.session.last_index + 1)
        blocks = self.inputs.shuffled(
            non_empty_waves, wave=self.session.index("timed") % non_empty_waves
        )
        return replace(self, blocks=blocks, waves=waves)

    def fit(
        self, network: Network, schedule: BatchSchedule
    ) -> tuple[Model, list[float]]:
        """Train from ``network`` and return the model and its noise-free mean loss per epoch.

        The first loss is measured before training. A bucket's batch is its index in the session
        modulo ``batches``, and each epoch processes the batches in ascending order. Raise
        ``ValueError`` if there are more batches than the session has buckets.
        """
        validate_input_width(network, self.inputs.width)
        blocks = self.packed_for([schedule]).blocks
        scaler = self.inputs.scaling
        batches = blocks.merged_waves(schedule.batches)
        if len(batches) < schedule.batches:
            raise ValueError(
                f"the session has too few buckets for {schedule.batches} batches"
            )

        def compute_mean_loss(trainer: Trainer) -> float:
            return evaluate(blocks, [trainer.network], scaler.centre, seed=None).losses[
                0
            ]

        trainer = Trainer.start(network, schedule.rate)
        losses = [compute_mean_loss(trainer)]
        for _ in range(schedule.epochs):
            for batch in batches:
                _, trainer = exact_step(batch, trainer, schedule.seed)
            losses.append(compute_mean_loss(trainer))
        settings = get_feature_settings_key(self.spec, self.session)
        return Model(trainer, scaler, settings, asdict(schedule)), losses
