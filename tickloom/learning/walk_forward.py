"""Walk-forward encoding without look-ahead bias: each date uses a model trained on earlier dates.

Work shared between dates is done once. The first pass computes per-date statistics, which are
merged cumulatively to get each date's scaler. The second packs the unscaled vectors into
single-date shards in date order, so every training window is a prefix of the shards. Each network
is warm-started from the previous one, so it needs only a few epochs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.learning.inference import reconstruct
from tickloom.learning.matrices import MatrixBlocks, extend_schema, assign_random_split
from tickloom.learning.models import Model, get_feature_settings_key
from tickloom.learning.scaling import (
    ScaledVectors,
    FeatureScaler,
    compute_cumulative_ranges,
)
from tickloom.learning.training import (
    DEFAULT_SCHEDULE,
    Schedule,
    Trainer,
    fit_autoencoder,
    refit_autoencoder,
)
from tickloom.runtime import new_output_path, create_small_df
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.files import read_existing, write_and_read, write_clustered
from tickloom.sources.schemas import BUCKET_KEY

_STATE_SCHEMA = "train_rows bigint, z array<double>, loss double, baseline_loss double"


def walk_forward(
    vectors: DataFrame,
    models_path: str,
    states_path: str,
    spec: FeatureSpec = STANDARD_FEATURES,
    session: TradingSession = REGULAR_SESSION,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compute the latent state ``z`` and ``loss`` of each bucket for every date after the first.

    Each date's scaler and network are fitted on the ``train_rows`` rows from all earlier dates and
    saved under ``<models_path>/<date>``. The encoded rows are then added to the table at
    ``states_path``, which is read back and returned. ``baseline_loss`` is the loss from predicting
    the mean of the training rows.
    """
    spark = vectors.sparkSession
    settings = get_feature_settings_key(spec, session)
    vectors = vectors.select(*BUCKET_KEY, "features")
    stored = write_and_read(vectors, new_output_path(spark, "vectors"), clustered=True)
    schema = extend_schema(stored, BUCKET_KEY, _STATE_SCHEMA)
    cumulative = (
        compute_cumulative_ranges(stored, spec).toArrow().sort_by("date_string")
    )
    dates = cumulative["date_string"].to_pylist()
    train_rows = cumulative["rows"].to_pylist()
    if len(dates) < 2:
        return create_small_df(spark, [], schema.toDDL())

    shard_ends = np.cumsum(
        [schedule.shards_for(n) for n in np.diff(train_rows, prepend=0)]
    ).tolist()
    blocks = _pack_dates(stored, dates[:-1], shard_ends[:-1], spec, schedule)
    model = None
    for prev_idx, day in enumerate(dates[1:]):
        scaling = FeatureScaler(cumulative["ranges"][prev_idx].as_py())
        trainer = _fit(
            blocks.first_shards(shard_ends[prev_idx]), scaling, model, schedule
        )
        Model(trainer, scaling, settings, asdict(schedule)).save(
            spark, f"{models_path}/{day}"
        )

        model = Model.load(spark, f"{models_path}/{day}")
        inputs = ScaledVectors(stored.where(F.col("date_string") == day), model.scaling)
        encoded = reconstruct(inputs, model.network, "z", "loss", "baseline_loss")
        states = encoded.withColumn(
            "train_rows", F.lit(train_rows[prev_idx]).cast("long")
        )
        write_clustered(states, states_path, append=prev_idx > 0, gathered=True)
    return read_existing(spark, schema, states_path).select(schema.names)


def _pack_dates(
    vectors: DataFrame,
    dates: Sequence[str],
    shard_ends: Sequence[int],
    spec: FeatureSpec,
    schedule: Schedule,
) -> MatrixBlocks:
    """Pack the unscaled vectors of ``dates`` into a contiguous shard range per date."""
    shard_ranges = [
        {"date_string": day, "first": start, "shards": end - start}
        for day, (start, end) in zip(dates, pairwise([0, *shard_ends]), strict=True)
    ]
    schema = "date_string string, first int, shards int"
    shard_lookup = F.broadcast(
        create_small_df(vectors.sparkSession, shard_ranges, schema)
    )
    wave = assign_random_split("wave", schedule.waves)
    shard = F.col("first") + assign_random_split("shard", F.col("shards"))
    joined = vectors.join(shard_lookup, "date_string")
    return MatrixBlocks.dealt(joined, len(spec.features), wave, shard, shard_ends[-1])


def _fit(
    unscaled: MatrixBlocks,
    scaling: FeatureScaler,
    previous: Model | None,
    schedule: Schedule,
) -> Trainer:
    train_blocks = replace(unscaled, view=scaling.apply_to)
    if previous is None:
        return fit_autoencoder(train_blocks, scaling.centre, schedule=schedule)[0]
    network = previous.network.recentred(previous.scaling.centre, scaling.centre)
    return refit_autoencoder(train_blocks, scaling.centre, network, schedule)[0]
