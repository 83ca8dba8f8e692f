"""Train one autoencoder per symbol, each with its own scaler, all in the same Spark jobs.

Models are rows of a DataFrame and are never collected to the driver. A symbol's rows are hashed
into shards of bounded size, which are trained independently and averaged after each epoch, as in
``tickloom.learning.training``. A single-shard symbol needs no averaging and runs all its epochs in
one task, so its model, which can be larger than its data, is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.catalog import STANDARD_FEATURES, FeatureSpec
from tickloom.learning.matrices import (
    MAX_VALUES_PER_TASK,
    Batches,
    extend_schema,
    packed,
    to_matrix,
    deserialize_matrix,
)
from tickloom.learning.models import get_feature_settings_key
from tickloom.learning.network import Network, NetworkShape, squared_error
from tickloom.learning.scaling import FeatureScaler, compute_feature_ranges
from tickloom.learning.training import Schedule, Trainer, TrainingStalled, chunks
from tickloom.operators.lookups import LookupTable
from tickloom.runtime import checkpoint, get_parallelism
from tickloom.sessions import REGULAR_SESSION, TradingSession
from tickloom.sources.schemas import BUCKET_KEY
from tickloom.sources.tables import union_all

SHARD_KEYS = ["symbol", "shard"]
SHARD_ROWS = 16_384
SYMBOL_SCHEDULE = Schedule(wave_steps=64)

_BEATS_BASELINE_CONDITION = "mean_loss < baseline_loss OR baseline_loss = 0"


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartition(get_parallelism(df.sparkSession), *SHARD_KEYS)


def _replicate_per_shard(symbols: DataFrame) -> DataFrame:
    """Replicate each symbol's row once per shard, so its shards can run in separate tasks."""
    return _repartition_by_shard(
        symbols.withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
    )


def _join_shards_with_models(shards: DataFrame, models: DataFrame) -> DataFrame:
    return _repartition_by_shard(shards).join(
        _replicate_per_shard(models).hint("merge"), SHARD_KEYS
    )


def _pack_shards(vectors: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per shard, with its scaled features serialized in ``matrix``."""

    def pack_shard(shard_table: pa.Table, symbol_table: pa.Table) -> pa.Table:
        matrices = []
        if len(shard_table):
            scaler = FeatureScaler(symbol_table["ranges"][0].as_py())
            matrices.append(
                packed(
                    scaler.apply_to(to_matrix(shard_table.sort_by("timed")["features"]))
                )
            )
        keys = symbol_table.select(SHARD_KEYS).slice(0, len(matrices))
        return keys.append_column("matrix", pa.array(matrices, pa.binary()))

    shard_counts = LookupTable.of(symbols.select("symbol", "shards"), ["symbol"])
    sharded = shard_counts.join(vectors, spread_by="timed").selectExpr(
        "symbol", "pmod(hash(date_string, timed), shards) AS shard", "timed", "features"
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    grouped_ranges = _replicate_per_shard(symbols.toDF(*symbols.columns)).groupBy(
        SHARD_KEYS
    )
    cogrouped = (
        _repartition_by_shard(sharded).groupBy(SHARD_KEYS).cogroup(grouped_ranges)
    )
    return cogrouped.applyInArrow(pack_shard, "symbol string, shard int, matrix binary")


def _init_trainer(
    shape: NetworkShape, input_mean: np.ndarray, schedule: Schedule
) -> Trainer:
    return Trainer.start(
        Network.initial(shape, input_mean, schedule.seed), schedule.rate
    )


def _train_shard_epoch(
    trainer: Trainer, x: np.ndarray, shard_id: int, schedule: Schedule
) -> Trainer:
    rng = np.random.default_rng([schedule.seed, trainer.step, shard_id])
    return trainer.run_over(x, schedule, rng)


def _epoch_range(schedule: Schedule) -> range:
    return range(1, max(schedule.epochs, schedule.max_epochs) + 1)


def _train_epoch(
    shards: DataFrame, models: DataFrame, shape: NetworkShape, schedule: Schedule
) -> DataFrame:
    """Train each shard for one epoch and average ``state`` per symbol, weighted by row count."""

    def train_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                x = deserialize_matrix(batch["matrix"][row], shape.inputs)
                state = batch["state"][row]
                input_mean = batch["centre"][row].values.to_numpy()
                trainer = _init_trainer(shape, input_mean, schedule)
                if state.is_valid:
                    trainer = trainer.with_state(np.frombuffer(state.as_buffer()))
                trainer = _train_shard_epoch(
                    trainer, x, batch["shard"][row].as_py(), schedule
                )
                weighted_state = (
                    trainer.state() * len(x) / batch["rows"][row].as_py()
                ).tobytes()
                yield pa.record_batch(
                    {
                        "symbol": batch["symbol"][row : row + 1],
                        "state": [weighted_state],
                    }
                )

    def sum_weighted_states(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = sum(
            np.frombuffer(blob.as_buffer())
            for batch in batches
            for blob in batch["state"]
        )
        yield pa.record_batch({"symbol": [key[0].as_py()], "state": [state.tobytes()]})

    schema = "symbol string, state binary"
    weighted_states = _join_shards_with_models(shards, models).mapInArrow(
        train_shards, schema
    )
    return weighted_states.groupBy("symbol").applyInArrow(sum_weighted_states, schema)


def _evaluate_models(
    shards: DataFrame, models: DataFrame, shape: NetworkShape
) -> DataFrame:
    """Compute each symbol's ``baseline_loss`` and ``mean_loss`` over all its rows."""

    def score_shards(batches: Batches) -> Batches:
        for batch in batches:
            baselines, losses = [], []
            for matrix, input_mean, state in zip(
                batch["matrix"], batch["centre"], batch["state"]
            ):
                x = deserialize_matrix(matrix, shape.inputs)
                network = Network(
                    shape, np.frombuffer(state.as_buffer())[1 : 1 + shape.size]
                )
                baselines.append(squared_error(x, input_mean.values.to_numpy()).sum())
                losses.append(sum(network.loss(chunk).sum() for chunk in chunks(x)))
            columns = {"symbol": batch["symbol"], "rows": batch["rows"]}
            yield pa.record_batch(columns | {"baseline": baselines, "loss": losses})

    schema = "symbol string, rows bigint, baseline double, loss double"
    return (
        _join_shards_with_models(shards, models)
        .mapInArrow(score_shards, schema)
        .groupBy("symbol")
        .agg(
            F.expr("sum(baseline / rows) AS baseline_loss"),
            F.expr("sum(loss / rows) AS mean_loss"),
        )
    )


def _fit_single_shard_symbols(
    vectors: DataFrame, symbols: DataFrame, shape: NetworkShape, schedule: Schedule
) -> DataFrame:
    """Fit models for single-shard ``symbols``, training and evaluating each within one task."""

    def fit_symbol(vector_table: pa.Table, symbol_table: pa.Table) -> pa.Table:
        scaler = FeatureScaler(symbol_table["ranges"][0].as_py())
        x = scaler.apply_to(to_matrix(vector_table.sort_by("timed")["features"]))
        trainer = _init_trainer(shape, scaler.centre, schedule)
        baseline = squared_error(x, scaler.centre).sum() / len(x)
        for epoch in _epoch_range(schedule):
            trainer = trainer.with_state(
                _train_shard_epoch(trainer, x, 0, schedule).state()
            )
            if epoch >= schedule.epochs:
                loss = sum(
                    trainer.network.loss(chunk).sum() for chunk in chunks(x)
                ) / len(x)
                if loss < baseline or baseline == 0:
                    break
        return pa.table(
            {name: symbol_table[name] for name in ("symbol", "rows", "ranges")}
            | {"state": [trainer.state().tobytes()]}
            | {"baseline_loss": [baseline], "mean_loss": [loss]}
        )

    total_rows = symbols.agg(F.sum("rows")).first()[0] or 0
    num_partitions = max(
        get_parallelism(vectors.sparkSession),
        total_rows * shape.inputs // MAX_VALUES_PER_TASK,
    )
    symbol_vectors = LookupTable.of(symbols.select("symbol"), ["symbol"]).join(
        vectors, "left_semi", "timed"
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    cogroup_inputs = symbol_vectors.select("symbol", "timed", "features"), symbols.toDF(
        *symbols.columns
    )
    grouped_vectors, grouped_ranges = (
        df.repartition(num_partitions, "symbol").groupBy("symbol")
        for df in cogroup_inputs
    )
    model_fields = "state binary, baseline_loss double, mean_loss double"
    schema = extend_schema(symbols, ["symbol", "rows", "ranges"], model_fields)
    models = checkpoint(
        grouped_vectors.cogroup(grouped_ranges).applyInArrow(fit_symbol, schema)
    )
    if (
        stalled_symbol := models.where(~F.expr(_BEATS_BASELINE_CONDITION))
        .agg(F.min("symbol"))
        .first()[0]
    ):
        raise TrainingStalled(f"the model of {stalled_symbol} does not beat its mean")
    return models


def _fit_multi_shard_symbols(
    vectors: DataFrame, symbols: DataFrame, shape: NetworkShape, schedule: Schedule
) -> DataFrame:
    """Fit models for multi-shard ``symbols``, averaging across shards after every epoch."""
    shards = checkpoint(_pack_shards(vectors, symbols))
    symbol_stats = symbols.selectExpr(
        "symbol", "rows", "shards", "ranges.centre AS centre"
    )
    pending = symbol_stats.withColumn("state", F.lit(None).cast("binary"))
    beats_baseline = F.expr(_BEATS_BASELINE_CONDITION)
    finished = []
    for epoch in _epoch_range(schedule):
        states = checkpoint(_train_epoch(shards, pending, shape, schedule))
        pending = states.join(symbol_stats, "symbol", "left")
        if epoch >= schedule.epochs:
            scored = pending.join(
                checkpoint(_evaluate_models(shards, pending, shape)), "symbol", "left"
            )
            finished.append(scored.where(beats_baseline))
            pending = scored.where(~beats_baseline)
            if pending.isEmpty():
                ranges = symbols.select("symbol", "ranges")
                return union_all(finished).join(ranges, "symbol", "left")
    raise TrainingStalled(
        f"the model of {pending.first().symbol} does not beat its mean"
    )


def fit_per_symbol(
    vectors: DataFrame,
    spec: FeatureSpec = STANDARD_FEATURES,
    schedule: Schedule = SYMBOL_SCHEDULE,
    shard_rows: int = SHARD_ROWS,
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Return one row per symbol: its model, ``train_rows``, ``baseline_loss`` and ``mean_loss``.

    A model that does not yet beat the baseline of predicting its symbol's mean is trained for extra
    epochs, and ``TrainingStalled`` is raised if it still fails at the epoch limit. Once written as
    Parquet, the result can be read with ``Model.load(spark, path, symbol)``.
    """
    vectors = checkpoint(vectors.select(*BUCKET_KEY, "features"))
    ranges = compute_feature_ranges(vectors, ["symbol"], spec)
    symbols = checkpoint(
        ranges.withColumn("shards", F.expr(f"int(ceil(rows / {shard_rows}))"))
    )
    shape = NetworkShape.for_features(len(spec.features))

    single_shard, multi_shard = (
        symbols.where(f"symbol IS NOT NULL AND shards {op} 1") for op in ("=", ">")
    )
    models = [_fit_single_shard_symbols(vectors, single_shard, shape, schedule)]
    if not multi_shard.isEmpty():
        models.append(_fit_multi_shard_symbols(vectors, multi_shard, shape, schedule))

    shape_struct = F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(shape).items())
    )
    settings = F.lit(get_feature_settings_key(spec, session))
    summary_cols = "symbol", "rows AS train_rows", "baseline_loss", "mean_loss"
    return (
        union_all(models)
        .withColumns(
            {"shape": shape_struct, "rate": F.lit(schedule.rate), "settings": settings}
        )
        .withColumn("training", F.lit(json.dumps(asdict(schedule))))
        .selectExpr(
            *summary_cols, "shape", "rate", "state", "settings", "training", "ranges"
        )
    )
