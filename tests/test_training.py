"""Test that training jobs report correct losses, beat their baselines and save loadable models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_by_exact_columns, column_to_matrix
from tickloom.learning import matrices
from tickloom.learning.forecasts import DirectionModel, VolatilityModel
from tickloom.learning.models import (
    Model,
    network_from_table,
)
from tickloom.learning.per_symbol import fit_per_symbol
from tickloom.learning.scaling import FeatureScaler
from tickloom.plans.features import feature_vectors
from tickloom.runtime import checkpoint
from tickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(inputs):
    return sort_by_exact_columns(inputs.rows)


@pytest.fixture(scope="module")
def x(rows):
    return column_to_matrix(rows["x"])


@pytest.fixture(scope="module")
def vectors(spark, market):
    return checkpoint(feature_vectors(spark, market))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def network_from_report(report):
    return network_from_table(
        report.withColumn("model_name", F.lit("fitted")), "fitted"
    )


def test_sum_matrices_is_correct_when_partitions_exceed_fan_in(inputs, x, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 2)
    total = matrices.sum_matrices(
        inputs.rows.repartition(7), "x", lambda matrix: matrix.sum(axis=0)
    )
    np.testing.assert_allclose(total, x.sum(axis=0), atol=1e-7)


@pytest.mark.parametrize("variational", [False, True])
def test_model_fit_is_independent_of_shuffle_partition_count(
    spark, inputs, x, configure, variational
):
    results = []
    for num_partitions in (1, 4, 200):
        configure("spark.sql.shuffle.partitions", num_partitions)
        original_conf = spark.conf.getAll
        repartitioned_df = inputs.vectors.repartition(min(num_partitions, 9))
        model, scores = Model.fit(repartitioned_df, variational=variational)
        assert scores.rows == len(x) and spark.conf.getAll == original_conf
        results.append((model.trainer.step, scores.losses[0]))
    assert results[1:] == [pytest.approx(results[0], rel=0.02)] * 2


@pytest.mark.parametrize("sign", [1, -1])
def test_direction_model_learns_weight_signs_from_twenty_samples(spark, sign):
    training_df = spark.range(20).selectExpr(
        "if(id % 2 = 0, 3, -3) AS net_orders",
        f"net_orders * {sign} > 0 AS went_up",
        "9 AS new_orders",
        *(
            f"0 AS {name}"
            for name in ("net_cancelled", "net_executed", "bid_size", "ask_size")
        ),
    )
    assert (sign * DirectionModel.fit(training_df).weights[:2] > 0.2).all()


@pytest.mark.parametrize(
    ("swing", "persists"), [("period DIV 3", True), ("period", False)]
)
def test_volatility_model_learns_persistence_from_twenty_samples(
    spark, swing, persists
):
    periods_df = spark.range(24).selectExpr(
        "string(id DIV 6) AS symbol",
        "'2019-02-04' AS date_string",
        "int(id % 6) AS period",
        f"double(1 + 2 * ((id DIV 6 + {swing}) % 2)) AS actual",
    )
    lag_weight, day_weight, _ = VolatilityModel.fit(periods_df).weights
    assert (lag_weight > day_weight) == persists and abs(lag_weight - day_weight) > 0.02


def test_sharded_symbol_model_ignores_other_symbols(vectors):
    all_symbols_fit, single_symbol_fit = (
        fit_per_symbol(df, shard_rows=600).where("symbol = 'AAA'").first()
        for df in (vectors, vectors.where("symbol = 'AAA'"))
    )
    assert all_symbols_fit.mean_loss < all_symbols_fit.baseline_loss
    assert all_symbols_fit.mean_loss == pytest.approx(
        single_symbol_fit.mean_loss, rel=1e-4
    )


def test_reloaded_scaler_is_invertible(spark, inputs, vectors, output):
    inputs.scaling.save(spark, output)
    scaler = FeatureScaler.load(spark, output)
    restored = scaler.apply(vectors).withColumn("features", scaler.undo("x"))
    original, restored = (
        column_to_matrix(sort_by_exact_columns(df)["features"])
        for df in (vectors, restored)
    )
    not_nan = ~np.isnan(original)
    max_abs = np.nanmax(np.abs(restored), axis=0)
    assert (np.abs(restored - original) <= 1e-12 * max_abs)[not_nan].all()


def test_incomplete_weights_table_raises(spark, market):
    weights_df = read_table(spark, market, "model_weights")
    with pytest.raises(ValueError, match="no layer"):
        network_from_table(weights_df.where("layer <> 'enc_z'"), "ae")
    with pytest.raises(ValueError, match="layer enc_z"):
        network_from_table(weights_df.where("layer <> 'enc_z' OR unit_idx > 0"), "ae")
