"""Test the shuffle volume of the ML jobs, which limits the input size they can handle."""

import numpy as np
import pyarrow as pa
from tests.shuffles import shuffles
from tickloom.catalog import STANDARD_FEATURES
from tickloom.learning.inference import reconstruct
from tickloom.learning.matrices import packed, deserialize_matrix
from tickloom.learning.network import Network, NetworkShape
from tickloom.learning.per_symbol import fit_per_symbol
from tickloom.learning.scaling import ScaledVectors
from tickloom.learning.stored_datasets import BatchSchedule, StoredDataset
from tickloom.sessions import REGULAR_SESSION
from tickloom.sources.files import write_and_read


def test_fits_with_different_batch_schedules_share_one_shuffle(spark, inputs):
    dataset = StoredDataset(inputs, STANDARD_FEATURES, REGULAR_SESSION)
    network = dataset.new_network()
    schedules = [BatchSchedule(1e-3, n, 1) for n in (2, 3)]
    packed_dataset = dataset.packed_for(schedules)
    with shuffles(spark) as shuffle_metrics:
        losses = [packed_dataset.fit(network, schedule)[1] for schedule in schedules]
    assert shuffle_metrics.size == 0
    np.testing.assert_allclose(
        losses[0], dataset.fit(network, schedules[0])[1], rtol=1e-9
    )


def test_models_for_small_symbols_are_not_shuffled(spark, inputs):
    with shuffles(spark) as shuffle_metrics:
        models = fit_per_symbol(inputs.vectors).toArrow()
    assert sum(models["train_rows"].to_pylist()) == inputs.count
    assert shuffle_metrics.size < models["state"].nbytes / 2


def test_latent_states_from_stored_features_are_written_without_shuffle(
    spark, inputs, tmp_path
):
    features_df = write_and_read(
        inputs.vectors, str(tmp_path / "features"), clustered=True
    )
    network = Network.initial(
        NetworkShape.for_features(inputs.width), inputs.scaling.centre, 0
    )
    states_df = reconstruct(ScaledVectors(features_df, inputs.scaling), network, "z")
    with shuffles(spark) as shuffle_metrics:
        states_df = write_and_read(
            states_df, str(tmp_path / "states"), clustered=True, gathered=True
        )
    assert shuffle_metrics.size == 0 and states_df.count() == inputs.count
    num_dates = features_df.select("date_string").distinct().count()
    assert len(list(tmp_path.glob("states/date_string=*"))) == num_dates


def test_sparse_count_matrix_serialization_is_compact_and_lossless():
    rng = np.random.default_rng(0)
    counts = rng.geometric(0.02, (4096, 149)) * (rng.random((4096, 149)) < 0.3)
    x = 2 * counts / counts.max(axis=0) - 1
    serialized = packed(x)
    assert deserialize_matrix(pa.scalar(serialized), 149).tobytes() == x.tobytes()
    assert len(serialized) < 0.9 * len(pa.Codec("zstd", 1).compress(x.tobytes()))
