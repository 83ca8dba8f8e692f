"""Test feature scaling of a NumPy matrix within a task."""

import tracemalloc

import numpy as np

from tickloom.learning.scaling import FeatureScaler


def test_scaling_allocates_one_copy_and_does_not_mutate_input():
    ranges = (1.0, 0.0, 4.0), (7.0, 7.0, 7.0), (None, None, None)
    scaler = FeatureScaler(
        [dict(zip(("fill", "low", "high"), stats)) for stats in ranges]
    )
    features = np.tile([[4, 7, np.nan], [np.nan, 7, np.nan]], (50_000, 1))
    features.setflags(write=False)
    tracemalloc.start()
    scaled = scaler.apply_to(features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * features.nbytes
    np.testing.assert_array_equal(
        scaled, np.tile([[1, 0, 0], [-0.5, 0, 0]], (50_000, 1))
    )
