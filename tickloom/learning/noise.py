"""Deterministic standard normal noise, derived from a seed and a row's key.

Unlike ``randn``, it does not change with partitioning or row order, or when a task is retried.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def noise_key(seed: int, *columns: str) -> Column:
    """Hash ``columns`` into a 128-bit key (two longs), wide enough to avoid collisions."""
    return F.array(
        *(F.xxhash64(F.lit(seed), F.lit(salt), *columns) for salt in range(2))
    )


def _generate_uniform(states: np.ndarray, num_samples: int) -> np.ndarray:
    steps = np.arange(1, num_samples + 1, dtype=np.uint64)
    bits = states.astype(np.uint64)[:, None] + steps * _INCREMENT
    bits = (bits ^ (bits >> 30)) * _MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _MULTIPLIERS[1]
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52


def standard_normal(keys: np.ndarray, num_samples: int) -> np.ndarray:
    """Draw ``num_samples`` independent values per ``noise_key`` row, using Box-Muller."""
    radius = np.sqrt(-2 * np.log(_generate_uniform(keys[:, 0], num_samples)))
    return radius * np.cos(2 * np.pi * _generate_uniform(keys[:, 1], num_samples))
