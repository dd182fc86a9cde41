"""Deterministic pseudorandom bits derived from keys, independent of partitioning and row order."""

import numpy as np


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
