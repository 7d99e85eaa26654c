"""NumPy steps that several operators run inside their tasks."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive unsigned 64-bit values."""
    runs = max(len(values) - length + 1, 0)
    hashes = values[:runs].copy()
    for offset in range(1, length):
        hashes *= _GOLDEN_RATIO_64
        hashes += values[offset : offset + runs]
    return hash_uint64(hashes)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The lowest member of each item's group, once the groups in `roots` are joined by links `left`-`right`."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
