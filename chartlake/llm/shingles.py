"""Task-local shingling, MinHash signatures, and exact Jaccard comparison of a bounded block of shingle sets."""

import numpy as np
import xxhash

from chartlake.llm.arrays import rolling_hashes, hash_uint64, union_components

# Process matrices in blocks of this many columns, so their size does not depend on text length.
_BLOCK_SIZE = 2048


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles. Text shorter than a shingle counts as one.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingles = np.sort(rolling_hashes(hashes, min(words_per_shingle, len(words))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def permutation_multipliers(n_permutations: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return hash_uint64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    )[:, None] | np.uint32(1)


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a 16-bit MinHash per permutation. The match rate of two signatures estimates Jaccard similarity."""
    hashes = shingles.astype(np.uint32)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _BLOCK_SIZE):
        np.minimum(
            min_hashes,
            (multipliers * hashes[start : start + _BLOCK_SIZE]).min(axis=1),
            out=min_hashes,
        )
    return (min_hashes ^ (min_hashes >> 16)).astype(np.int16)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Shingles that occur in exactly the same sets collapse into one weighted column of an incidence matrix, and
    those unique to one set are dropped. Near-duplicates therefore need few columns, regardless of their length.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    membership_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(
        membership_hashes,
        shingle_ids,
        hash_uint64(np.arange(1, len(sets) + 1, dtype=np.uint64))[set_ids],
    )
    is_shared = doc_freqs > 1
    columns = np.full(len(doc_freqs), -1)
    _, columns[is_shared], weights = np.unique(
        membership_hashes[is_shared], return_inverse=True, return_counts=True
    )
    columns = columns[shingle_ids]
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), _BLOCK_SIZE):
        block_weights = weights[start : start + _BLOCK_SIZE]
        in_block = (columns >= start) & (columns < start + _BLOCK_SIZE)
        incidence = np.zeros((len(sets), len(block_weights)))
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        counts += (incidence * block_weights) @ incidence.T
    return counts


def cluster_similar_sets(sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Label each set with its component's lowest index, linking pairs with Jaccard similarity >= `threshold_pct`."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets)
    is_similar = np.triu(
        100 * intersections >= threshold_pct * (sizes[:, None] + sizes - intersections),
        1,
    )
    return union_components(np.arange(len(sets)), *np.nonzero(is_similar))
