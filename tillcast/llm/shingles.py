"""Word shingling, MinHash signatures and exact intersection sizes for shingle sets."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    lengths_to_offsets,
    dense_ids,
    run_start_mask,
    splitmix64,
    text_chunks,
)

# Number of shingles hashed or compared at a time, to keep intermediate matrices small.
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    return [
        hashes
        for chunk in text_chunks(texts)
        for hashes in _chunk_shingle_sets(chunk, width)
    ]


def _chunk_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    # Trailing zeros pad short texts and prevent shingles from crossing document boundaries.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.ids)) + words.owners * width] = words.hashes()[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = hashes * ODD_MULTIPLIER + padded[shift : shift + len(hashes)]
    hashes = splitmix64(hashes)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


@cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    bits = splitmix64(np.arange(1, count + 1, dtype=np.uint64) * ODD_MULTIPLIER)[
        :, None
    ]
    return (bits >> 32).astype(np.uint32) | 1, bits.astype(np.uint32)


def minhash_signature(shingles: np.ndarray, num_permutations: int) -> bytes:
    """Return a MinHash signature with one byte per permutation, derived from its minimum hash.

    Two sets match in a given byte with probability at least their Jaccard similarity.
    """
    multipliers, offsets = _permutations(num_permutations)
    min_hashes = np.full(num_permutations, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
            np.uint32
        )
        permuted += offsets
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
    return (
        (min_hashes.astype(np.uint64) * ODD_MULTIPLIER >> 56).astype(np.uint8).tobytes()
    )


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingle_ids = dense_ids(np.concatenate(sets))
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    set_indices = set_indices[is_shared]
    shingle_ids = dense_ids(shingle_ids[is_shared])
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        in_batch = (shingle_ids >= start) & (shingle_ids < start + _SHINGLE_BATCH_SIZE)
        batch_sets, row_indices = np.unique(set_indices[in_batch], return_inverse=True)
        incidence = np.zeros((len(batch_sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[row_indices, shingle_ids[in_batch] - start] = 1
        sizes[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return sizes
