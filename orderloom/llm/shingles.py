"""Word shingle sets, MinHash signatures, and all-pairs comparison of small groups of sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import (
    WordSpans,
    lengths_to_offsets,
    mix64,
    ranges_to_indices,
)

SIGNATURE_TOKENS = 128
TOKEN_TYPE = np.dtype(np.uint16)
MATRIX_CELLS = 2**22

_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words produces one shingle,
    and a text with no words produces none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that its shingles do not span into the next text.
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges_to_indices(starts[:-1], word_counts)] = words.hashes()
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(shingles + padded[shift : shift + starts[-1]])
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sets = [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]
    return np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of each set's minimum hash under `SIGNATURE_TOKENS` permutations."""
    signatures = np.zeros((len(offsets) - 1, SIGNATURE_TOKENS), TOKEN_TYPE)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, starts)
        for multiplier in _PERMUTATION_MULTIPLIERS
    ]
    signatures[non_empty] = np.stack(min_hashes, axis=1).astype(TOKEN_TYPE)
    return signatures


def count_signature_matches(signatures: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of signatures."""
    block_size = max(1, MATRIX_CELLS // signatures.size)
    blocks = (
        signatures[i : i + block_size, None] == signatures
        for i in range(0, len(signatures), block_size)
    )
    return np.concatenate([matches.sum(axis=2, dtype=np.uint8) for matches in blocks])


def intersection_sizes(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Count the shared shingles for every pair of different sets.

    Multiplies the incidence matrix by its transpose, one block of shared shingles at a time.
    """
    order = np.argsort(shingles)
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_prev = np.r_[False, adjacent_equal]
    equals_next = np.r_[adjacent_equal, False]
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(set_sizes)), set_sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    num_columns = np.count_nonzero(~equals_prev[is_shared])
    block_size = max(1, MATRIX_CELLS // len(set_sizes))
    counts = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for start in range(0, num_columns, block_size):
        entries = slice(*np.searchsorted(columns, [start, start + block_size]))
        block = np.zeros(
            (len(set_sizes), min(block_size, num_columns - start)), np.float32
        )
        block[rows[entries], columns[entries] - start] = 1
        counts += (block @ block.T).astype(np.int64)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited):
        frontier: Sequence[int] = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
