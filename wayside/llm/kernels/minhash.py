"""Word shingling, MinHash signatures encoded as LSH forest paths, and exact Jaccard similarity within a tile."""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayside.llm.kernels.words import (
    GOLDEN_RATIO_MULTIPLIER,
    NON_WHITESPACE,
    mix64,
    counts_to_offsets,
    hash_shingles,
    split_words,
)

# A path packs one byte from each of eight MinHash values into a 64-bit integer, ordered from the root down.
MAX_DEPTH = 8
SIGNATURE_TYPE = "words_digest binary, n_words bigint, paths array<bigint>"
SHINGLES_PER_BATCH = 1 << 15


def sign(texts: pa.Array, width: int, n_trees: int) -> pa.Array:
    """Compute each text's signature: a digest of its word sequence, its word count and its path in each tree."""
    hashes, word_offsets = _hash_words(texts)
    digests = [
        blake2b(hashes[start:stop], digest_size=16).digest()
        for start, stop in pairwise(word_offsets)
    ]
    shingles, offsets = hash_shingles(hashes, word_offsets, width)
    minhashes = _compute_minhashes(
        shingles.astype(np.uint32) | 1, offsets, n_trees * MAX_DEPTH
    )
    path_bytes = (minhashes.T * GOLDEN_RATIO_MULTIPLIER >> 56).astype(
        np.uint8, order="C"
    )
    paths = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * n_trees, path_bytes.view("<i8").ravel()
    )
    columns = [pa.array(digests, pa.binary()), np.diff(word_offsets), paths]
    return pa.StructArray.from_arrays(columns, ["words_digest", "n_words", "paths"])


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the distinct shingles of each text as 64-bit hashes."""
    shingles, offsets = hash_shingles(*_hash_words(texts), width)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1]] = True
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_first)[offsets], shingles[is_first].view(np.int64)
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of paths."""
    byte_thresholds = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    return MAX_DEPTH - byte_thresholds.searchsorted(
        (left ^ right).view(np.uint64), "right"
    )


def find_similar_pairs(
    sets: pa.Array,
    paths: np.ndarray,
    n_left: int,
    depths: Sequence[int],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose exact Jaccard similarity is at least `threshold`.

    Two sets are candidates if they share a prefix of length `depths[tree]` in any tree. The first `n_left` sets
    are compared with the remaining sets, or with each other if none remain.
    """
    prefixes = paths >> 8 * (MAX_DEPTH - np.array(depths))
    sizes = np.diff(sets.offsets)
    bitsets = _build_shared_shingle_bitsets(sets)
    matches = []
    for left in range(n_left):
        right_start = n_left if n_left < len(sets) else left + 1
        candidates = right_start + np.flatnonzero(
            (prefixes[right_start:] == prefixes[left]).any(axis=1)
        )
        n_shared = np.bitwise_count(bitsets[candidates] & bitsets[left]).sum(
            axis=1, dtype=np.int64
        )
        matches.append(
            candidates[
                n_shared / (sizes[left] + sizes[candidates] - n_shared) >= threshold
            ]
        )
    return np.repeat(
        np.arange(n_left), [len(indices) for indices in matches]
    ), np.concatenate(matches)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
    return words.hashes(), words.bounds


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_functions: int
) -> np.ndarray:
    """Return MinHash values with shape (hash function, text).

    The shingles are already hashed, so multiplying by an odd number is enough to permute them.
    """
    multipliers = (
        mix64(np.arange(1, n_functions + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.full(
        (n_functions, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = shingles[start : start + SHINGLES_PER_BATCH]
        text_slice = slice(
            offsets.searchsorted(start, "right") - 1,
            offsets.searchsorted(start + len(batch)),
        )
        batch_offsets = np.maximum(offsets[text_slice] - start, 0)
        batch_minima = [
            np.minimum.reduceat(batch * multiplier, batch_offsets)
            for multiplier in multipliers
        ]
        np.minimum(minhashes[:, text_slice], batch_minima, out=minhashes[:, text_slice])
    return minhashes


def _build_shared_shingle_bitsets(sets: pa.Array) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    columns = counts_to_offsets(counts > 1)
    is_shared = counts[shingle_ids] > 1
    row = np.repeat(np.arange(len(sets)), np.diff(sets.offsets))[is_shared]
    column = columns[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sets), columns[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        row * bitsets.shape[1] + column // 64,
        np.uint64(1) << (column % 64).astype(np.uint64),
    )
    return bitsets
