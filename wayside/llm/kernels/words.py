"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Lookup tables for `bytes.translate` that map word bytes to 1 and separators to 0.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as spans of `data`. Text i contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into one integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = (
            mix64(self.packed(self.starts, self.lengths))
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        long_word_idx, chunk_idx = enumerate_runs((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offset = 8 * (chunk_idx + 1)
        chunks = self.packed(
            self.starts[word_idx] + byte_offset, self.lengths[word_idx] - byte_offset
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks + byte_offset.astype(np.uint64) * GOLDEN_RATIO_MULTIPLIER),
        )
        return hashes


def split_words(texts: pa.Array, alphabet: bytes) -> WordSpans:
    """Split each text into words, defined as maximal runs of the bytes that the `alphabet` table maps to 1."""
    content, offsets = flatten_to_bytes(texts)
    in_word = np.frombuffer(content.translate(alphabet), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:])
    return WordSpans(
        np.frombuffer(content + bytes(8), np.uint8),
        starts,
        ends + 1 - starts,
        starts.searchsorted(offsets),
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of `width` consecutive words in each text. Returns the hashes and each text's offsets.

    A text with fewer than `width` words, or none, yields a single zero-padded shingle.
    """
    counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], np.maximum(width - counts, 0)), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(counts - width + 1, 1)
    cross_text_windows = counts_to_offsets(shingle_counts + width - 1)[
        1:-1, None
    ] - np.arange(1, width)
    return mix64(
        np.delete(rolling_hashes, cross_text_windows.ravel())
    ), counts_to_offsets(shingle_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into batches by size. A batch may exceed `limit` by less than its last item's size."""
    batch_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(sizes)])
    )
