"""Extract numeric style features from each passage of a text."""

import string

import numpy as np
import pyarrow as pa

from wayside.llm.kernels.words import (
    GOLDEN_RATIO_MULTIPLIER,
    NON_WHITESPACE,
    enumerate_runs,
    flatten_to_bytes,
    mix64,
    counts_to_offsets,
    split_words,
)

MAX_PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 16
WORD_BUCKET_BITS = 6

# Classes for the byte histogram. Each ASCII punctuation character has its own class; unlisted bytes map to class 0.
BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b"\t\r",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(symbol.encode() for symbol in string.punctuation),
)
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets.

    Each text is split evenly into passages of at most 64 words; a text without words still yields one passage.
    The features are normalised histograms of byte classes, word lengths and hashed words, repetition rates
    within the passage and against the preceding text, and the lengths of the passage and the text.
    """
    words = split_words(texts, NON_WHITESPACE)
    n_passages = np.maximum(-(-words.counts // MAX_PASSAGE_WORDS), 1)
    text_idx, passage_pos = enumerate_runs(n_passages)
    first_word = (
        words.bounds[text_idx]
        + passage_pos * words.counts[text_idx] // n_passages[text_idx]
    )
    n_words = np.diff(first_word, append=len(words.starts))
    content, offsets = flatten_to_bytes(texts)
    n_bytes = np.diff(
        np.where(
            passage_pos == 0, offsets[text_idx], np.append(words.starts, 0)[first_word]
        ),
        append=len(content),
    )

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(text_idx), dtype=np.uint64), n_words)
    word_text_idx, word_pos = enumerate_runs(words.counts)
    trigrams = (
        (np.roll(hashes, 2) * GOLDEN_RATIO_MULTIPLIER + np.roll(hashes, 1))
        * GOLDEN_RATIO_MULTIPLIER
        + hashes
    ) + word_text_idx.astype(np.uint64)
    is_adjacent_repeat = (hashes == np.roll(hashes, 1)) & (word_pos > 0)
    repeat_rates = [
        _repetition_rates(hashes + passage_ids, passage_ids, n_words),
        _repetition_rates(trigrams[word_pos > 1], passage_ids[word_pos > 1], n_words),
        _class_proportions(is_adjacent_repeat, 2, n_words)[:, 1],
    ]
    proportions = np.column_stack(
        [
            _class_proportions(
                np.frombuffer(content.translate(CLASS_OF_BYTE), np.uint8),
                len(BYTE_CLASSES) + 1,
                n_bytes,
            ),
            _class_proportions(
                np.minimum(words.lengths, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH, n_words
            ),
            _class_proportions(
                (hashes >> (64 - WORD_BUCKET_BITS)).astype(np.int64),
                1 << WORD_BUCKET_BITS,
                n_words,
            ),
            *repeat_rates,
        ]
    )
    length_features = [
        np.log1p(n_words),
        1 / (1 + n_words / 4),
        1 / np.sqrt(n_passages[text_idx]),
    ]
    return np.column_stack(
        [np.sqrt(proportions), *repeat_rates, *length_features]
    ).astype(np.float32), counts_to_offsets(n_passages)


def _class_proportions(
    classes: np.ndarray, n_classes: int, sizes: np.ndarray
) -> np.ndarray:
    """Return a normalised class histogram for each consecutive segment of the given sizes."""
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += classes
    return (
        np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
        / np.maximum(sizes, 1)[:, None]
    )


def _repetition_rates(
    keys: np.ndarray, passage_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each passage's keys that duplicate an earlier key."""
    id_bits = len(sizes).bit_length()
    sorted_keys = np.sort(mix64(keys) << id_bits | passage_ids)
    duplicates = sorted_keys[1:][
        sorted_keys[1:] >> id_bits == sorted_keys[:-1] >> id_bits
    ]
    return np.bincount(
        (duplicates & (1 << id_bits) - 1).astype(np.int64), minlength=len(sizes)
    ) / np.maximum(sizes, 1)
