"""Toxicity classifier using a bidirectional GRU with attention pooling over overlapping windows of a text.

Each time step is one word, represented by word-level and character-level features. The word and its first and
last letters have learned embeddings. The word and each of its prefixes and suffixes also contribute their
log-count ratio between toxic and clean training texts (Wang and Manning, 2012), which lets the model learn rare
toxic words from document-level labels in a few hundred training steps.

A document's score is the greater of its maximum window score and a soft mean over all windows. The maximum
detects a single abusive passage in a long text; the soft mean detects weak signals that recur throughout it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_like, when

from wayside.llm.corpus import (
    collect_labelled_sample,
    iter_sample_chunks,
    make_text_udf,
)
from wayside.llm.kernels import gru
from wayside.llm.kernels.learning import (
    Weights,
    sample_balanced_batch,
    smoothed_base_rate,
    minimise_with_adamw,
    sigmoid,
    segment_softmax,
)
from wayside.llm.kernels.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_MULTIPLIER,
    LOW_BYTE_MASKS,
    enumerate_runs,
    mix64,
    counts_to_offsets,
    split_words,
)

WINDOW_WORDS, STRIDE_WORDS = 64, 48
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = (7, 5, 3)
KEYS_PER_WORD = 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)
KEY_BITS = 22
EMBEDDING_ROWS = 4096
EMBEDDING_SIZE = 3
EMBEDDING_SCALE = 0.1
HIDDEN_SIZE = 12

SOFT_MEAN_TEMPERATURE, SOFT_MEAN_BONUS = 3.0, 6.0
WORST_WINDOW_LOSS_WEIGHT = 0.2
DOCUMENTS_PER_BATCH = 24
WINDOWS_PER_BATCH = 512

# Latin-1 and general punctuation: non-ASCII characters that must also be treated as word separators.
PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its log-count ratio table, about 8 MB. Without weights, texts with words score `prior`."""

    prior: float
    weights: Weights | None = None
    ratios: np.ndarray | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, using all words. Null texts and texts with no words score 0."""
        if self.weights is None:
            return when(regexp_like(text, lit(r"[\p{L}\p{N}]")), self.prior).otherwise(
                0.0
            )
        return make_text_udf(self.score_texts, "double", chunk_bytes=2 << 20)(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        keys, token_ids, offsets = _tokenize(texts)
        embeddings = _embed_words(self.weights, keys, self.ratios[keys])
        windows, window_offsets = _build_windows(token_ids, offsets)
        logits = [
            gru.window_logits(
                self.weights, _gather_window_inputs(embeddings, batch), batch.T >= 0
            )
            for batch in np.split(
                windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
            )
        ]
        max_logit, soft_mean, _ = _pool_windows(
            np.concatenate(logits).astype(np.float64), window_offsets
        )
        return pa.array(
            np.where(
                np.diff(offsets) > 0, sigmoid(np.maximum(max_logit, soft_mean)), 0.0
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 40 << 20,
    steps: int = 160,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents that have a row in `labels` (`doc_id`, and `label`: 1 for toxic, otherwise 0).

    The network is fitted on a sample of untruncated texts, limited by `max_rows` and `max_bytes`; see
    `collect_labelled_sample` for edge cases. Text is the only input. If the sample does not contain both
    classes, the model scores every text that contains words with the sample's base rate.
    """
    texts, targets = collect_labelled_sample(docs, labels, max_rows, max_bytes, seed)
    return fit(texts, targets, steps, seed)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter to rows whose `text` scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


@dataclass(frozen=True)
class _TrainingExample:
    """A tokenized training text: the hash keys of its distinct words, and its word sequence as indices into them."""

    keys: np.ndarray
    sequence: np.ndarray


def fit(
    texts: list[bytes], labels: np.ndarray, steps: int, seed: int = 0
) -> ToxicityModel:
    """Fit the model on in-memory texts."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(smoothed_base_rate(labels))
    examples = (
        example
        for chunk in iter_sample_chunks(texts)
        for example in _build_examples(chunk)
    )
    counts = np.zeros((2, 1 << KEY_BITS), np.min_scalar_type(len(texts)))
    for example, label in zip(examples, labels):
        counts[label][example.keys] += 1
    class_ratio = float((counts[1].sum() + 1) / (counts[0].sum() + 1))
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = sample_balanced_batch(labels, DOCUMENTS_PER_BATCH, rng)
        batch = _build_examples(
            pa.array([texts[index] for index in batch_indices], pa.string())
        )
        n_distinct = [len(example.keys) for example in batch]
        keys = np.concatenate([example.keys for example in batch])
        token_ids = np.concatenate(
            [
                example.sequence + offset
                for example, offset in zip(batch, counts_to_offsets(n_distinct))
            ]
        )
        # Leave-one-out: exclude each text's own words from the counts so its features match those of unseen text.
        word_labels = np.repeat(labels[batch_indices], n_distinct).astype(np.float32)[
            :, None
        ]
        ratios = _log_ratio(
            counts[0][keys] - (1 - word_labels),
            counts[1][keys] - word_labels,
            class_ratio,
        )
        windows, window_offsets = _build_windows(
            token_ids, counts_to_offsets([len(example.sequence) for example in batch])
        )
        return _compute_gradients(
            weights, keys, ratios, windows, window_offsets, labels[batch_indices]
        )

    initial_weights = gru.init_weights(
        KEYS_PER_WORD + 2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng
    )
    initial_weights["offset"] -= SOFT_MEAN_BONUS
    initial_weights |= {
        name: np.zeros((EMBEDDING_ROWS, EMBEDDING_SIZE), np.float32)
        for name in ("words", "characters")
    }
    trained_weights = minimise_with_adamw(
        initial_weights, compute_batch_gradients, steps, rate=0.03, decay=0.01
    )
    ratio_chunks = [
        _log_ratio(*count_chunk, class_ratio).astype(np.float16)
        for count_chunk in np.split(counts, 64, axis=1)
    ]
    return ToxicityModel(
        smoothed_base_rate(labels), trained_weights, np.concatenate(ratio_chunks)
    )


def _build_examples(texts: pa.Array) -> list[_TrainingExample]:
    keys, token_ids, offsets = _tokenize(texts)
    vocabularies = (
        np.unique(token_ids[start:stop], return_inverse=True)
        for start, stop in pairwise(offsets)
    )
    return [
        _TrainingExample(keys[unique_ids], local_ids.astype(np.int32))
        for unique_ids, local_ids in vocabularies
    ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash keys (word, prefixes, suffixes) of each distinct word, the token ids and the per-text offsets."""
    words = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, PUNCTUATION_PATTERN, " ")),
        ALPHANUMERIC,
    )
    encoded = pa.array(words.hashes()).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
    occurrence_indices[token_ids] = np.arange(len(token_ids))
    starts = words.starts[occurrence_indices, None]
    lengths = words.lengths[occurrence_indices, None]
    prefixes = words.packed(starts, lengths) & LOW_BYTE_MASKS[list(PREFIX_BYTES)]
    suffix_lengths = np.minimum(lengths, SUFFIX_BYTES)
    suffixes = words.packed(starts + lengths - suffix_lengths, suffix_lengths)
    raw_features = np.column_stack([encoded.dictionary.to_numpy(), prefixes, suffixes])
    keys = mix64(
        raw_features
        + np.arange(KEYS_PER_WORD, dtype=np.uint64) * GOLDEN_RATIO_MULTIPLIER
    ) >> (64 - KEY_BITS)
    return keys.astype(np.int32), token_ids, words.bounds


def _log_ratio(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, class_ratio: float
) -> np.ndarray:
    return np.log((toxic_counts + 1) / (clean_counts * class_ratio + 1))


def _embed_words(weights: Weights, keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the input vector of each distinct word, followed by a zero vector for padding."""
    word_rows, prefix_rows, suffix_rows = (
        keys[:, column] % EMBEDDING_ROWS for column in (0, 1, -1)
    )
    learned = np.hstack(
        [
            weights["words"][word_rows],
            weights["characters"][prefix_rows] + weights["characters"][suffix_rows],
        ]
    )
    return np.pad(
        np.hstack([EMBEDDING_SCALE * learned, ratios], dtype=np.float32),
        ((0, 1), (0, 0)),
    )


def _build_windows(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows over each text, as rows of token ids padded with -1, and the per-text window offsets."""
    max_starts = np.maximum(np.diff(offsets) - WINDOW_WORDS, 0)
    window_counts = 1 - (-max_starts // STRIDE_WORDS)
    text_indices, window_indices = enumerate_runs(window_counts)
    positions = (
        offsets[text_indices]
        + np.minimum(window_indices * STRIDE_WORDS, max_starts[text_indices])
    )[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= offsets[text_indices + 1, None]] = -1
    return np.append(token_ids, -1)[positions], counts_to_offsets(window_counts)


def _gather_window_inputs(embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return embeddings.take(windows.T, axis=0).transpose(0, 2, 1)


def _pool_windows(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's maximum and soft-mean logits, and each window's softmax weight in the soft mean."""
    window_weights, log_sum_exp = segment_softmax(
        logits / SOFT_MEAN_TEMPERATURE, offsets
    )
    soft_mean = (
        SOFT_MEAN_TEMPERATURE * (log_sum_exp - np.log(np.diff(offsets)))
        + SOFT_MEAN_BONUS
    )
    return np.maximum.reduceat(logits, offsets[:-1]), soft_mean, window_weights


def _compute_gradients(
    weights: Weights,
    keys: np.ndarray,
    ratios: np.ndarray,
    windows: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute gradients of the texts' cross-entropy plus a small auxiliary loss on each text's top-scoring window."""
    embeddings = _embed_words(weights, keys, ratios)
    logits, backward = gru.window_logits_with_gradient(
        weights, _gather_window_inputs(embeddings, windows), windows.T >= 0
    )
    max_logit, soft_mean, window_weights = _pool_windows(logits, offsets)
    error = sigmoid(np.maximum(max_logit, soft_mean)) - labels
    d_soft_mean = error * (soft_mean >= max_logit)
    d_max_logit = (
        error - d_soft_mean + WORST_WINDOW_LOSS_WEIGHT * (sigmoid(max_logit) - labels)
    )
    text_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
    is_max = logits == max_logit[text_indices]
    d_logits = (
        d_soft_mean[text_indices] * window_weights
        + (d_max_logit / np.bincount(text_indices, is_max))[text_indices] * is_max
    )
    gradients, d_inputs = backward((d_logits / len(labels)).astype(np.float32))

    token_mask = windows.T >= 0
    word_rows, prefix_rows, suffix_rows = (
        keys[windows.T[token_mask], column] % EMBEDDING_ROWS for column in (0, 1, -1)
    )
    d_learned = [
        EMBEDDING_SCALE * d_inputs[:, feature][token_mask]
        for feature in range(2 * EMBEDDING_SIZE)
    ]

    def scatter_add(rows: np.ndarray, d_features: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [np.bincount(rows, d_feature, EMBEDDING_ROWS) for d_feature in d_features]
        )

    gradients["words"] = scatter_add(word_rows, d_learned[:EMBEDDING_SIZE])
    gradients["characters"] = scatter_add(
        prefix_rows, d_learned[EMBEDDING_SIZE:]
    ) + scatter_add(suffix_rows, d_learned[EMBEDDING_SIZE:])
    return gradients
