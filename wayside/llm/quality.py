"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, gated attention
assigns it a weight, and the document is scored from the weighted mean of the encodings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_like, when

from wayside.llm.corpus import (
    collect_labelled_sample,
    iter_sample_chunks,
    make_text_udf,
)
from wayside.llm.kernels.learning import (
    Weights,
    sample_balanced_batch,
    smoothed_base_rate,
    minimise_with_adamw,
    init_weight_matrix,
    sigmoid,
    segment_softmax,
)
from wayside.llm.kernels.passages import extract_passage_features
from wayside.llm.kernels.words import counts_to_offsets

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
DOCUMENTS_PER_BATCH = 64
MIN_FEATURE_STD = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A trained network and its feature scaling, about 25 kB. Without weights, non-blank texts score `prior`."""

    prior: float
    weights: Weights | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality, using all passages. Null and blank texts score 0."""
        score = (
            lit(self.prior)
            if self.weights is None
            else make_text_udf(self.score_texts, "double")(text)
        )
        return when(regexp_like(text, lit(r"\S")), score).otherwise(0.0)

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage in the text. The weights sum to 1."""
        if self.weights is None:
            raise ValueError(
                "The model has seen only one label, so it weighs no passages."
            )

        def compute_attention(texts: pa.Array) -> pa.Array:
            layers, offsets = self._run(texts)
            return pa.ListArray.from_arrays(offsets, layers.attention)

        return make_text_udf(compute_attention, "array<float>")(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self._run(texts)[0].logits.astype(np.float64)))

    def _run(self, texts: pa.Array) -> tuple["Layers", np.ndarray]:
        features, offsets = extract_passage_features(texts)
        return (
            forward(self.weights, (features - self.centre) / self.spread, offsets),
            offsets,
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that have a row in `labels` (`doc_id`, and `label`: 1 for high quality, otherwise 0).

    The network is fitted on a sample of untruncated texts, limited by `max_rows` and `max_bytes`; see
    `collect_labelled_sample` for edge cases. Text is the only input. If the sample does not contain both
    classes, the model scores every non-blank text with the sample's base rate.
    """
    texts, targets = collect_labelled_sample(docs, labels, max_rows, max_bytes, seed)
    return fit(texts, targets, steps, seed)


def fit(
    texts: list[bytes], labels: np.ndarray, steps: int, seed: int = 0
) -> QualityModel:
    """Fit the model on in-memory texts."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(smoothed_base_rate(labels))
    chunk_features = [
        extract_passage_features(chunk) for chunk in iter_sample_chunks(texts)
    ]
    bags = [
        bag
        for features, offsets in chunk_features
        for bag in np.split(features, offsets[1:-1])
    ]
    middle_passages = np.stack([bag[len(bag) // 2] for bag in bags])
    mean = middle_passages.mean(axis=0)
    std = middle_passages.std(axis=0) + MIN_FEATURE_STD
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = sample_balanced_batch(labels, DOCUMENTS_PER_BATCH, rng)
        batch = [bags[index] for index in batch_indices]
        features = (np.concatenate(batch) - mean) / std
        return compute_gradients(
            weights,
            features,
            counts_to_offsets([len(bag) for bag in batch]),
            labels[batch_indices],
        )

    trained_weights = minimise_with_adamw(
        init_weights(len(mean), rng),
        compute_batch_gradients,
        steps,
        rate=0.01,
        decay=0.1,
    )
    return QualityModel(smoothed_base_rate(labels), trained_weights, mean, std)


class Layers(NamedTuple):
    """Forward-pass activations. The first four are per passage and the last two are per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    return {
        "encoder": init_weight_matrix(rng, ENCODING_SIZE, n_features) / 4,
        "bias": np.zeros(ENCODING_SIZE, np.float32),
        "content": init_weight_matrix(rng, ATTENTION_SIZE, ENCODING_SIZE),
        "gate": init_weight_matrix(rng, ATTENTION_SIZE, ENCODING_SIZE),
        "focus": init_weight_matrix(rng, ATTENTION_SIZE),
        "output": init_weight_matrix(rng, ENCODING_SIZE),
        "offset": np.zeros(1, np.float32),
    }


def forward(weights: Weights, features: np.ndarray, offsets: np.ndarray) -> Layers:
    """Run the forward pass on passage features, where rows `offsets[i]:offsets[i + 1]` belong to document i."""
    encoded = np.tanh(features @ weights["encoder"].T + weights["bias"])
    content = np.tanh(encoded @ weights["content"].T)
    gate = sigmoid(encoded @ weights["gate"].T)
    attention, _ = segment_softmax((content * gate) @ weights["focus"], offsets)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets[:-1])
    return Layers(
        encoded,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["output"] + weights["offset"],
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the documents' mean cross-entropy loss with respect to each weight."""
    encoded, content, gate, attention, pooled, logits = forward(
        weights, features, offsets
    )
    doc_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
    d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(features.dtype)
    d_passage_logits = attention * d_logits[doc_indices]
    d_attention_logits = d_passage_logits * (
        (encoded - pooled[doc_indices]) @ weights["output"]
    )
    d_gated = np.outer(d_attention_logits, weights["focus"]) * gate
    d_content = d_gated * (1 - content * content)
    d_gate = d_gated * content * (1 - gate)
    d_encoded = (
        np.outer(d_passage_logits, weights["output"])
        + d_content @ weights["content"]
        + d_gate @ weights["gate"]
    )
    d_encoded *= 1 - encoded * encoded
    return {
        "encoder": d_encoded.T @ features,
        "bias": d_encoded.sum(axis=0),
        "content": d_content.T @ encoded,
        "gate": d_gate.T @ encoded,
        "focus": d_attention_logits @ (content * gate),
        "output": d_logits @ pooled,
        "offset": d_logits.sum(keepdims=True),
    }
