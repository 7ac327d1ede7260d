"""Extract the main text of web pages using a tree-structured graphical model over the DOM.

Every element and text block has a hidden state: wrapper, content or boilerplate. A potential on each
parent-child edge scores the state pair from the child's markup, text and position. Sum-product message passing
propagates context through the tree, so a short paragraph inside an article is kept while a long comment inside
a comments section is dropped. Blocks whose content marginal exceeds a threshold form the extracted text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress, cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, octet_length, xxhash64

from wayside.llm.corpus import null_to_empty, make_text_udf
from wayside.llm.kernels.layout import Forest, extract_page_features
from wayside.llm.kernels.learning import Weights, minimise_with_adamw
from wayside.llm.kernels.tree_model import (
    N_STATES,
    content_marginals,
    likelihood_gradient,
)
from wayside.llm.starter_pages import generate_synthetic_pages

BLOCK_SEPARATOR = "\n\n"
PAGES_PER_BATCH = 50

# Each weight has a component shared across parent states, so features of an ad beside the article also apply inside it.
REGULARISATION_PENALTIES = {"shared": 0.002, "by_parent": 0.01}


@dataclass(frozen=True)
class ContentModel:
    """Content extraction model holding the few hundred weights of the parent-child potentials."""

    weights: np.ndarray

    def main_text(self, html: Column | str, threshold: float = 0.5) -> Column:
        """Return the page's content blocks in document order, separated by blank lines.

        Character references are decoded and whitespace within a block is collapsed to one space. A single `<br>`
        counts as whitespace; two in a row end a block. The whole page is parsed, even if it is very long, deeply
        nested or malformed. A null page or a page without an article yields an empty string.
        """
        return make_text_udf(lambda pages: self.extract(pages, threshold), "string")(
            html
        )

    def blocks(self, html: Column | str) -> Column:
        """Return all visible blocks in document order, each with its `text` and content probability, `marginal`."""

        def score_blocks(pages: pa.Array) -> pa.Array:
            forest = extract_page_features(pages.to_pylist())
            texts = pa.array(compress(forest.texts, forest.is_text), pa.string())
            marginals = pa.array(
                content_marginals(forest, self.weights)[forest.is_text]
            )
            scored_blocks = pa.StructArray.from_arrays(
                [texts, marginals], ["text", "marginal"]
            )
            return pa.ListArray.from_arrays(
                np.flatnonzero(forest.is_text).searchsorted(forest.bounds),
                scored_blocks,
            )

        return make_text_udf(
            score_blocks, "array<struct<text:string,marginal:double>>"
        )(html)

    def extract(self, pages: pa.Array, threshold: float = 0.5) -> pa.Array:
        forest = extract_page_features(pages.to_pylist())
        is_content = (
            forest.is_text & (content_marginals(forest, self.weights) > threshold)
        ).tolist()
        spans = (slice(start, stop) for start, stop in pairwise(forest.bounds.tolist()))
        return pa.array(
            [
                BLOCK_SEPARATOR.join(compress(forest.texts[span], is_content[span]))
                for span in spans
            ]
        )


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Add the main `text` of each row's `html`, and its length in code points, `n_chars`.

    Existing columns with these names are overwritten and all others are preserved. Returns one row per input
    row, including duplicates, without a shuffle. `model` defaults to `starter_model()`.
    """
    extracted_df = pages.withColumn(
        "text", (model or starter_model()).main_text("html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    max_page_bytes: int = 200_000,
    steps: int = 300,
) -> ContentModel:
    """Train a model on labelled pages, where `text` is the expected `main_text` output for `html`.

    The model is fitted on a hash-based sample of at most `max_pages` pages of up to `max_page_bytes` each.
    Rows with null html are ignored and null text is treated as empty. Raises ValueError if no pages remain.
    """
    eligible_df = labelled_df.filter(octet_length("html") <= max_page_bytes).select(
        "html", null_to_empty("text").alias("text")
    )
    sample = eligible_df.orderBy(xxhash64("html", "text")).limit(max_pages).toArrow()
    return fit(list(zip(sample["html"].to_pylist(), sample["text"].to_pylist())), steps)


@cache
def starter_model() -> ContentModel:
    """Return the default model, trained on built-in synthetic pages, for users without their own labelled data."""
    return fit(generate_synthetic_pages(), steps=300)


def fit(examples: Sequence[tuple[str, str]], steps: int) -> ContentModel:
    """Fit a model to in-memory (html, main text) pairs by maximising the likelihood of the block labels."""
    if not examples:
        raise ValueError("There are no labelled pages to train on.")
    batches = [
        _build_labelled_forest(examples[start : start + PAGES_PER_BATCH])
        for start in range(0, len(examples), PAGES_PER_BATCH)
    ]
    batch_iter = cycle(batches)

    def compute_gradients(weights: Weights) -> Weights:
        forest, is_content = next(batch_iter)
        mean_grad = likelihood_gradient(forest, sum(weights.values()), is_content) / (
            len(forest.bounds) - 1
        )
        grads = {"shared": mean_grad.sum(axis=1, keepdims=True), "by_parent": mean_grad}
        return {
            name: grads[name] + penalty * weights[name]
            for name, penalty in REGULARISATION_PENALTIES.items()
        }

    n_features = batches[0][0].features.shape[1]
    initial_weights = {
        "shared": np.zeros((n_features, 1, N_STATES)),
        "by_parent": np.zeros((n_features, N_STATES, N_STATES)),
    }
    return ContentModel(
        sum(
            minimise_with_adamw(
                initial_weights, compute_gradients, steps, rate=0.08
            ).values()
        )
    )


def _build_labelled_forest(
    examples: Sequence[tuple[str, str]],
) -> tuple[Forest, np.ndarray]:
    forest = extract_page_features([html for html, _ in examples])
    is_content = []
    for (_, text), (start, stop) in zip(examples, pairwise(forest.bounds)):
        content_blocks = set(text.split(BLOCK_SEPARATOR))
        is_content += [block in content_blocks for block in forest.texts[start:stop]]
    return forest, np.array(is_content)
