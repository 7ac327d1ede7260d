from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    assert_gradient_matches_numeric,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from wayside.llm import quality
from wayside.llm.queries import quality_scores


def generate_text(rng: Random, n_passages: int, corrupt_index: int | None) -> str:
    """Generate synthetic text, corrupting the passage at `corrupt_index` unless it is None."""
    passages = [prose(rng, 64) for _ in range(n_passages)]
    if corrupt_index is not None:
        passages[corrupt_index] = passages[corrupt_index].upper().replace(" ", "#$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 2 + doc_id % 29, None if doc_id % 2 else 1))
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(201)] + [(None, 1), (3, None)]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0], (200, None)]))
    return quality.train_quality(
        docs, table(spark, "doc_id bigint, label int", labels), steps=300
    )


def test_gradients_match_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in quality.init_weights(5, rng).items()
    }
    features = rng.normal(0, 3, (9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def loss(params):
        logits = quality.forward(params, features, offsets).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradient_matches_numeric(
        quality.compute_gradients(weights, features, offsets, labels), loss, weights
    )


def test_attention_peaks_on_corrupt_passage(spark, model):
    rng = Random(1)
    docs = documents(
        spark,
        [
            (position, generate_text(rng, 25, position))
            for position in (0, 13, 24, None)
        ],
    )
    for position, score, attention in collect_tuples(
        docs.select("doc_id", model.score("text"), model.attention("text"))
    ):
        assert (len(attention), sum(attention)) == (25, pytest.approx(1))
        assert (
            score > 0.7
            if position is None
            else score < 0.3 and np.argmax(attention) == position
        )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(Random(2), 3000, None)
    docs = documents(
        spark, [(1, None), (2, ""), (None, " \n"), (4, long_text), (4, long_text)]
    )
    actual = docs.select("doc_id", model.score("text") == 0, model.score("text") > 0.7)
    assert_same_rows(
        actual,
        [
            (1, True, False),
            (2, True, False),
            (None, True, False),
            *[(4, False, True)] * 2,
        ],
    )


def test_handles_empty_tables(spark):
    untrained_model = quality.train_quality(
        documents(spark, []), table(spark, "doc_id bigint, label int", [])
    )
    assert (
        collect_tuples(documents(spark, []).select(untrained_model.score("text"))) == []
    )
    assert collect_tuples(
        documents(spark, [(1, "text")]).select(untrained_model.score("text"))
    ) == [(0.5,)]


def test_held_out_accuracy(spark, medium_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_data, "labels")
    }
    rows = [
        row
        for row in collect_dicts(quality_scores(spark, medium_data))
        if row["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if labels.get(row["doc_id"]) == label
                ]
            )
            >= 0.98
        )
