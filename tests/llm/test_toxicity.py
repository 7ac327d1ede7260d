from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    assert_gradient_matches_numeric,
    documents,
    prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from wayside.llm.corpus import collect_labelled_sample
from wayside.llm.kernels import gru
from wayside.llm.queries import toxicity_scores
from wayside.llm.toxicity import drop_toxic, train_toxicity

# Nonsense words used as placeholders for real insults.
INSULTS = ["grumbix", "snarfwit", "blortface", "blorthead", "blortling"]
LABEL_COLUMNS = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for doc_id in range(400):
        tokens = words(rng, rng.randint(10, 200)) + rng.choices(
            INSULTS, k=2 * (doc_id % 4 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    rows += [(400, None), (None, "no id"), rows[0]]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, 0),
        (None, 1),
        (1, None),
        (0, 1),
    ]
    return train_toxicity(
        with_clashing_columns(documents(spark, rows)),
        table(spark, LABEL_COLUMNS, labels),
        steps=80,
    )


def test_gradients_match_numerical_gradients():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(4, 3, rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_weights.items()
    }
    weights["words"] = rng.standard_normal((6, 4, 5))
    mask = np.arange(6)[:, None] < np.array([6, 1, 3, 6, 2])
    d_logits = rng.standard_normal(5)
    gradients, d_inputs = gru.window_logits_with_gradient(
        weights, weights["words"], mask
    )[1](d_logits)

    def loss(params):
        return gru.window_logits(params, params["words"], mask) @ d_logits

    assert_gradient_matches_numeric(gradients | {"words": d_inputs}, loss, weights)


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    clean_words = words(Random(1), 30_000)
    positions = (0, 47, 63, 15_001, 30_000)
    rows = [
        (
            pos,
            " ".join(
                [*clean_words[:pos], "GRUMBIX,", "“snarfwit”", *clean_words[pos:]]
            ),
        )
        for pos in positions
    ]
    non_toxic_df = drop_toxic(
        documents(spark, [*rows, (-1, " ".join(clean_words))]), model
    )
    assert collect_tuples(non_toxic_df.select("doc_id")) == [(-1,)]


def test_classifies_unseen_words_by_character_features(spark, model):
    rows = [
        (1, prose(Random(2), 30) + " blortfaces blortheaded"),
        (2, prose(Random(2), 30) + " tablecloth"),
    ]
    assert collect_tuples(
        drop_toxic(documents(spark, rows), model).select("doc_id")
    ) == [(2,)]


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "?! \n"), (None, None), (1, None)]
    docs = with_clashing_columns(documents(spark, [*rows, (4, "x" * 200_000)]))
    assert_same_rows(drop_toxic(docs, model), collect_tuples(docs))
    assert (
        collect_tuples(documents(spark, rows).select(model.score("text")))
        == [(0.0,)] * 5
    )
    assert collect_tuples(drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    untrained_model = train_toxicity(docs, table(spark, LABEL_COLUMNS, labels))
    assert_same_rows(
        docs.select("doc_id", untrained_model.score("text")),
        [(1, expected), (2, expected), (3, 0.0)],
    )


def test_sample_respects_limits_and_includes_minority_class(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(300)])
    labels = table(
        spark, LABEL_COLUMNS, [(doc_id, int(doc_id < 5)) for doc_id in range(300)]
    )
    assert np.bincount(
        collect_labelled_sample(docs, labels, 40, 10_000)[1]
    ).tolist() == [20, 5]
    assert len(collect_labelled_sample(docs, labels, 40, 105)[0]) == 10


def test_held_out_accuracy(spark, medium_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(medium_data, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, medium_data))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    clean_preds, toxic_preds = (
        [row["predicted"] for row in held_out if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9
    assert np.mean(clean_preds) <= 0.02
