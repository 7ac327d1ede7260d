from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import documents, prose, table, with_clashing_columns
from tests.support import collect_tuples
from wayside.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    compute_weighted_fingerprints,
)

WEIGHT_PAIRS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1, 1], [3, 1]),
    ([1000, *[1] * 20, *[0] * 20], [1000, *[0] * 20, *[1] * 20]),
    ([0.2, 0.5, 7.5], [0.9, 0.1, 2.0]),
    ([2, 4], [20, 40]),
    ([5, 0], [0, 5]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rows = [
        (case, trial, side, f"{trial} {term}", float(weight))
        for case, pair in enumerate(WEIGHT_PAIRS)
        for trial in range(3000)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
    ]
    terms_df = table(
        spark, "case int, trial int, side int, term string, weight double", rows
    )
    pairs = compute_weighted_fingerprints(
        terms_df, ["case", "trial", "side"], 16
    ).groupBy("case", "trial")
    estimates_df = pairs.agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias(
            "estimate"
        )
    )
    for case, estimate in collect_tuples(estimates_df.groupBy("case").avg("estimate")):
        exact = sum(map(min, *WEIGHT_PAIRS[case])) / sum(map(max, *WEIGHT_PAIRS[case]))
        assert estimate == pytest.approx(exact, abs=0.008)


def test_pruning_samples_does_not_change_fingerprints(spark):
    terms_df = spark.range(20_000).selectExpr(
        "id % 20 AS bag", "id AS term", "2 + id div 20 % 2 AS weight", "2500 AS n"
    )
    pruned, unpruned = (
        sorted(
            collect_tuples(
                compute_weighted_fingerprints(terms_df, ["bag"], 8, total_col)
            )
        )
        for total_col in ("n", None)
    )
    assert pruned == unpruned


def test_handles_edge_case_rows_and_weights_by_term_frequency(spark):
    rng = Random(0)
    prefix, suffix_a, suffix_b = (prose(rng, 50_000) for _ in range(3))
    texts = [
        None,
        "",
        " \t",
        "One",
        "one ",
        f"{prefix} {suffix_a}",
        f"{prefix} {suffix_b}",
        "a b c " * 10,
        "a b c " * 100,
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, "One"), (None, "one")])
    result_df = fingerprint_documents(with_clashing_columns(docs_df))
    rows = collect_tuples(result_df.select("doc_id", "fingerprint"))
    fingerprints = dict(rows)
    assert len(rows) == len(texts) + 1
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {256}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
        == fingerprints[None]
    )

    similarities = [
        fingerprint_similarity(lit(fingerprints[i]), lit(fingerprints[j]))
        for i, j in ((5, 5), (5, 6), (7, 8), (5, 7))
    ]
    assert collect_tuples(spark.range(1).select(*similarities))[0] == pytest.approx(
        (1, 1 / 3, 0.1, 0), abs=0.15
    )


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    result_df = fingerprint_documents(documents(spark, []), n_slots=4)
    assert collect_tuples(result_df) == []
    assert "Python" not in result_df._jdf.queryExecution().toString()
