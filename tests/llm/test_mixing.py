from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from tests.llm.support import prose, table, with_clashing_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from wayside.llm.mixing import mix_sources
from wayside.llm.queries import source_mix, build_standard_mix

DOCUMENT_COLUMNS = "doc_id bigint, text string, source string"
WEIGHT_COLUMNS = "source string, weight double"


def brute_force_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    remaining, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining -= sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_standard_mix(actual: list[dict], rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = brute_force_targets(source_sizes)
    assert_same_rows(
        [
            (row["doc_id"], row["size"], row["source_size"], row["target"])
            for row in actual
        ],
        [
            (doc_id, size, source_sizes[source], float(targets[source]))
            for doc_id, source, size in doc_sizes
        ],
    )
    for row in actual:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_source_mix_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_stored_rows(small_data, "documents")
    ]
    assert_standard_mix(collect_dicts(source_mix(spark, small_data)), rows)


def test_handles_edge_case_rows(spark, no_broadcast):
    rng = Random(0)
    sources = ["hot", "hot", "é", "", None]
    rows = [
        (doc_id, prose(rng, rng.randrange(40)), rng.choice(sources))
        for doc_id in range(200)
    ]
    rows += [
        (300, None, "empty"),
        (301, " \n", "empty"),
        (302, "w " * 50_000, "long"),
        (None, "a\xa0b c", "Z"),
    ]
    rows += [(303, "said three times", "Z")] * 3
    docs = with_clashing_columns(table(spark, DOCUMENT_COLUMNS, rows))
    mix = build_standard_mix(docs)
    allocations = collect_dicts(mix.taken())
    assert_standard_mix(allocations, rows)

    resampled_df = mix.resample(docs)
    assert resampled_df.columns == docs.columns
    rows_by_id = {row[0]: row for row in rows}
    epoch_counts = [
        (row["doc_id"], int(row["taken"] / row["size"] + 0.5))
        for row in allocations
        if row["size"]
    ]
    expected = [
        rows_by_id[doc_id] for doc_id, count in epoch_counts for _ in range(count)
    ]
    assert_same_rows(resampled_df.select("doc_id", "text", "source"), expected)


def test_schedule_is_balanced_and_independent_of_partitioning(spark):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 20), "abcd"[doc_id % 4])
        for doc_id in range(4000)
    ]
    docs = table(spark, DOCUMENT_COLUMNS, rows)
    weights = table(
        spark,
        WEIGHT_COLUMNS,
        [("a", 3.0), ("a", 2.0), ("b", 2.0), ("c", 1.0), ("d", None), ("e", 9.0)],
    )
    schedule, repartitioned_schedule = (
        mix_sources(df, weights, total_share=0.6, max_epochs=2, block_tokens=16)
        .schedule.drop("row_id")
        .toArrow()
        for df in (docs, docs.repartition(5, "text"))
    )
    assert_same_rows(collect_tuples(schedule), collect_tuples(repartitioned_schedule))

    slots = defaultdict(Counter)
    token_counts = Counter()
    for span in schedule.to_pylist():
        slots[span["slot"]][span["source"]] += span["n_tokens"]
        positions = range(span["first_token"], span["first_token"] + span["n_tokens"])
        token_counts.update(
            (span["doc_id"], span["epoch"], position) for position in positions
        )
    assert set(token_counts.values()) == {1}
    assert sum(list(block.values()) != [16] for block in slots.values()) <= 3

    block_counts = Counter()
    for count, slot in enumerate(sorted(slots), 1):
        block_counts.update(slots[slot].keys())
        expected_counts = [count * share / 8 for share in (5, 2, 1, 0)]
        assert [block_counts[source] for source in "abcd"] == pytest.approx(
            expected_counts, abs=4
        )


def test_handles_empty_table(spark):
    assert (
        collect_tuples(build_standard_mix(table(spark, DOCUMENT_COLUMNS, [])).taken())
        == []
    )
