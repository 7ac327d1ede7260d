from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, prose, table, with_clashing_columns, words
from tests.support import assert_same_rows, read_stored_rows, collect_tuples
from wayside.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from wayside.llm.kernels.minhash import common_prefix_length, sign
from wayside.llm.lsh_forest import expected_recall, search_forest, choose_prefix_depths
from wayside.llm.queries import near_copies

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def brute_force_jaccard_classes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected near-duplicate clusters by counting shared shingles for every pair of rows."""
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in word_lists
    ]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    clusters = [{row} for row in range(len(rows))]
    degrees = Counter()
    for (left, right), overlap in overlaps.items():
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            merged = clusters[left] | clusters[right]
            for row in merged:
                clusters[row] = merged
    member_ids = [
        [rows[row][0] for row in members if rows[row][0] is not None]
        for members in clusters
    ]
    return [
        (
            rows[row][0],
            min(member_ids[row], default=None),
            degrees[row],
            len(clusters[row]),
        )
        for row in range(len(rows))
    ]


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> str:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited)


def test_sample_documents(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    ]
    assert_same_rows(
        near_copies(spark, small_data).select(*RESULT_COLUMNS),
        brute_force_jaccard_classes(rows),
    )


def test_handles_edge_case_rows_and_large_clusters_across_blocks(spark, no_broadcast):
    rng = Random(1)
    base, shared_prefix, chain, borderline, long_doc = (
        words(rng, count) for count in (200, 120, 400, 105, 60_000)
    )
    texts = [
        *(
            apply_random_edits(rng, base, rng.choice((1, 1, 2, 3, 4, 6)))
            for _ in range(90)
        ),
        *(" ".join(shared_prefix + words(rng, rng.randint(5, 45))) for _ in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(borderline[:count]) for count in (84, 104, 105)),
        *(
            " ".join(long_doc),
            apply_random_edits(rng, long_doc, 50),
            " ".join(long_doc[:30_000] + words(rng, 30_000)),
        ),
        *[" ".join(base)] * 5,
        *(None, "", " \n", "two words", "TWO\twords", "two words more"),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, prose(rng, 50))]
    rows += [(None, texts[0]), (None, "no id"), (-1, texts[95])]
    result_df = jaccard_classes(
        with_clashing_columns(documents(spark, rows)), block_words=12_000
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_jaccard_classes(rows)
    )


def test_empty_table(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_prefix_collision_rate_matches_recall_model():
    rng = Random(2)
    originals = [[f"w{rng.getrandbits(40)}" for _ in range(104)] for _ in range(500)]
    signature_batches = [
        sign(pa.array([" ".join(tokens[:count]) for tokens in originals]), 5, 40)
        for count in (84, 104)
    ]
    depth = common_prefix_length(
        *(
            signatures.field("paths").flatten().to_numpy()
            for signatures in signature_batches
        )
    )
    for min_depth in (1, 4, 7, 8):
        assert np.mean(depth >= min_depth) == pytest.approx(0.8**min_depth, abs=0.012)


def test_prefix_depths_shrink_only_to_target_recall_and_skip_skewed_trees():
    depths = choose_prefix_depths(40, 0.8, 0.9999, {(0, 7): 100_000, (1, 7): 3})
    assert (depths[0], depths[1]) == (8, 7)
    assert (
        expected_recall([8, *depths[:1], *depths[2:]], 0.8)
        < 0.9999
        <= expected_recall(depths, 0.8)
    )
    assert max(choose_prefix_depths(40, 0.5, 0.9999, {})) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        choose_prefix_depths(2, 0.1, 0.99, {})


def test_prefix_spanning_partitions_forms_single_chain(spark):
    nodes_df = spark.range(200).selectExpr("id AS node", "array(42L) AS paths")
    assert_same_rows(
        search_forest(nodes_df, 1, 1.0, 0.9)[0],
        [(node + 1, node) for node in range(199)],
    )
