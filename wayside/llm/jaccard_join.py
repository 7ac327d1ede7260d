"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical words are collapsed into one node, which gets a MinHash path in each LSH forest tree.
2. Prefixes are shortened until the target recall is met. Connected components of prefix matches form neighbourhoods.
3. Texts are fetched only for nodes in a neighbourhood. Large neighbourhoods are pruned using two exact bounds, and
   the rest is partitioned into tiles of bounded size, in which every pair with a matching prefix is verified exactly.
4. Each tile returns a link count and one spanning edge per node, so pairs are never materialised as rows.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wayside.llm.corpus import filter_kept_rows, null_to_empty, make_text_udf, text_hash
from wayside.llm.kernels import minhash
from wayside.llm.lsh_forest import search_forest
from wayside.operators.components import (
    connected_components,
    local_connected_components,
)
from wayside.operators.joins import lookup_join, spread
from wayside.sources.scratch import checkpoint_as_table, self_cleaning

# Approximate block size in words. Each text adds a fixed overhead, which also limits the number of texts per block.
MAX_WORDS_PER_BLOCK = 1 << 19
TEXT_OVERHEAD_WORDS = 512
VERIFIED_COLUMNS = "node bigint, root bigint, n_links bigint"


@self_cleaning
def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    n_trees: int = 40,
    block_words: int = MAX_WORDS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`, and cluster them.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in its connected component),
    `n_links` (the number of other similar rows, including exact duplicates), `class_size`, `kept` (whether it
    ranks first in its class) and `text_hash`. Every link is verified. A pair exactly at the threshold is found
    with probability `recall`, and more similar pairs with higher probability.

    Words are split on ASCII whitespace and only A-Z are lower-cased. A text shorter than a shingle is a single
    shingle, so it is linked only to texts with the same words; null and blank texts all match each other.
    Null ids sort last. Duplicate rows are linked to each other and get identical results.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    texts_df = docs.select(
        "doc_id",
        text_hash("text").alias("text_hash"),
        null_to_empty("text").alias("text"),
    )
    signature_udf = make_text_udf(
        partial(minhash.sign, width=shingle_words, n_trees=n_trees),
        minhash.SIGNATURE_TYPE,
    )
    with_signature_df = texts_df.withColumn("signature", signature_udf("text"))
    signatures_df = checkpoint_as_table(
        with_signature_df.select("doc_id", "text_hash", "signature.*")
    )
    nodes_df = checkpoint_as_table(
        signatures_df.groupBy("words_digest", "n_words")
        .agg(
            count("*").alias("copies"),
            F.min(_row_key()).alias("first"),
            any_value("paths").alias("paths"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates_df, depths = search_forest(nodes_df, n_trees, threshold, recall)
    members_df = _join_candidate_texts(
        nodes_df, connected_components(candidates_df), texts_df
    )
    members_df = _prune_large_neighbourhoods(
        members_df, shingle_words, threshold, block_words
    )
    verified_df = checkpoint_as_table(
        _verify_candidates(members_df, shingle_words, threshold, depths, block_words)
    )
    return _join_class_stats(signatures_df, nodes_df, verified_df)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_classes` class, preserving all columns."""
    return filter_kept_rows(docs, jaccard_classes(docs, **options))


def _row_key() -> Column:
    return struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")


def _join_candidate_texts(
    nodes_df: DataFrame, components_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return the nodes that have candidate matches, with their `neighbourhood`, `text` and `weight` within a block."""
    roots_df = components_df.select(col("root").alias("node"), "root").distinct()
    assignments_df = components_df.union(roots_df).withColumnRenamed(
        "root", "neighbourhood"
    )
    candidate_nodes_df = checkpoint_as_table(nodes_df.join(assignments_df, "node"))
    candidate_texts_df = texts_df.select(_row_key().alias("first"), "text").join(
        candidate_nodes_df.select("first"), "first", "left_semi"
    )
    weight = (col("n_words") + TEXT_OVERHEAD_WORDS).alias("weight")
    members_df = candidate_nodes_df.join(
        candidate_texts_df.dropDuplicates(["first"]), "first"
    )
    return checkpoint_as_table(
        members_df.select("neighbourhood", "node", "copies", "paths", "text", weight)
    )


def _prune_large_neighbourhoods(
    members_df: DataFrame, shingle_words: int, threshold: float, block_words: int
) -> DataFrame:
    """Eliminate most pairwise comparisons in large neighbourhoods without changing the result.

    A text with too many shingles unique to it cannot match any other member and is dropped. This handles texts
    that only quote the same passage. Texts within half the maximum Jaccard distance of the pivot (the shingles
    found in most members) are all similar to each other by the triangle inequality, and are flagged `in_core`.
    This handles large groups of near-duplicates.
    """
    sizes_df = members_df.groupBy("neighbourhood").agg(
        F.sum("weight").alias("total"), count("*").alias("n_members")
    )
    large_neighbourhoods_df = checkpoint_as_table(
        sizes_df.filter(col("total") > block_words)
    )
    members_df = members_df.withColumn("in_core", lit(False))
    if large_neighbourhoods_df.isEmpty():
        return members_df
    shingles_udf = make_text_udf(
        partial(minhash.shingle_sets, width=shingle_words), "array<bigint>"
    )
    large_members_df = lookup_join(
        members_df, large_neighbourhoods_df, "neighbourhood", "node"
    )
    common_shingle = when(col("holders") > 1, col("shingle"))
    shingle_stats_df = checkpoint_as_table(
        large_members_df.select(
            "neighbourhood",
            "n_members",
            "node",
            explode(shingles_udf("text")).alias("shingle"),
        )
        .groupBy("neighbourhood", "n_members", "shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter((col("holders") == 1) | (2 * col("holders") > col("n_members")))
        .groupBy("neighbourhood", when(col("holders") == 1, col("node")).alias("node"))
        .agg(count("*").alias("n_private"), collect_list(common_shingle).alias("pivot"))
    )
    # Each pivot shingle occurs in more than half of the members, so the pivot is at most twice their mean size.
    pivots_df = shingle_stats_df.filter(col("node").isNull()).select(
        "neighbourhood", "pivot"
    )
    n_shingles = size("shingles")
    n_shared = size(array_intersect("shingles", "pivot"))
    in_core = col("pivot").isNotNull() & (
        n_shared / (n_shingles + size("pivot") - n_shared) > (1 + threshold) / 2
    )
    flagged_df = checkpoint_as_table(
        lookup_join(large_members_df, pivots_df, "neighbourhood", "node", "left")
        .join(shingle_stats_df.select("node", "n_private"), "node", "left")
        .withColumn("shingles", shingles_udf("text"))
        .withColumns(
            {
                "in_core": in_core,
                "may_link": (n_shingles - zeroifnull("n_private")) / n_shingles
                >= threshold,
            }
        )
        .select(*members_df.columns, "may_link")
    )
    small_members_df = lookup_join(
        members_df, large_neighbourhoods_df, "neighbourhood", "node", "left_anti"
    )
    return small_members_df.unionByName(flagged_df.filter("may_link").drop("may_link"))


def _verify_candidates(
    members_df: DataFrame,
    shingle_words: int,
    threshold: float,
    depths: Sequence[int],
    block_words: int,
) -> DataFrame:
    """Return rows of `node`, a `root` in its class and a partial `n_links` count. Core-to-core comparisons are skipped."""
    in_core = col("in_core")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_words)

    layouts_df = checkpoint_as_table(
        members_df.groupBy("neighbourhood").agg(
            count_blocks(~in_core).alias("outer_blocks"),
            count_blocks(in_core).alias("core_blocks"),
            F.sum(when(in_core, col("copies"))).alias("core_rows"),
            F.min(when(in_core, col("node"))).alias("core_root"),
        )
    )
    with_layout_df = lookup_join(members_df, layouts_df, "neighbourhood", "node")
    core_links_df = with_layout_df.filter(in_core).select(
        "node", "core_root", col("core_rows") - col("copies")
    )

    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    tile_keys = ["neighbourhood", "low", "high"]
    tiled_df = (
        with_layout_df.filter(outer_blocks > 0)
        .withColumn(
            "block",
            when(in_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
                pmod(node_hash, outer_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*tile_keys, "block", "node", "copies", "paths", "text")
    )

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        tile = tile.sort_by("block")
        block, node, copies = (
            tile[name].to_numpy() for name in ("block", "node", "copies")
        )
        left = right = np.empty(0, np.int64)
        if block[0] == low and block[-1] == high:
            shingle_sets = minhash.shingle_sets(
                tile["text"].combine_chunks(), shingle_words
            )
            paths = (
                tile["paths"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(node), -1)
            )
            left, right = minhash.find_similar_pairs(
                shingle_sets, paths, np.count_nonzero(block == low), depths, threshold
            )
        n_links = np.bincount(left, copies[right], len(node)) + np.bincount(
            right, copies[left], len(node)
        )
        root = node[local_connected_components(len(node), left, right)]
        has_links = n_links > 0
        return pa.table(
            {
                "node": node[has_links],
                "root": root[has_links],
                "n_links": n_links[has_links].astype(np.int64),
            }
        )

    return (
        spread(tiled_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, VERIFIED_COLUMNS)
        .union(core_links_df)
    )


def _join_class_stats(
    signatures_df: DataFrame, nodes_df: DataFrame, verified_df: DataFrame
) -> DataFrame:
    """Join node and class statistics onto each row. Rows with no matches are absent from both statistics tables."""
    links_df = verified_df.select("node", col("node").alias("root"), "n_links")
    roots_df = connected_components(verified_df).withColumn("n_links", lit(0))
    node_links_df = (
        links_df.union(roots_df)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
    )
    matched_nodes_df = checkpoint_as_table(
        nodes_df.join(node_links_df, "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": zeroifnull("n_links") + col("copies") - 1,
            }
        )
        .filter(col("n_links") > 0)
        .select("words_digest", "root", "first", "copies", "n_links")
    )
    classes_df = matched_nodes_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    stats_df = lookup_join(
        matched_nodes_df.select("words_digest", "root", "n_links"),
        classes_df,
        "root",
        "words_digest",
    )
    canonical_key = coalesce("first", _row_key())
    return lookup_join(
        signatures_df, checkpoint_as_table(stats_df), "words_digest", "doc_id", "left"
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical_key == _row_key()).alias("kept"),
        "text_hash",
    )
