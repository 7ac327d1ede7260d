"""An LSH forest (Bawa, Condie and Ganesan, 2005) stored as one range-partitioned, sorted table.

Sorting a tree's paths linearises its prefix trie: the leaves under any prefix are contiguous. Each leaf therefore
only needs to be compared with its predecessor, and a skewed prefix simply spans several partitions.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, spark_partition_id

from wayside.llm.kernels.minhash import MAX_DEPTH, common_prefix_length
from wayside.sources.scratch import checkpoint_as_table

LEAF_SORT_COLUMNS = ("tree", "path", "node")
NEIGHBOUR_SCHEMA = (
    "tree int, path bigint, node bigint, part int, root bigint, depth int"
)
CROWD = 256


def expected_recall(depths: list[int], threshold: float) -> float:
    """Return the probability that two sets with similarity `threshold` collide in any tree at these prefix depths."""
    return 1 - math.prod(1 - threshold**depth for depth in depths)


def choose_prefix_depths(
    n_trees: int,
    threshold: float,
    recall: float,
    merge_counts: Mapping[tuple[int, int], int],
) -> list[int]:
    """Choose each tree's prefix depth, reducing from the maximum one tree at a time until `recall` is reached.

    `merge_counts` gives the number of branches that merge at each (tree, depth). At each level, the trees with the
    fewest merges are reduced first, so trees skewed by a common passage keep longer prefixes. Counts are compared
    by order of magnitude only, so that no single pair determines the choice.
    """
    depths = [MAX_DEPTH] * n_trees
    for depth in range(MAX_DEPTH - 1, 0, -1):
        skew = [
            (merge_counts.get((tree, depth), 0) // CROWD).bit_length()
            for tree in range(n_trees)
        ]
        for tree in sorted(range(n_trees), key=skew.__getitem__):
            if expected_recall(depths, threshold) < recall:
                depths[tree] = depth
    if expected_recall(depths, threshold) < recall:
        raise ValueError(
            f"{n_trees} trees cannot reach a recall of {recall} at a similarity of {threshold}."
        )
    return depths


def search_forest(
    nodes: DataFrame, n_trees: int, threshold: float, recall: float
) -> tuple[DataFrame, list[int]]:
    """Link adjacent nodes (`node`, `paths`) that share a prefix. Returns the edges and each tree's prefix depth.

    There is at most one edge (`node`, `root`) per node and tree, regardless of how many nodes share a prefix.
    """
    shallowest = min(choose_prefix_depths(n_trees, threshold, recall, {}))
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scanned = checkpoint_as_table(
        nodes.select("node", posexplode("paths").alias("tree", "path"))
        .repartitionByRange(n_partitions, *LEAF_SORT_COLUMNS)
        .sortWithinPartitions(*LEAF_SORT_COLUMNS)
        .select(*LEAF_SORT_COLUMNS, spark_partition_id().alias("part"))
        .mapInArrow(partial(_scan_partition_leaves, shallowest), NEIGHBOUR_SCHEMA)
    )
    boundary_leaves = (
        scanned.filter(col("depth").isNull())
        .select(*LEAF_SORT_COLUMNS, "part")
        .distinct()
        .toArrow()
    )
    sorted_boundaries = boundary_leaves.sort_by(
        [(name, "ascending") for name in LEAF_SORT_COLUMNS]
    )
    cross_partition = _find_neighbours(
        sorted_boundaries, shallowest, np.diff(sorted_boundaries["part"]) != 0
    )
    neighbours = scanned.filter(col("depth").isNotNull()).union(
        nodes.sparkSession.createDataFrame(cross_partition).coalesce(1)
    )

    merge_counts = {
        (tree, depth): count
        for tree, depth, count in neighbours.groupBy("tree", "depth").count().collect()
    }
    depths = choose_prefix_depths(n_trees, threshold, recall, merge_counts)
    return (
        neighbours.filter(col("depth") >= lit(depths)[col("tree")]).select(
            "node", "root"
        ),
        depths,
    )


def _scan_partition_leaves(
    shallowest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's neighbours, then its first and last leaves with a null depth for cross-partition linking."""
    first = last = None
    for batch in batches:
        leaves = pa.Table.from_batches([batch] if last is None else [last, batch])
        yield from _find_neighbours(leaves, shallowest).to_batches()
        first = batch[:1] if first is None else first
        last = batch[-1:]
    for boundary_leaf in () if first is None else (first, last):
        yield boundary_leaf.append_column(
            "root", pa.nulls(1, pa.int64())
        ).append_column("depth", pa.nulls(1, pa.int32()))


def _find_neighbours(
    leaves: pa.Table, shallowest: int, pair_mask: np.ndarray | bool = True
) -> pa.Table:
    """Return the sorted leaves that share a prefix of at least `shallowest` bytes with their predecessor.

    Adds the predecessor's node as `root` and the common prefix length as `depth`.
    """
    tree, path, node = (leaves[name].to_numpy() for name in LEAF_SORT_COLUMNS)
    depth = common_prefix_length(path[:-1], path[1:]).astype(np.int32)
    prev_idx = np.flatnonzero(
        (tree[:-1] == tree[1:]) & (depth >= shallowest) & pair_mask
    )
    return (
        leaves.take(prev_idx + 1)
        .append_column("root", [node[prev_idx]])
        .append_column("depth", [depth[prev_idx]])
    )
