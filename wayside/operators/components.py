"""Distributed connected components for graphs that may be too large for a single task."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from wayside.operators.joins import lookup_join
from wayside.sources.scratch import checkpoint_as_table

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `root`) edges, map each `node` to the smallest node of its component as `root`.

    The roots themselves are omitted. Each task first contracts its partition of the edges to stars. Each iteration
    then applies pointer jumping, repartitions the edges by their larger endpoint and contracts them again, until only
    disjoint stars remain. Partitioning by the larger endpoint spreads even the largest component across tasks.
    """
    num_partitions = max(1, -(-edges.count() // links_per_task))
    stars = checkpoint_as_table(
        edges.select("node", "root")
        .coalesce(num_partitions)
        .mapInArrow(_contract_to_stars, EDGE_SCHEMA)
    )
    while not _are_disjoint(stars):
        grandparents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("beyond")
        )
        shortcut_edges = lookup_join(
            stars, grandparents, "root", spread_by="node", how="left"
        )
        shortcut_edges = shortcut_edges.select(
            "node", coalesce("beyond", "root").alias("root")
        )
        stars = checkpoint_as_table(
            shortcut_edges.repartition(num_partitions, "node").mapInArrow(
                _contract_to_stars, EDGE_SCHEMA
            )
        )
    return stars


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node of each node's component, for an in-memory graph with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["node"], batch["root"]]) for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[
        local_connected_components(len(nodes), *node_indices.reshape(endpoints.shape))
    ]
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _are_disjoint(stars: DataFrame) -> bool:
    endpoints = stars.select(posexplode(array("node", "root")).alias("is_root", "id"))
    role_counts = endpoints.groupBy("id").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
