"""Triangulation of convex polygons of any size, and detection of open edges in a surface."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least

from wayside.geometry.mesh import CORNER_COLUMNS
from wayside.operators.joins import lookup_join, with_size_stats
from wayside.operators.running import with_row_number
from wayside.sources.scratch import checkpoint_as_table

STEPS_PER_RADIAN = 2**52


def triangulate(corners: DataFrame, keys: Sequence[str], angle: Column) -> DataFrame:
    """Triangulate polygons into `v0`, `v1`, `v2`, given each corner's `vertex_id` and `angle` around an interior point.

    Triangles are wound by increasing angle. Ear clipping removes every second corner, then every second remaining
    one, and so on. A corner's index alone thus determines its ear, and each corner belongs to O(log n) triangles.
    """
    quantised = checkpoint_as_table(
        corners.select(
            *keys, "vertex_id", floor(angle * STEPS_PER_RADIAN).alias("turn")
        )
    )
    ring = checkpoint_as_table(with_row_number(quantised, keys, "turn", "place"))
    last_indexes = with_size_stats(
        ring.groupBy(*keys).agg(F.max("place").alias("last"))
    )
    index = col("place")
    stride = expr("place & -place")
    ears = (
        lookup_join(ring, last_indexes, keys, spread_by="place")
        .filter("0 < place AND place < last")
        .withColumns({"before": index - stride, "after": least(index + stride, "last")})
        .select(*keys, "before", col("vertex_id").alias("v1"), "after")
    )
    for neighbour, corner in (("before", "v0"), ("after", "v2")):
        ears = ears.join(
            ring.selectExpr(*keys, f"place AS {neighbour}", f"vertex_id AS {corner}"),
            [neighbour, *keys],
        )
    return ears.select(*keys, *CORNER_COLUMNS)


def find_open_edges(triangles: DataFrame) -> DataFrame:
    """Return each model's edges (`a`, `b`) that are not traversed exactly once in each direction."""
    return (
        triangles.selectExpr(
            "model_id", "stack(3, v0, v1, v1, v2, v2, v0) AS (tail, head)"
        )
        .groupBy(
            least("tail", "head").alias("a"),
            greatest("tail", "head").alias("b"),
            "model_id",
        )
        .agg(expr("count_if(tail < head) = 1 AND count_if(tail > head) = 1 AS is_shut"))
        .filter("NOT is_shut")
        .drop("is_shut")
    )
