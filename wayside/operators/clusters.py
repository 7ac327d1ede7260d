"""Exact geospatial DBSCAN clustering that avoids pairwise comparisons in dense areas.

Rows are converted to 3-D points on a grid whose cell diagonal equals the radius (Gan and Tao, 2015). All points in a
cell are within the radius of each other, so a dense cell contains only core points and neighbour counts are needed
only for the few points in sparse cells. Clusters are then connected components of a graph of cells rather than points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    radians,
    sequence,
    shiftright,
    sin,
    struct,
)

from wayside.functions.vectors import AXES, Vector
from wayside.operators.components import connected_components
from wayside.operators.joins import lookup_join, with_size_stats, union_all
from wayside.sources.scratch import checkpoint_as_table, self_cleaning

EARTH_RADIUS_M = 6_371_000
MIN_RADIUS_M = 0.1

# Coordinates are integers, scaled so that a cell's side is 2^32. Adjacent cells are joined on blocks of 8 x 8 x 8 cells.
CELL_BITS, BLOCK_BITS, ZOOM_BITS = 32, 35, 2
SCALED_RADIUS_SQUARED = 3.0 * 4**CELL_BITS
SCALED_RADIUS = math.ceil(math.sqrt(SCALED_RADIUS_SQUARED))


@self_cleaning
def density_clusters(
    rows: DataFrame, id_column: str, radius_m: float, min_rows: int
) -> DataFrame:
    """Run DBSCAN and return the id, `is_core`, `cluster` and `cluster_size` of each row with valid `lat` and `lon` degrees.

    A row is a core point if at least `min_rows` rows, including itself, lie within a great-circle distance of
    `radius_m`. Core points transitively connected within that radius form a cluster, labelled with their smallest id.
    Any other row takes the smallest label among the core points within its radius. If there are none, it is noise
    and has a null cluster and size. Positions are rounded to about 1e-10 of the radius.
    """
    if not MIN_RADIUS_M <= radius_m <= EARTH_RADIUS_M:
        raise ValueError(
            f"The radius must be from {MIN_RADIUS_M} to {EARTH_RADIUS_M} metres."
        )
    valid_rows = rows.filter(
        col("lat").between(-90, 90) & col("lon").between(-180, 180)
    )
    points = valid_rows.select(
        col(id_column).alias("id"), *_to_cartesian(radius_m).aliased()
    )
    distinct_points = points.groupBy(*AXES).agg(
        count("*").alias("weight"), F.min("id").alias("first")
    )
    grid_points = checkpoint_as_table(
        distinct_points.withColumn("cell", _cube_key(CELL_BITS))
    )

    probes = checkpoint_as_table(_build_probes(grid_points, min_rows))
    neighbour_counts = (
        _join_nearby_probes(grid_points, probes)
        .groupBy("probe")
        .agg(F.sum("weight").alias("neighbours"))
    )
    non_core_points = checkpoint_as_table(
        neighbour_counts.filter(col("neighbours") < min_rows)
    )
    core_points = checkpoint_as_table(
        grid_points.join(non_core_points.select("probe.*"), list(AXES), "left_anti")
    )

    labelled_core = _join_on_cell(
        core_points, checkpoint_as_table(_cluster_cells(core_points))
    )
    border_matches = _join_nearby_probes(
        labelled_core, probes.join(non_core_points, "probe", "left_semi")
    )
    border_points = border_matches.groupBy("probe").agg(
        F.min("cluster").alias("cluster")
    )
    members = checkpoint_as_table(
        labelled_core.select(
            *AXES, "weight", "cluster", lit(True).alias("is_core")
        ).union(border_points.select("probe.*", "cluster", lit(False)))
    )
    cluster_sizes = with_size_stats(
        members.groupBy("cluster").agg(F.sum("weight").alias("cluster_size"))
    )
    members_with_size = lookup_join(
        members, cluster_sizes, "cluster", spread_by=struct(*AXES), hot_among=members
    )
    return lookup_join(
        points, members_with_size, AXES, spread_by="id", how="left", hot_among=points
    ).select(
        col("id").alias(id_column),
        coalesce("is_core", lit(False)).alias("is_core"),
        "cluster",
        "cluster_size",
    )


def _build_probes(points: DataFrame, min_rows: int) -> DataFrame:
    """Emit each point in a sparse cell (fewer than `min_rows` rows) as a `probe`, once per adjacent `cell`."""
    cells = checkpoint_as_table(_compute_bounding_boxes(points, CELL_BITS))
    sparse_cells = cells.filter(col("weight") < min_rows)
    adjacent_cells = _find_adjacent_cells(sparse_cells, cells).selectExpr(
        "a.cube AS cell", "b.cube AS reached"
    )
    replicated_points = _join_on_cell(
        points, sparse_cells.selectExpr("cube AS cell")
    ).join(adjacent_cells, "cell")
    return replicated_points.select(
        struct(*AXES, "weight").alias("probe"), col("reached").alias("cell")
    )


def _join_nearby_probes(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Join points to the probes within the radius. The grid bounds the probes per cell, so this is linear in the points."""
    return _join_on_cell(points, probes).filter(
        _is_within_radius(Vector.of() - Vector.of("probe.{}"))
    )


def _cluster_cells(core_points: DataFrame) -> DataFrame:
    """Return the `cluster` label of every `cell` that contains core points."""
    cells = checkpoint_as_table(
        _compute_bounding_boxes(core_points, CELL_BITS).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    roots = connected_components(_find_cell_edges(core_points, cells))
    cell_roots = cells.join(roots, "node", "left").selectExpr(
        "cube AS cell", "first", "coalesce(root, node) AS root"
    )
    labels = with_size_stats(
        cell_roots.groupBy("root").agg(F.min("first").alias("cluster"))
    )
    return lookup_join(
        cell_roots, labels, "root", spread_by="cell", hot_among=roots
    ).select("cell", "cluster")


def _find_cell_edges(core_points: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a (`node`, `root`) edge for each pair of cells with core points within the radius of each other.

    A pair of bounding boxes is pruned if the gap between them exceeds the radius, and yields an edge if their sample
    points are within it. Unresolved pairs are subdivided into smaller boxes and tested again. One match resolves
    the pair of cells, and the test is exact once each box holds a single point.
    """
    pairs = (
        _find_adjacent_cells(cells, cells)
        .selectExpr("a.node AS node", "b.node AS root", "a", "b")
        .filter("root < node")
    )
    samples_within_radius = _is_within_radius(
        Vector.of("a.sample.{}") - Vector.of("b.sample.{}")
    ).alias("touches")
    edges = []
    for bits in range(CELL_BITS, -1, -ZOOM_BITS):
        cube_columns = (col(f"{side}.cube").alias(f"cube_{side}") for side in "ab")
        tested_pairs = checkpoint_as_table(
            pairs.select("node", "root", *cube_columns, samples_within_radius)
        )
        edges.append(tested_pairs.filter("touches").select("node", "root").distinct())
        pairs = tested_pairs.join(edges[-1], ["node", "root"], "left_anti")
        if pairs.isEmpty():
            break
        unresolved_cubes = with_size_stats(
            pairs.select(explode(array("cube_a", "cube_b")).alias("parent")).distinct()
        )
        unresolved_points = lookup_join(
            core_points.withColumn("parent", _cube_key(bits)),
            unresolved_cubes,
            "parent",
            struct(*AXES),
            "left_semi",
        )
        core_points = checkpoint_as_table(unresolved_points)
        child_boxes = _compute_bounding_boxes(
            core_points, bits - ZOOM_BITS, "parent"
        ).select("parent", struct("*"))
        for side in "ab":
            pairs = pairs.join(child_boxes.toDF(f"cube_{side}", side), f"cube_{side}")
        pairs = pairs.filter(_is_within_radius(_box_gap()))
    return union_all(edges)


def _compute_bounding_boxes(points: DataFrame, bits: int, *keys: str) -> DataFrame:
    """Compute the bounding box (`low`, `high`) and a `sample` point for each non-empty `cube` of side 2^bits."""
    return points.groupBy(*keys, _cube_key(bits).alias("cube")).agg(
        struct(*Vector.of().map(F.min).aliased()).alias("low"),
        struct(*Vector.of().map(F.max).aliased()).alias("high"),
        F.min(struct(*AXES)).alias("sample"),
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
    )


def _find_adjacent_cells(left_cells: DataFrame, right_cells: DataFrame) -> DataFrame:
    """Return the cell pairs (`a`, `b`) whose bounding boxes are within the radius of each other, including self-pairs."""
    left = left_cells.select(struct("*").alias("a"))
    right = right_cells.select(struct("*").alias("b"))
    for axis in AXES:
        bounds = (
            col(f"a.low.{axis}") - SCALED_RADIUS,
            col(f"a.high.{axis}") + SCALED_RADIUS,
        )
        left = left.withColumn(
            axis,
            explode(sequence(*(shiftright(bound, BLOCK_BITS) for bound in bounds))),
        )
        right = right.withColumn(axis, shiftright(f"b.low.{axis}", BLOCK_BITS))
    return (
        left.join(right, list(AXES))
        .filter(_is_within_radius(_box_gap()))
        .select("a", "b")
    )


def _join_on_cell(points: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup_join(
        points, lookup_df, "cell", spread_by=struct(*AXES), hot_among=points
    )


def _to_cartesian(radius_m: float) -> Vector:
    """Convert `lat` and `lon` to scaled integer Cartesian coordinates.

    Chord length is monotonic in great-circle distance, and the poles and antimeridian need no special handling in 3-D.
    """
    chord = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2)
    lat, lon = radians("lat"), radians("lon")
    unit_vector = Vector(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return (unit_vector * (math.sqrt(SCALED_RADIUS_SQUARED) / chord)).map(floor)


def _cube_key(bits: int) -> Column:
    return struct(
        *Vector.of().map(lambda coordinate: shiftright(coordinate, bits)).aliased()
    )


def _box_gap() -> Vector:
    gaps_ab = Vector.of("b.low.{}") - Vector.of("a.high.{}")
    gaps_ba = Vector.of("a.low.{}") - Vector.of("b.high.{}")
    return Vector(
        *(greatest(gap_ab, gap_ba, lit(0)) for gap_ab, gap_ba in zip(gaps_ab, gaps_ba))
    )


def _is_within_radius(offset: Vector) -> Column:
    offset = offset.map(lambda component: component.cast("double"))
    return offset.dot(offset) <= SCALED_RADIUS_SQUARED
