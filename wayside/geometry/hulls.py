"""Distributed convex hulls for models of any size.

Each block of a model's points is first reduced to the vertices of its local hull. If few enough remain,
a single task computes the model's hull. A finely curved model retains most of its points, so it is
partitioned by face normal: each cone of directions receives the points that can be extreme in one of
those directions, and returns the faces whose normals lie in the cone.

The vertices of a flat face appear together in every cone around its normal, so splitting cannot separate
them. An oversized cone with coplanar points is therefore skipped, and the resulting hole is filled using joins.

A cone is a square cell on a side of the unit cube. Sides 0 to 2 face +x, +y and +z, and 3 to 5 face -x, -y
and -z. At `level` n a side has 2^n by 2^n cells, indexed by `u` and `v` along the next two axes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    count,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wayside.functions.vectors import AXES, Vector
from wayside.geometry.kernels import hull
from wayside.geometry.mesh import (
    CORNER_COLUMNS,
    POINT_COLUMNS,
    VERTEX_KEY,
    Mesh,
    get_positions,
    explode_triangle_vertices,
)
from wayside.geometry.points import mean_position_aggregates
from wayside.geometry.polygons import find_open_edges, triangulate
from wayside.operators.joins import lookup_join, with_size_stats, spread, union_all
from wayside.operators.running import id_block, with_running_aggregates
from wayside.sources.scratch import checkpoint, checkpoint_as_table

MAX_POINTS_PER_TASK = 65_536

CONE_KEY = ["u", "v", "side", "level", "model_id"]
FACE_KEY = ["face", "model_id"]
ROOT_CONE_SIDE = -1

# Maximum split depth. Only a nearly flat face that deviates by more than rounding error can still be oversized.
MAX_LEVEL = 16

# Points are coplanar if they deviate from a plane by at most this fraction of their largest absolute coordinate.
FLATNESS_TOLERANCE = 1e-12

# Flat faces are keyed by their quantized unit normal. The offset keeps round values away from bucket boundaries.
NORMAL_STEP, NORMAL_OFFSET = 2**-20, 0.3


def compute_convex_hulls(
    points: DataFrame, task_points: int = MAX_POINTS_PER_TASK
) -> Mesh:
    """Compute each model's convex hull as a closed, outward-facing mesh. Models with zero volume are omitted.

    Hull vertices keep the ids of the input points.
    """
    blocks = points.select(
        "model_id", "vertex_id", *AXES, id_block("vertex_id").alias("block")
    )
    candidates = checkpoint(
        spread(blocks, "block", "model_id")
        .groupBy("block", "model_id")
        .applyInArrow(_find_block_hull_vertices, POINT_COLUMNS)
    )
    small_cones, flat_cones = _partition_into_cones(candidates, task_points)
    faces = checkpoint(_faces_by_task(union_all(small_cones)))
    if flat_cones:
        faces = _add_flat_faces(faces, checkpoint_as_table(union_all(flat_cones)))

    ranked_faces = with_running_aggregates(
        faces.withColumn("rank", lit(1)),
        ["model_id"],
        [id_block("v0")],
        CORNER_COLUMNS,
        {"rank": F.sum},
    )
    hull_vertex_ids = faces.select("model_id", explode_triangle_vertices()).distinct()
    return Mesh(
        candidates.join(hull_vertex_ids, VERTEX_KEY, "left_semi").select(
            *candidates.columns
        ),
        ranked_faces.selectExpr("model_id", "rank - 1 AS triangle_id", *CORNER_COLUMNS),
    )


def _partition_into_cones(
    candidates: DataFrame, task_points: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Replicate candidates to each cone that needs them. Return the points of small and of oversized flat cones."""
    pending = candidates.withColumns(
        {"u": lit(0), "v": lit(0), "side": lit(0), "level": lit(ROOT_CONE_SIDE)}
    )
    small_cones, flat_cones = [], []
    for level in range(MAX_LEVEL + 1):
        cone_stats = pending.groupBy(*CONE_KEY).agg(
            count("*").alias("points"), *_fitted_normal_aggregates()
        )
        oversized = checkpoint(cone_stats.filter(col("points") > task_points))
        if oversized.isEmpty():
            break
        small_cones.append(
            lookup_join(
                pending, oversized, CONE_KEY, spread_by="vertex_id", how="left_anti"
            )
        )
        to_split = lookup_join(pending, oversized, CONE_KEY, spread_by="vertex_id")
        coplanar = checkpoint_as_table(
            _find_flat_cones(to_split.filter(col("level") != ROOT_CONE_SIDE))
        )
        if not coplanar.isEmpty():
            flat_cones.append(
                lookup_join(pending, coplanar, CONE_KEY, spread_by="vertex_id")
            )
            to_split = lookup_join(
                to_split, coplanar, CONE_KEY, spread_by="vertex_id", how="left_anti"
            )
        pending = checkpoint_as_table(
            _drop_dominated_points(
                _split_cones(to_split.select(*pending.columns), level)
            )
        )
    return [*small_cones, pending], flat_cones


def _split_cones(points: DataFrame, level: int) -> DataFrame:
    subcones = points.withColumn("level", lit(level))
    if level == 0:
        return subcones.withColumn("side", explode(sequence(lit(0), lit(5))))
    for column in ("u", "v"):
        subcones = subcones.withColumn(
            column, explode(array(col(column) * 2, col(column) * 2 + 1))
        )
    return subcones


def _drop_dominated_points(points: DataFrame) -> DataFrame:
    """Drop points dominated in every direction of their cone by the extreme point along the cone's central axis."""
    _, coord_u, coord_v = _to_side_coordinates(Vector.of())
    height = _project_onto_direction(_cone_centre("u"), _cone_centre("v"))
    sort_key = struct(
        height.alias("height"), coord_u.alias("across_u"), coord_v.alias("across_v")
    )
    extreme_points = points.groupBy(*CONE_KEY).agg(
        F.max(sort_key).alias("champion"), _max_abs_coordinate().alias("magnitude")
    )

    extreme = col("champion")
    max_gain = _cone_half_width() * (
        F.abs(extreme["across_u"] - coord_u) + F.abs(extreme["across_v"] - coord_v)
    )
    is_candidate = extreme[
        "height"
    ] - height <= max_gain + hull.ROUNDING_TOLERANCE * col("magnitude")
    return (
        lookup_join(
            points, with_size_stats(extreme_points), CONE_KEY, spread_by="vertex_id"
        )
        .filter(is_candidate)
        .select(*points.columns)
    )


def _fitted_normal_aggregates() -> list[Column]:
    """Return aggregates `normal_u` and `normal_v`: where a cone's least-squares plane normal meets its cube side."""
    side_coords = _to_side_coordinates(Vector.of())
    cov_u, cov_v = (
        side_coords.map(partial(covar_pop, coord))
        for coord in (side_coords.y, side_coords.z)
    )
    normal = cov_u.cross(cov_v)
    return [
        try_divide(normal.y, normal.x).alias("normal_u"),
        try_divide(normal.z, normal.x).alias("normal_v"),
    ]


def _find_flat_cones(points: DataFrame) -> DataFrame:
    """Find cones with coplanar points. `face` is set if the normal is in the cone, making the plane a hull face."""
    side_normal = Vector(_outward_sign(), col("normal_u"), col("normal_v"))
    height = _project_onto_direction(side_normal.y, side_normal.z)
    centre_offset = greatest(
        F.abs(side_normal.y - _cone_centre("u")),
        F.abs(side_normal.z - _cone_centre("v")),
    )
    unit_normal = array(*(side_normal / side_normal.length()))
    normal = (get(unit_normal, pmod(axis - col("side"), 3)) for axis in range(3))
    face_id = xxhash64(
        *(floor(component / NORMAL_STEP + NORMAL_OFFSET) for component in normal)
    )
    return (
        points.groupBy(*CONE_KEY, "normal_u", "normal_v")
        .agg(
            (
                F.max(height) - F.min(height)
                <= FLATNESS_TOLERANCE * _max_abs_coordinate()
            ).alias("is_flat")
        )
        .filter("is_flat")
        .select(
            *CONE_KEY,
            when(centre_offset <= _cone_half_width() + NORMAL_STEP, face_id).alias(
                "face"
            ),
        )
    )


def _add_flat_faces(faces: DataFrame, flat_points: DataFrame) -> DataFrame:
    """Fill the holes left by flat cones. Their vertices lie on an open edge or where three or more flat faces meet.

    Rounding error can leave gaps along the edge between two slanted flat faces. Affected models fall back
    to exact arithmetic, with one task per flat cone.
    """
    face_points = checkpoint_as_table(
        flat_points.dropna(subset="face")
        .groupBy(*FACE_KEY, "vertex_id", *AXES)
        .agg(F.min("side").alias("side"))
    )
    boundary_vertices = find_open_edges(faces).selectExpr(
        "explode(array(a, b)) AS vertex_id", "model_id"
    )
    junction_vertices = (
        face_points.groupBy(*VERTEX_KEY).count().filter("count >= 3").drop("count")
    )
    corners = checkpoint_as_table(
        face_points.join(
            boundary_vertices.unionByName(junction_vertices), VERTEX_KEY, "left_semi"
        )
    )
    centroids = corners.groupBy(*FACE_KEY).agg(
        *mean_position_aggregates(), F.min("side").alias("side")
    )
    _, offset_u, offset_v = _to_side_coordinates(Vector.of() - Vector.of("mean_{}"))
    corners_with_centroid = lookup_join(
        corners.drop("side"),
        with_size_stats(centroids),
        FACE_KEY,
        spread_by="vertex_id",
    )
    polar_angle = _outward_sign() * atan2(offset_v, offset_u)
    patches = checkpoint_as_table(
        triangulate(corners_with_centroid, FACE_KEY, polar_angle).drop("face")
    )

    models_with_gaps = checkpoint_as_table(
        find_open_edges(faces.unionByName(patches)).select("model_id").distinct()
    )
    valid_patches = lookup_join(
        patches, models_with_gaps, "model_id", spread_by="v1", how="left_anti"
    )
    exact_faces = _faces_by_task(
        lookup_join(
            flat_points,
            models_with_gaps,
            "model_id",
            spread_by="vertex_id",
            how="left_semi",
        )
    )
    return checkpoint_as_table(union_all([faces, valid_patches, exact_faces]))


def _faces_by_task(points: DataFrame) -> DataFrame:
    cones = spread(points, *CONE_KEY).groupBy(*CONE_KEY)
    return cones.applyInArrow(
        _compute_cone_faces, "model_id string, v0 bigint, v1 bigint, v2 bigint"
    )


def _outward_sign() -> Column:
    return when(col("side") < 3, 1.0).otherwise(-1.0)


def _to_side_coordinates(position: Vector) -> Vector:
    """Convert a position to the (outward, `u`, `v`) coordinates of its cone's cube side."""
    axial, coord_u, coord_v = (
        get(array(*position), (col("side") + shift) % 3) for shift in range(3)
    )
    return Vector(_outward_sign() * axial, coord_u, coord_v)


def _project_onto_direction(direction_u: Column, direction_v: Column) -> Column:
    outward, coord_u, coord_v = _to_side_coordinates(Vector.of())
    return outward + direction_u * coord_u + direction_v * coord_v


def _cone_half_width() -> Column:
    return F.pow(2, -col("level"))


def _cone_centre(column: str) -> Column:
    return (col(column) * 2 + 1) * _cone_half_width() - 1


def _max_abs_coordinate() -> Column:
    return F.max(greatest(*Vector.of().map(F.abs)))


def _find_block_hull_vertices(block: pa.Table) -> pa.Table:
    unique_points = _deduplicate_positions(block)
    return unique_points.take(
        hull.find_hull_vertices(get_positions(unique_points))
    ).drop_columns("block")


def _compute_cone_faces(cone: pa.Table) -> pa.Table:
    u, v, side, level = (cone[name][0].as_py() for name in CONE_KEY[:4])
    unique_points = _deduplicate_positions(cone)
    positions = get_positions(unique_points)
    if level == ROOT_CONE_SIDE:
        faces = list(hull.faces(positions))
    else:
        # A cone's points may all be coplanar. Add an auxiliary point far behind them so the hull has volume.
        auxiliary_point = np.zeros(3)
        auxiliary_point[side % 3] = (-4 if side < 3 else 4) * np.abs(positions).max()
        face_normals = hull.faces(np.vstack([positions, auxiliary_point]))
        faces = [
            face
            for face, normal in face_normals.items()
            if _find_cone_for_normal(normal, level) == (u, v, side)
        ]
    corners = unique_points["vertex_id"].to_numpy()[np.array(faces, int).reshape(-1, 3)]
    return pa.table(
        {
            "model_id": pa.repeat(cone["model_id"][0], len(faces)),
            **dict(zip(CORNER_COLUMNS, corners.T)),
        }
    )


def _find_cone_for_normal(
    normal: tuple[int, int, int], level: int
) -> tuple[int, int, int]:
    """Return the `u`, `v` and `side` of the unique cone that contains an exact normal."""
    axis = max(range(3), key=lambda index: abs(normal[index]))
    magnitude, grid_size = abs(normal[axis]), 2**level
    u, v = (
        min(
            (normal[(axis + shift) % 3] + magnitude) * grid_size // (2 * magnitude),
            grid_size - 1,
        )
        for shift in (1, 2)
    )
    return u, v, axis if normal[axis] > 0 else axis + 3


def _deduplicate_positions(points: pa.Table) -> pa.Table:
    sorted_points = points.sort_by("vertex_id")
    return sorted_points.take(
        np.unique(get_positions(sorted_points) + 0.0, axis=0, return_index=True)[1]
    )
