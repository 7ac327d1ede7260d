"""Triangle meshes represented as a vertex table and a triangle table.

A triangle that references a missing vertex is invalid and ignored. Operators rely on this: to remove vertices they
only filter the vertex table, and the affected triangles are dropped by the next step that looks up their corners.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from wayside.functions.vectors import AXES, Vector
from wayside.geometry.kernels.faces import vertex_normals
from wayside.operators.joins import (
    can_broadcast,
    lookup_join,
    with_size_stats,
    spread,
    union_all,
)
from wayside.operators.running import with_row_number
from wayside.sources.releases import Release
from wayside.sources.scratch import checkpoint
from wayside.sources.tables import read_tables

CORNER_COLUMNS = ("v0", "v1", "v2")
POINT_COLUMNS = "model_id string, vertex_id bigint, x double, y double, z double"

# `vertex_id` comes first: Spark sorts by a prefix of the first key, and model ids tend to share a prefix.
VERTEX_KEY = ["vertex_id", "model_id"]

# A sum of face normals shorter than this is treated as a zero vector.
MIN_NORMAL_LENGTH = 1e-12

NORMAL_TYPES = {
    "nx": "double",
    "ny": "double",
    "nz": "double",
    "triangle_count": "bigint",
}
TRIANGLE_TYPES = dict.fromkeys(("triangle_id", *CORNER_COLUMNS), "bigint")

# Maximum size (vertices plus triangles) of a model that is processed within a single task.
MAX_ELEMENTS_PER_TASK = 250_000


@dataclass(frozen=True)
class Model:
    """A single model held in memory by a task.

    Attributes:
        vertices, triangles: The model's vertices and valid triangles, sorted by id.
        faces: The corners of those triangles, as row indexes into `vertices`.
    """

    vertices: pa.Table
    triangles: pa.Table
    faces: np.ndarray

    @classmethod
    def of(cls, vertices: pa.Table, triangles: pa.Table) -> "Model":
        vertices, triangles = vertices.sort_by("vertex_id"), triangles.sort_by(
            "triangle_id"
        )
        vertex_ids = vertices["vertex_id"].to_numpy()
        corners = np.column_stack(
            [triangles[corner].to_numpy() for corner in CORNER_COLUMNS]
        )
        is_valid = np.isin(corners, vertex_ids).all(axis=1)
        return cls(
            vertices,
            triangles.filter(is_valid),
            vertex_ids.searchsorted(corners[is_valid]),
        )


@dataclass(frozen=True)
class Mesh:
    """The vertex and triangle DataFrames for any number of models.

    Attributes:
        vertices: `model_id`, `vertex_id`, `x`, `y`, `z` and any additional attributes.
        triangles: `model_id`, `triangle_id` and the vertex ids `v0`, `v1`, `v2` in winding order.
    """

    vertices: DataFrame
    triangles: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Mesh":
        return cls(*read_tables(spark, data_dir, "mesh_vertices", "mesh_triangles"))

    def tables(self, name: str = "mesh") -> dict[str, DataFrame]:
        """Return both tables by name. With the default name, a release containing them is a valid data directory."""
        return {f"{name}_vertices": self.vertices, f"{name}_triangles": self.triangles}

    def write(self, release: Release, name: str = "mesh") -> "Mesh":
        """Write both tables and return a mesh that reads from the written output."""
        return Mesh(*release.write_all(self.tables(name)).values())

    def faces(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the valid triangles joined with each corner's `columns`: `x` becomes `x0`, `x1`, `x2`."""
        # Vertex keys are unique, so partitions are not skewed and a shuffle hash join can avoid the sort.
        vertices = self.vertices.select(*VERTEX_KEY, *columns)
        vertices = (
            vertices if can_broadcast(vertices) else vertices.hint("shuffle_hash")
        )
        faces = self.triangles
        for index, corner in enumerate(CORNER_COLUMNS):
            attributes = (col(name).alias(f"{name}{index}") for name in columns)
            corner_vertices = vertices.select(
                "model_id", col("vertex_id").alias(corner), *attributes
            )
            faces = faces.join(corner_vertices, [corner, "model_id"])
        added_columns = [
            name for name in faces.columns if name not in self.triangles.columns
        ]
        return faces.select(*self.triangles.columns, *added_columns)

    def of_models(self, models: DataFrame, how: str = "left_semi") -> "Mesh":
        """Filter the mesh to the models listed in `models`, or exclude them with `left_anti`."""
        model_ids = with_size_stats(models.select("model_id"))
        return Mesh(
            lookup_join(
                self.vertices, model_ids, "model_id", spread_by="vertex_id", how=how
            ),
            lookup_join(
                self.triangles, model_ids, "model_id", spread_by="triangle_id", how=how
            ),
        )

    def counts(self) -> DataFrame:
        """Return each model's `vertex_count` and `triangle_count` as raw row counts, including invalid triangles."""
        elements = union_all(
            [
                self.vertices.select("model_id", "vertex_id"),
                self.triangles.select("model_id", "triangle_id"),
            ]
        )
        return elements.groupBy("model_id").agg(
            count("vertex_id").alias("vertex_count"),
            count("triangle_id").alias("triangle_count"),
        )

    def by_size(self, task_elements: int) -> tuple["Mesh", "Mesh | None"]:
        """Split into models with at most `task_elements` vertices plus triangles, and larger models (or None)."""
        large = checkpoint(
            self.counts().filter(
                col("vertex_count") + col("triangle_count") > task_elements
            )
        )
        return (
            (self, None)
            if large.isEmpty()
            else (self.of_models(large, "left_anti"), self.of_models(large))
        )

    def map_models(
        self, func: Callable[[Model], pa.Table], output_types: Mapping[str, str]
    ) -> DataFrame:
        """Apply `func` to each model after a single shuffle. Intended for the small models from `by_size`."""

        def process_model(vertices: pa.Table, triangles: pa.Table) -> pa.Table:
            return func(Model.of(vertices, triangles))

        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        vertices, triangles = (
            spread(table, "model_id").toDF(*table.columns).groupBy("model_id")
            for table in (
                self.vertices,
                self.triangles.select("model_id", *TRIANGLE_TYPES),
            )
        )
        schema = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in output_types.items()
        )
        return vertices.cogroup(triangles).applyInArrow(process_model, schema)


def get_positions(points: pa.Table, pattern: str = "{}") -> np.ndarray:
    """Return the coordinates in an Arrow table as an array with one row per point. See `Vector.of` for `pattern`."""
    return np.column_stack([points[pattern.format(axis)].to_numpy() for axis in AXES])


def with_columns(table: pa.Table, columns: Mapping[str, object]) -> pa.Table:
    """Return the Arrow table with `columns` added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def compute_normal_columns(
    positions: np.ndarray, faces: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the columns that `with_normals` adds, for vertices held in memory by one task."""
    normals, triangle_counts = vertex_normals(positions, faces, MIN_NORMAL_LENGTH)
    return dict(zip(NORMAL_TYPES, (*normals.T, triangle_counts)))


def face_normal() -> Vector:
    """Return the face normal for a row of `Mesh.faces(AXES)`. Its length is twice the triangle's area."""
    first_corner = Vector.of("{}0")
    return (Vector.of("{}1") - first_corner).cross(Vector.of("{}2") - first_corner)


def face_area() -> Column:
    return face_normal().length() / 2


def explode_triangle_vertices() -> Column:
    """Explode a triangle into one `vertex_id` row per distinct corner."""
    return explode(array_distinct(array(*CORNER_COLUMNS))).alias("vertex_id")


def with_normals(mesh: Mesh, task_elements: int = MAX_ELEMENTS_PER_TASK) -> DataFrame:
    """Return the vertices with a unit normal `nx`, `ny`, `nz` and the `triangle_count` of adjacent triangles.

    Normals are area-weighted and default to +z if a vertex has no triangles or their normals cancel out. Only models
    with more than `task_elements` vertices plus triangles use distributed joins to look up their corners.
    """
    small, large = mesh.by_size(task_elements)
    vertices = small.map_models(
        _compute_normals_local, dict(mesh.vertices.dtypes) | NORMAL_TYPES
    )
    return (
        vertices.unionByName(_compute_normals_distributed(large)) if large else vertices
    )


def _compute_normals_local(model: Model) -> pa.Table:
    return with_columns(
        model.vertices,
        compute_normal_columns(get_positions(model.vertices), model.faces),
    )


def _compute_normals_distributed(mesh: Mesh) -> DataFrame:
    normal_sums = (
        mesh.faces(AXES)
        .select("model_id", *CORNER_COLUMNS, *face_normal().aliased("sum_{}"))
        .select("*", explode_triangle_vertices())
        .groupBy(*VERTEX_KEY)
        .agg(
            *Vector.of("sum_{}").map(F.sum).aliased("sum_{}"), count("*").alias("uses")
        )
    )
    total = Vector.of("sum_{}")
    unit_normal = total / when(total.length() >= MIN_NORMAL_LENGTH, total.length())
    normal = Vector(
        *(
            coalesce(value, default)
            for value, default in zip(unit_normal, Vector.constant(0, 0, 1))
        )
    )
    return (
        mesh.vertices.join(normal_sums, VERTEX_KEY, "left")
        .select(*mesh.vertices.columns, "sum_x", "sum_y", "sum_z", "uses")
        .withColumns(
            {**normal.named("n{}"), "triangle_count": coalesce("uses", lit(0))}
        )
        .drop("sum_x", "sum_y", "sum_z", "uses")
    )


def renumber_mesh(mesh: Mesh) -> Mesh:
    """Renumber each model's vertices and valid triangles from 0 in id order, keeping the original id as `old_id`."""
    vertices = checkpoint(
        with_row_number(mesh.vertices, ["model_id"], "vertex_id", "new_id")
    )
    faces = Mesh(vertices, mesh.triangles).faces(["new_id"])
    corners = (
        col(f"new_id{index}").alias(corner)
        for index, corner in enumerate(CORNER_COLUMNS)
    )
    triangles = with_row_number(
        checkpoint(faces.select("model_id", "triangle_id", *corners)),
        ["model_id"],
        "triangle_id",
        "new_id",
    )
    return Mesh(
        _apply_new_id(vertices, "vertex_id"), _apply_new_id(triangles, "triangle_id")
    )


def _apply_new_id(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumns({"old_id": col(id_column), id_column: col("new_id")}).drop(
        "new_id"
    )
