"""Point cloud jobs. Every `mesh_vertices` row is a point of its model, whether or not a triangle references it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from wayside.functions.vectors import AXES, Vector
from wayside.geometry import points
from wayside.geometry.hulls import compute_convex_hulls
from wayside.geometry.mesh import (
    CORNER_COLUMNS,
    Mesh,
    face_area,
    face_normal,
    renumber_mesh,
    with_normals,
)
from wayside.geometry.neighbours import NEIGHBOURS, Search
from wayside.geometry.normals import NORMAL, estimate_normals, oriented_normals
from wayside.geometry.reconstruction import fit_into_boxes, reconstruct
from wayside.geometry.sampling import sample_points
from wayside.operators.joins import lookup_join, union_all
from wayside.sources.releases import ReleaseTarget, publish
from wayside.sources.scratch import checkpoint, checkpoint_as_table
from wayside.sources.tables import read_table

SAMPLE_SIZE = 10_000
NORMAL_RADIUS = 0.1
SURFACE_DEPTH = 7
SURFACE_TOLERANCE = 0.05

# Hulls with a volume at or below this threshold are treated as degenerate (flat).
MIN_HULL_VOLUME = 1e-12


def sample_surface(
    spark: SparkSession, data_dir: str, count: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample `count` points uniformly from the surface of each mesh with non-zero area."""
    return sample_points(Mesh.read(spark, data_dir), count, seed).withColumnRenamed(
        "vertex_id", "point_id"
    )


def point_normals_radius(
    spark: SparkSession,
    data_dir: str,
    radius: float = NORMAL_RADIUS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Estimate each point's normal from its nearest neighbours within `radius`."""
    return estimate_normals(_points(spark, data_dir), Search(neighbours, radius)).drop(
        *AXES
    )


def point_normals_nearest(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Estimate each point's normal from its k nearest neighbours, with no distance limit."""
    return estimate_normals(_points(spark, data_dir), Search(neighbours)).drop(*AXES)


def orient_normals(
    spark: SparkSession, data_dir: str, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the normals of `point_normals_nearest`, flipped so that neighbours are consistently oriented."""
    oriented = oriented_normals(_points(spark, data_dir), Search(neighbours))
    return oriented.select("model_id", "vertex_id", "root_id", *NORMAL)


def surface_reconstruction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    depth: int = SURFACE_DEPTH,
    tolerance: float = SURFACE_TOLERANCE,
) -> DataFrame:
    """Reconstruct and publish a surface from each model's points, cropped to their bounding box.

    Falls back to the convex hull, if one exists, when reconstruction yields no triangles or the mean distance from
    the points to the surface exceeds `tolerance` as a fraction of the model's width. Hull vertices are input points,
    each with a density of 1. The `methods` table records each model's `method` and `misfit`, which are null for a
    point or a line. Returns one row per vertex and triangle, with its model's method.
    """
    cloud = _points(spark, data_dir)
    surface = reconstruct(checkpoint(oriented_normals(cloud, Search())), depth)
    mesh = fit_into_boxes(surface.mesh, points.compute_bounding_boxes(cloud))
    meshed = mesh.triangles.select(
        "model_id", lit("signed_distance").alias("method")
    ).distinct()
    methods = checkpoint_as_table(
        cloud.select("model_id")
        .distinct()
        .join(meshed, "model_id", "left")
        .join(surface.misfits, "model_id", "left")
    )
    failed_models = methods.filter(isnull("method") | (col("misfit") > tolerance))
    if not failed_models.isEmpty():
        hulls, hull_metrics = _compute_solid_hulls(
            points.join_model_attributes(cloud, failed_models, "left_semi")
        )
        mesh = mesh.of_models(hull_metrics, "left_anti")
        mesh = Mesh(
            checkpoint_as_table(
                union_all(
                    [mesh.vertices, hulls.vertices.withColumn("density", lit(1.0))]
                )
            ),
            checkpoint_as_table(union_all([mesh.triangles, hulls.triangles])),
        )
        method = when(isnull("hull_area"), col("method")).otherwise("convex_hull")
        methods = methods.join(hull_metrics, "model_id", "left").select(
            "model_id", method.alias("method"), "misfit"
        )
    renumbered = renumber_mesh(Mesh(checkpoint(with_normals(mesh)), mesh.triangles))
    with ReleaseTarget(spark, target).publish() as release:
        written = Mesh(
            renumbered.vertices.drop("old_id"), renumbered.triangles.drop("old_id")
        ).write(release)
        methods = release.write("methods", methods)
    elements = union_all(
        [
            written.vertices.selectExpr(
                "model_id",
                "'vertex' AS kind",
                "vertex_id AS element_id",
                *AXES,
                "density",
            ),
            written.triangles.selectExpr(
                "model_id",
                "'triangle' AS kind",
                "triangle_id AS element_id",
                *CORNER_COLUMNS,
            ),
        ]
    )
    return lookup_join(
        elements, methods.drop("misfit"), "model_id", spread_by="element_id"
    )


def convex_hull(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each model's convex hull, skipping degenerate ones, and return its area and volume."""
    cloud = _points(spark, data_dir)
    hulls, hull_metrics = _compute_solid_hulls(cloud)
    publish(spark, target, hulls.tables())
    return (
        cloud.groupBy("model_id")
        .agg(F.count("*").alias("point_count"))
        .join(hull_metrics, "model_id")
    )


def voxelize(
    spark: SparkSession, data_dir: str, size: float = points.VOXEL_SIZE
) -> DataFrame:
    """Aggregate each model's points into a sparse voxel grid with a point count and mean colour per voxel."""
    return points.build_voxel_grid(_points(spark, data_dir), size)


def clip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points at or left of their model's midpoint, with the model's kept and removed counts."""
    kept_points, clip_counts = points.clip(_points(spark, data_dir).drop("density"))
    return points.join_model_attributes(kept_points, clip_counts.drop("intersects"))


def axis_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour each point with three blue-to-red gradients and flag each model's two extremes."""
    return points.apply_gradients_and_flag_extremes(
        _points(spark, data_dir), points.GRADIENTS
    ).drop(*AXES, "density")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mesh_vertices")


def _compute_solid_hulls(cloud: DataFrame) -> tuple[Mesh, DataFrame]:
    """Return the non-degenerate convex hulls and a DataFrame of their `hull_area` and `hull_volume`."""
    hulls = compute_convex_hulls(cloud)
    # Measuring from an interior point makes every face's signed volume positive, which avoids cancellation.
    centroids = hulls.vertices.groupBy("model_id").agg(
        *points.mean_position_aggregates()
    )
    tetrahedron_volume = face_normal().dot(Vector.of("{}0") - Vector.of("mean_{}")) / 6
    hull_metrics = checkpoint(
        lookup_join(hulls.faces(AXES), centroids, "model_id", spread_by="v0")
        .groupBy("model_id")
        .agg(
            F.sum(face_area()).alias("hull_area"),
            F.sum(tetrahedron_volume).alias("hull_volume"),
        )
        .filter(col("hull_volume") > MIN_HULL_VOLUME)
    )
    return hulls.of_models(hull_metrics), hull_metrics
