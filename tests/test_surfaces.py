"""Tests for mesh and point cloud conversion: sampling, convex hulls, reconstruction and the two end-to-end jobs."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import odd_rows
from tests.brute_force import meshes as brute_force
from tests.support import collect_dicts, read_stored_rows, collect_tuples
from wayside.geometry.hulls import CONE_KEY, _faces_by_task, compute_convex_hulls
from wayside.geometry.kernels import hull
from wayside.plans.models import clouds
from wayside.sources.releases import ReleaseTarget
from wayside.sources.tables import read_table


def read_stored_models(data_dir, prefix="mesh"):
    return brute_force.build_models(
        read_stored_rows(data_dir, f"{prefix}_vertices"),
        read_stored_rows(data_dir, f"{prefix}_triangles"),
    )


def assert_evenly_sampled(samples_df, data_dir, num_samples, least_distance=0.55):
    samples_pdf = samples_df.toArrow().sort_by("point_id").to_pandas()
    models = {
        model_id: model
        for model_id, model in read_stored_models(data_dir).items()
        if model.area() > 0
    }
    assert set(samples_pdf.model_id) == set(models)
    rng = np.random.default_rng(7)
    for model_id, model_pdf in samples_pdf.groupby("model_id"):
        model, points = models[model_id], model_pdf[["x", "y", "z"]].to_numpy()
        assert model_pdf.point_id.tolist() == list(range(num_samples))

        corners = model.corner_positions()
        areas = np.linalg.norm(
            np.cross(corners[:, 1] - corners[:, 0], corners[:, 2] - corners[:, 0]),
            axis=1,
        )
        face_indices = np.searchsorted(list(model.triangles), model_pdf.triangle_id)
        corner_vectors = corners[face_indices] - points[:, None]
        subarea_sums = np.linalg.norm(
            np.cross(corner_vectors, np.roll(corner_vectors, 1, axis=1)), axis=2
        ).sum(axis=1)
        assert (areas[face_indices] > 0).all() and np.allclose(
            subarea_sums, areas[face_indices], rtol=1e-6, atol=1e-14
        )

        spacing = math.sqrt(model.area() / num_samples)
        query_points = points[rng.choice(num_samples, 1500, replace=False)]
        assert (
            brute_force.kth_nearest_distances(query_points, points, rank=1).mean()
            >= least_distance * spacing
        ), model_id
        probe_triangles = corners[rng.choice(len(areas), 1500, p=areas / areas.sum())]
        probe_points = (
            rng.dirichlet([1, 1, 1], 1500)[:, :, None] * probe_triangles
        ).sum(axis=1)
        assert (
            brute_force.kth_nearest_distances(probe_points, points, rank=0)
            <= 2 * spacing
        ).mean() >= 0.995, model_id


def assert_is_convex_hull(hull_mesh, point_cloud):
    """Assert that the mesh is closed, uses only input points as vertices, and has no input point in front of any face."""
    assert hull_mesh.is_closed()
    assert len(hull_mesh.triangles) == 2 * len(hull_mesh.vertices) - 4
    assert all(
        np.array_equal(position, point_cloud.vertices[vertex_id])
        for vertex_id, position in hull_mesh.vertices.items()
    )
    positions = point_cloud.positions()
    for corners in hull_mesh.triangles.values():
        assert (
            (positions - hull_mesh.vertices[corners[0]]) @ hull_mesh.cross(corners)
        ).max() <= 1e-11


def test_sampling_is_even_on_slivers_fine_meshes_and_duplicate_faces(
    spark, data_folder
):
    fine_vertices, fine_faces = odd_rows.make_grid_mesh(110, 110)
    coarse_vertices, coarse_faces = odd_rows.make_grid_mesh(4, 4)
    data_dir = data_folder(
        **odd_rows.make_mesh_tables(
            odd_rows.make_model_rows("slivers", *odd_rows.make_grid_mesh(150, 2)),
            odd_rows.make_model_rows(
                "fine",
                fine_vertices,
                np.random.default_rng(8).permutation(fine_faces).tolist(),
                id_step=999,
            ),
            odd_rows.make_model_rows(
                "copies", coarse_vertices, coarse_faces + coarse_faces[:1] * 8
            ),
            odd_rows.make_model_rows("minute", coarse_vertices * 1e-9, coarse_faces),
        )
    )
    assert_evenly_sampled(
        clouds.sample_surface(spark, data_dir, count=2000), data_dir, 2000
    )


def test_sampling_preserves_spacing_on_double_sided_meshes(spark, data_folder):
    fine_vertices, fine_faces = odd_rows.make_grid_mesh(110, 110)
    coarse_vertices, coarse_faces = odd_rows.make_grid_mesh(4, 4)
    data_dir = data_folder(
        **odd_rows.make_mesh_tables(
            odd_rows.make_model_rows(
                "two sides",
                fine_vertices,
                fine_faces + [face[::-1] for face in fine_faces],
            ),
            odd_rows.make_model_rows("three layers", coarse_vertices, coarse_faces * 3),
        )
    )
    assert_evenly_sampled(
        clouds.sample_surface(spark, data_dir), data_dir, 10_000, least_distance=0.53
    )


def test_hulls_exceeding_task_size_are_partitioned_by_direction(spark, data_folder):
    circle = [
        (math.cos(step * math.pi / 20), math.sin(step * math.pi / 20))
        for step in range(40)
    ]
    lattice = [
        point
        for point in product(range(-9, 10), repeat=3)
        if np.linalg.norm(point) <= 9.3
    ]
    data_dir = data_folder(
        **odd_rows.make_mesh_tables(
            odd_rows.make_model_rows(
                "egg", odd_rows.make_sphere_points(500) * [3, 1, 0.5] + 20, id_step=500
            ),
            odd_rows.make_model_rows(
                "drum",
                [(x, y, z) for x, y in circle for z in (0, 0.5, 1)],
                id_step=30_000,
            ),
            odd_rows.make_model_rows("lattice", lattice, id_step=100),
        )
    )
    hulls = compute_convex_hulls(
        read_table(spark, data_dir, "mesh_vertices"), task_points=100
    )
    hull_meshes = brute_force.build_models(
        collect_dicts(hulls.vertices), collect_dicts(hulls.triangles)
    )
    for model_id, point_cloud in read_stored_models(data_dir).items():
        assert_is_convex_hull(hull_meshes[model_id], point_cloud)


def test_large_planar_faces_respect_task_size_limit(spark, data_folder, monkeypatch):
    def make_arc(num_points, max_angle):
        return [
            (math.cos(angle), math.sin(angle))
            for angle in np.linspace(0, max_angle, num_points)
        ]

    cylinder = np.array(
        [(x, y, z) for x, y in make_arc(160, 6.2) for z in (0, 1)]
        + [(0.1, 0.2, 1), (0, 0, 0)]
    )
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(3, 3))).Q
    shapes = {
        "drum": cylinder,
        "slanted drum": cylinder @ rotation + 7,
        "hoof": [(x, y, z) for x, y in make_arc(130, math.pi)[1:-1] for z in (0, y)]
        + [(1, 0, 0), (-1, 0, 0)],
        "box": [
            point for point in product(range(11), repeat=3) if {0, 10} & set(point)
        ],
    }
    models = (
        odd_rows.make_model_rows(model_id, points, id_step=30_000)
        for model_id, points in shapes.items()
    )
    data_dir = data_folder(**odd_rows.make_mesh_tables(*models))
    task_sizes = []

    def spy_faces_by_task(points_df):
        task_sizes.extend(
            row["count"] for row in collect_dicts(points_df.groupBy(*CONE_KEY).count())
        )
        return _faces_by_task(points_df)

    monkeypatch.setattr("wayside.geometry.hulls._faces_by_task", spy_faces_by_task)
    hulls = compute_convex_hulls(
        read_table(spark, data_dir, "mesh_vertices"), task_points=100
    )
    hull_meshes = brute_force.build_models(
        collect_dicts(hulls.vertices), collect_dicts(hulls.triangles)
    )
    assert max(task_sizes) <= 100
    for model_id, point_cloud in read_stored_models(data_dir).items():
        assert_is_convex_hull(hull_meshes[model_id], point_cloud)
    assert (len(hull_meshes["box"].vertices), hull_meshes["box"].volume()) == (
        8,
        pytest.approx(1000),
    )
    assert hull_meshes["slanted drum"].area() == pytest.approx(
        hull_meshes["drum"].area()
    )


def test_hull_stays_closed_despite_rounding_errors_on_edges(spark, data_folder):
    box = np.array(
        [point for point in product(range(11), repeat=3) if {0, 10} & set(point)]
    )
    rotation = np.linalg.qr(np.random.default_rng(4).normal(size=(3, 3))).Q
    data_dir = data_folder(
        **odd_rows.make_mesh_tables(
            odd_rows.make_model_rows("box", box @ rotation, id_step=30_000)
        )
    )
    hulls = compute_convex_hulls(
        read_table(spark, data_dir, "mesh_vertices"), task_points=100
    )
    hull_mesh = brute_force.build_models(
        collect_dicts(hulls.vertices), collect_dicts(hulls.triangles)
    )["box"]
    assert_is_convex_hull(hull_mesh, read_stored_models(data_dir)["box"])
    assert (hull_mesh.area(), hull_mesh.volume()) == pytest.approx((600, 1000))


@settings(max_examples=80, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.sampled_from([1.0, 0.1]))
def test_hull_kernel_handles_coplanar_points(seed, num_points, scale):
    grid_points = np.unique(
        np.random.default_rng(seed).integers(0, 4, (num_points, 3)), axis=0
    )
    point_cloud = brute_force.Model(dict(enumerate(grid_points * scale)))
    faces = list(hull.faces(point_cloud.positions()))
    if np.linalg.matrix_rank(grid_points - grid_points[0]) == 3:
        assert_is_convex_hull(
            brute_force.Model(point_cloud.vertices, dict(enumerate(faces))).keeping(
                np.ravel(faces)
            ),
            point_cloud,
        )
    elif scale == 1:
        assert not faces


def test_coplanar_points_are_reduced_to_2d_hull_vertices():
    assert hull.find_hull_vertices(odd_rows.make_grid_mesh(5, 5)[0]).tolist() == [
        0,
        4,
        20,
        24,
    ]


def test_hull_cost_is_roughly_linear_on_cylinder(monkeypatch):
    normal_calls, original_normal = [], hull.normal
    monkeypatch.setattr(
        hull,
        "normal",
        lambda corners: normal_calls.append(1) or original_normal(corners),
    )
    angles = np.linspace(0, 2 * math.pi, 1500, endpoint=False)
    points = np.array(
        [(math.cos(angle), math.sin(angle), z) for angle in angles for z in (0.0, 1.0)]
    )
    assert len(hull.faces(points)) == 2 * len(points) - 4
    assert len(normal_calls) < 10 * len(points)


def test_reconstruction_recovers_closed_and_open_surfaces(spark, data_folder, target):
    cube_points = np.random.default_rng(5).random((12_000, 3))
    cube_points[np.arange(12_000), np.arange(12_000) % 3] = np.arange(12_000) % 2
    uneven_points = np.vstack(
        [
            odd_rows.make_grid_mesh(70, 70)[0],
            odd_rows.make_grid_mesh(9, 9)[0] + [1.1, 0, 0],
        ]
    )
    sparse_clouds = {
        f"{count} points": odd_rows.make_sphere_points(count)
        for count in (30, 31, 100, 600)
    }
    data_dir = data_folder(
        **odd_rows.make_mesh_tables(
            odd_rows.make_model_rows("ball", odd_rows.make_sphere_points(8000) + 5),
            odd_rows.make_model_rows("cube", cube_points),
            odd_rows.make_model_rows("uneven", uneven_points),
            odd_rows.make_model_rows(
                "plate", odd_rows.make_grid_mesh(60, 60)[0] + [0, 0, 0.3]
            ),
            odd_rows.make_model_rows(
                "spike", [(0, 0, 0), (9, 0, 0), (0, 1, 0), (0, 0, 1)]
            ),
            odd_rows.make_model_rows("point", [(1, 1, 1)]),
            *(
                odd_rows.make_model_rows(model_id, points)
                for model_id, points in sparse_clouds.items()
            ),
        )
    )
    elements_df = clouds.surface_reconstruction(spark, data_dir, target)
    surfaces = read_stored_models(ReleaseTarget(spark, target).latest().path)
    assert set(surfaces) == {"ball", "cube", "uneven", "plate", "spike", *sparse_clouds}
    assert elements_df.count() == sum(
        len(model.vertices) + len(model.triangles) for model in surfaces.values()
    )
    assert all(
        model.densities.keys() == model.vertices.keys() for model in surfaces.values()
    )

    methods = dict(collect_tuples(elements_df.select("model_id", "method").distinct()))
    assert {
        methods[model_id]
        for model_id in ("ball", "cube", "uneven", "plate", "600 points")
    } == {"signed_distance"}
    assert methods["30 points"] == methods["31 points"] == "convex_hull"
    assert [
        model_id
        for model_id in ("ball", *sparse_clouds)
        if not surfaces[model_id].is_closed()
    ] == []
    assert 0.95 * 6 <= surfaces["cube"].area() <= 6.1
    assert surfaces["uneven"].area() >= 0.95 * 2.1

    ball = surfaces["ball"]
    assert np.abs(np.linalg.norm(ball.positions() - 5, axis=1) - 1).max() < 0.01
    assert ball.volume() == pytest.approx(4 / 3 * math.pi, rel=0.02)
    assert min(ball.densities.values()) > 0

    plate = surfaces["plate"]
    assert (plate.positions()[:, 2] == 0.3).all() and 0.95 < plate.area() <= 1
    assert all(plate.cross(corners)[2] > 0 for corners in plate.triangles.values())

    assert surfaces["spike"].volume() == pytest.approx(1.5)


def test_reconstructed_surfaces_are_close_to_input_points(spark, small_data, target):
    clouds.surface_reconstruction(spark, small_data, target)
    surfaces = read_stored_models(ReleaseTarget(spark, target).latest().path)
    for model_id, model in read_stored_models(small_data).items():
        if len(model.vertices) >= 100:
            points = model.positions()
            vertices = surfaces[model_id].positions()
            knn_radius = np.median(
                brute_force.kth_nearest_distances(points, points, rank=29)
            )
            assert (vertices >= points.min(axis=0)).all() and (
                vertices <= points.max(axis=0)
            ).all()
            assert (
                np.median(brute_force.kth_nearest_distances(vertices, points, rank=0))
                < knn_radius / 2
            ), model_id
            assert (
                np.median(brute_force.kth_nearest_distances(points, vertices, rank=0))
                < knn_radius / 2
            ), model_id
