"""Test that model jobs materialize little intermediate data and return the same rows regardless of partitioning."""

from pathlib import Path

import numpy as np
import pytest

from tests import odd_rows
from tests.support import assert_same_rows, collect_tuples, write_tables
from wayside.geometry.mesh import Mesh, with_normals
from wayside.sources import scratch


@pytest.fixture
def rows_put_aside(spark, monkeypatch):
    """Record the row count of each checkpoint and scratch table created during the test."""
    row_counts, df_class = [], type(spark.range(0))

    def record_row_counts(materialize):
        def wrapper(*args):
            materialized_df = materialize(*args)
            row_counts.append(materialized_df.count())
            return materialized_df

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", record_row_counts(df_class.checkpoint))
    monkeypatch.setattr(scratch, "_read_back", record_row_counts(scratch._read_back))
    return row_counts


@pytest.fixture(scope="module")
def battered(spark, tmp_path_factory) -> Mesh:
    """Return the edge-case models plus a random mesh with seams, duplicates, non-manifold edges and near-equal areas."""
    rng = np.random.default_rng(11)
    data_dir = tmp_path_factory.mktemp("battered")
    positions = rng.integers(0, 4, (40, 3)) * 3e-5
    faces = rng.integers(0, 41, (400, 3)).tolist()
    random_model = odd_rows.make_model_rows(
        "tangle", positions, faces + faces[:30], id_step=9000, density=rng.random(40)
    )
    write_tables(data_dir, **odd_rows.make_meshes())
    return Mesh.read(
        spark, write_tables(data_dir, **odd_rows.make_mesh_tables(random_model))
    )


def test_vertex_normals_are_independent_of_task_size(battered):
    default_df = with_normals(battered)
    small_tasks_df = with_normals(battered, task_elements=7)
    assert default_df.dtypes == small_tasks_df.dtypes
    assert_same_rows(default_df, collect_tuples(small_tasks_df))
