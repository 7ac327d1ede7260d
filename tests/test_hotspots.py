"""Test incident hotspots against hand-computed cases and the all-pairs reference SQL query."""

import math
import random

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from wayside.operators.clusters import density_clusters
from wayside.plans.traffic.congestion import incident_hotspots

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def make_incident_at_offset(
    incident_id: str, east_m: float, north_m: float = 0.0
) -> dict:
    """Build an incident at the given offset in metres from latitude 0, longitude 0."""
    return make_incident_at_coordinates(
        incident_id, north_m * DEGREES_PER_METRE, east_m * DEGREES_PER_METRE
    )


def make_incident_at_coordinates(incident_id: str, lat: float, lon: float) -> dict:
    return {"incident_id": incident_id, "lat": f"{lat:.6f}", "lon": f"{lon:.6f}"}


def test_border_point_joins_one_cluster_without_merging_clusters(spark, data_folder):
    west = [
        make_incident_at_offset("w0", -90),
        *(make_incident_at_offset(f"w{n}", -150) for n in (1, 2, 3)),
    ]
    east = [
        make_incident_at_offset("e0", 90),
        *(make_incident_at_offset(f"e{n}", 150) for n in (1, 2, 3, 4)),
    ]
    edge_cases = [
        make_incident_at_offset("between", 0),
        make_incident_at_offset("far", 251),
        make_incident_at_coordinates("beyond the pole", 90.5, 0),
        {"incident_id": "x"},
    ]
    assert_same_rows(
        incident_hotspots(spark, data_folder(incidents=west + east + edge_cases)),
        [
            ("w0", True, "w0", 4),
            *((f"w{n}", False, "w0", 4) for n in (1, 2, 3)),
            *((f"e{n}", True, "e0", 6) for n in range(5)),
            ("between", False, "e0", 6),
            ("far", False, None, None),
        ],
    )


def test_matches_sql_for_dense_clusters_chains_pole_and_antimeridian(
    spark, data_folder, no_broadcast
):
    rng = random.Random(4)
    rows = [
        make_incident_at_offset(f"s{n}", rng.uniform(0, 2000), rng.uniform(0, 2000))
        for n in range(500)
    ]
    rows += [make_incident_at_offset(f"chain{n}", 5000 + 45 * n) for n in range(120)]
    for cluster, west_edge in enumerate((-1000, -872, -741)):
        rows += [
            make_incident_at_offset(
                f"c{cluster}-{n}", west_edge + rng.uniform(0, 30), rng.uniform(0, 30)
            )
            for n in range(90)
        ]
    rows += [
        make_incident_at_coordinates(
            f"p{n}", 90 - rng.uniform(0, 0.004), rng.uniform(-180, 180)
        )
        for n in range(60)
    ]
    rows += [
        make_incident_at_coordinates(f"d{n}", 10, (-1) ** n * (180 - n * 0.0001))
        for n in range(12)
    ]
    data_dir = data_folder(incidents=rows)
    assert_matches_sql(
        incident_hotspots(spark, data_dir), "incident_hotspots", data_dir
    )


def test_large_clusters_just_beyond_radius_are_not_merged(spark):
    points_df = spark.range(180_000).selectExpr(
        "id", "id % 300 / 1e6 AS lat", "(id div 300 + id div 90000 * 899) / 1e6 AS lon"
    )
    actual = (
        density_clusters(points_df, "id", 100, 5)
        .groupBy("is_core", "cluster", "cluster_size")
        .count()
    )
    assert_same_rows(
        actual, [(True, 0, 90_000, 90_000), (True, 90_000, 90_000, 90_000)]
    )


def test_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        density_clusters(spark.range(1), "id", 0, 5)
