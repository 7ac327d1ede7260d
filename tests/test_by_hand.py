"""Small test cases with hand-computed results, covering nulls, ties and boundary values."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, time_at, collect_tuples
from wayside.plans.traffic import (
    congestion,
    exploration,
    logistics,
    reports,
    scheduling,
)


def make_rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def make_samples(
    metric: str, labels: dict[str, str], *values_by_second: tuple
) -> list[dict]:
    series_key = {"metric": metric, "labels": list(labels.items())}
    return [
        series_key | {"ts": time_at(seconds=second), "value": value}
        for second, value in values_by_second
    ]


def test_route_legs(spark, data_folder):
    data_dir = data_folder(
        roads=make_rows("segment_id road_type", ("B", "trunk"), ("A", None)),
        assignments=make_rows(
            "assignment_id route_segments",
            ("1", ["B", None, "A", "B", "b"]),
            ("2", []),
            ("3", None),
        ),
    )
    expected = [
        ("1", 0, "B", True, True, "trunk"),
        ("1", 1, None, False, False, None),
        ("1", 2, "A", True, True, None),
        ("1", 3, "B", True, False, "trunk"),
        ("1", 4, "b", False, True, None),
    ]
    assert_same_rows(logistics.route_legs(spark, data_dir), expected)


def test_route_incident_exposure(spark, data_folder):
    data_dir = data_folder(
        incidents=make_rows(
            "incident_id affected_segment_id timestamp severity",
            ("on departure", "A", time_at(hours=1), 2),
            ("on arrival", "A", time_at(hours=2), None),
            ("just after", "A", time_at(hours=2, microseconds=1), 5),
            ("elsewhere", "B", time_at(hours=1), 4),
            ("untimed", "A", None, 5),
        ),
        assignments=make_rows(
            "assignment_id route_segments planned_departure_utc planned_arrival_utc",
            ("twice over A", ["A", None, "A"], time_at(hours=1), time_at(hours=2)),
            ("an instant", ["A"], time_at(hours=2), time_at(hours=2)),
            ("backwards", ["A"], time_at(hours=2), time_at(hours=1)),
            ("open", ["A"], time_at(), None),
        ),
    )
    expected = [
        ("twice over A", 2, 2),
        ("an instant", 1, None),
        ("backwards", 0, None),
        ("open", 0, None),
    ]
    assert_same_rows(logistics.route_incident_exposure(spark, data_dir), expected)


def test_incident_speed_impact(spark, data_folder):
    speeds = {29: 999, 30: 100, 59: 80, 60: 20, 70: None, 89: 40, 90: 10}
    data_dir = data_folder(
        historical_speeds=make_rows(
            "segment_id timestamp avg_speed_kph",
            *(("A", time_at(minutes=minute), kph) for minute, kph in speeds.items()),
        ),
        incidents=make_rows(
            "incident_id affected_segment_id timestamp severity",
            ("from 90 to 30", "A", time_at(minutes=60), 3),
            ("from 30 to 10", "A", time_at(minutes=90), 3),
            ("nothing after", "A", time_at(minutes=91), 4),
        ),
    )
    assert_same_rows(
        congestion.incident_speed_impact(spark, data_dir), [(None, 3, 2, 60.0, 20.0)]
    )


def test_trip_cost_by_commodity(spark, data_folder):
    data_dir = data_folder(
        deliveries=make_rows(
            "delivery_id commodity per_km_cost_rand per_hour_cost_rand",
            ("D", "ore", 2, 90),
            ("E", "Ore", 2, None),
        ),
        assignments=make_rows(
            "delivery_id planned_distance_km planned_duration_min",
            *(
                ("D", 10, 20),
                ("D", 0.5, 60),
                ("D", None, 60),
                ("E", 1, 1),
                ("unknown", 1, 1),
            ),
        ),
    )
    expected = [("ore", None, 3, 2, 141.0, 70.5), ("Ore", None, 1, 0, None, None)]
    assert_same_rows(logistics.trip_cost_by_commodity(spark, data_dir), expected)


def test_duration_by_route_type(spark, data_folder):
    data_dir = data_folder(
        roads=make_rows(
            "segment_id road_type",
            ("A", "trunk"),
            ("B", "trunk"),
            ("C", None),
            ("D", "primary"),
        ),
        truck_profiles=make_rows("truck_id", ("T",)),
        deliveries=make_rows(
            "delivery_id truck_id priority",
            ("known", "T", "low"),
            ("no truck", "U", "low"),
        ),
        assignments=make_rows(
            "delivery_id route_segments planned_duration_min",
            ("known", ["A", "B", "A", "X"], 10),
            ("known", ["A"], 40),
            ("known", ["C"], 20),
            ("known", ["A", "D"], None),
            ("no truck", ["A"], 999),
        ),
    )
    expected = [("primary", "low", None), ("trunk", "low", 20.0), (None, "low", 20.0)]
    assert collect_tuples(reports.duration_by_route_type(spark, data_dir)) == expected


def test_route_travel_time(spark, data_folder):
    data_dir = data_folder(
        roads=make_rows("segment_id length_m", ("A", 1000), ("B", -1)),
        historical_speeds=make_rows(
            "segment_id timestamp avg_speed_kph",
            *(
                ("A", time_at(days=-3, hours=8), 30),
                ("A", time_at(hours=9), 90),
                ("A", time_at(hours=8), 0),
                ("B", time_at(), 50),
            ),
        ),
        deliveries=make_rows(
            "delivery_id scheduled_arrival_utc", ("D", time_at(hours=9))
        ),
        assignments=make_rows(
            "assignment_id delivery_id planned_departure_utc route_segments",
            ("rush hour", "D", time_at(hours=8, minutes=57), ["A", "A"]),
            ("partly timed", "D", time_at(hours=3), ["A", "B", None]),
            ("no route", "D", time_at(), None),
        ),
    )
    expected = [
        ("rush hour", 2, 2, 4.0, -1.0),
        ("partly timed", 3, 1, 1.0, None),
        ("no route", 0, 0, None, None),
    ]
    assert_same_rows(scheduling.route_travel_time(spark, data_dir), expected)


def test_fleet_utilization(spark, data_folder):
    intervals = [
        (1, 2, None),
        (2, 3, None),
        (23, 48, "planned"),
        (30, 31, None),
        (30, 31, None),
        (1, 9, "cancelled"),
    ]
    data_dir = data_folder(
        truck_profiles=make_rows("truck_id", ("T",)),
        deliveries=make_rows("delivery_id truck_id", ("D", "T")),
        assignments=make_rows(
            "delivery_id planned_departure_utc planned_arrival_utc status",
            *(
                ("D", time_at(hours=start), time_at(hours=end), status)
                for start, end, status in intervals
            ),
        ),
    )
    expected = [
        ("T", date(2025, 3, 1), 3, 180.0, 0.0, 1),
        ("T", date(2025, 3, 2), 3, 1440.0, 60.0, 3),
    ]
    assert_same_rows(scheduling.fleet_utilization(spark, data_dir), expected)


def test_csv_sheets_preserve_text_and_overwrite_previous_output(
    spark, data_folder, target
):
    names = [None, "", ' Öl, "raw" ', "two\r\nlines\rand\nmore", "back\\", "#1"]
    reports.report_csv_sheets(
        spark, data_folder(truck_profiles=make_rows("truck_id", ("T",))), target
    )
    data_dir = data_folder(
        deliveries=make_rows(
            "delivery_id truck_id commodity",
            *((str(name), "T", name) for name in names),
        )
    )
    records_df = reports.report_csv_sheets(spark, data_dir, target)
    assert_same_rows(
        records_df.select("sheet", "commodity"),
        [("Delivery_Costs", name) for name in names],
    )

    actual = []
    for part_file in Path(target, "Delivery_Costs").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual += [record["commodity"] for record in csv.DictReader(csv_file)]
    assert sorted(actual) == sorted(name or "" for name in names)
    (header_only_file,) = Path(target, "Speed_by_RoadType").glob("*.csv")
    assert header_only_file.read_text() == "road_type,incident_type,avg_speed\n"


def test_adhoc_sql_runs_on_partially_loaded_folder(spark, tiny_data, tmp_path):
    exploration.adhoc_sql(spark, tiny_data)
    spark.createDataFrame([("T",)], "truck_id string").write.parquet(
        str(tmp_path / "truck_profiles.parquet")
    )
    assert collect_tuples(
        exploration.adhoc_sql(
            spark, str(tmp_path), "SELECT truck_id FROM truck_profiles"
        )
    ) == [("T",)]
    with pytest.raises(AnalysisException, match="roads"):
        exploration.adhoc_sql(spark, str(tmp_path), "SELECT * FROM roads")
