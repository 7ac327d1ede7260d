"""Tests for what the reference SQL does not cover: ordering, side effects, estimates and hand-computed cases."""

import bisect

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from wayside.plans.traffic import analysis, exploration, prediction, reports
from wayside.schemas import STORED_TABLES
from wayside.sources.releases import ReleaseTarget


def make_traffic_reading(segment_id, speed_kph, **time_offset):
    return {
        "segment_id": segment_id,
        "timestamp": time_at(**time_offset),
        "avg_speed_kph": speed_kph,
    }


def make_weather_observation(segment_id, precip_mm_h, **time_offset):
    return {
        "station_id": segment_id,
        "nearest_segment_id": segment_id,
        "timestamp": time_at(**time_offset),
        "precip_mm_h": precip_mm_h,
    }


def test_reading_joins_every_weather_condition_in_same_hour(spark, data_folder):
    weather = [
        make_weather_observation("S", 1, hours=10),
        make_weather_observation("S", None, hours=10.5),
        make_weather_observation("S", 5, hours=11),
    ]
    data_dir = data_folder(
        historical_speeds=[make_traffic_reading("S", 60, hours=10, minutes=59)],
        weather=weather,
    )
    assert_same_rows(
        analysis.weather_impact(spark, data_dir), [("Rainy", 60.0), ("Dry", 60.0)]
    )


def test_aggregates_are_weighted_by_join_fan_out(spark, data_folder):
    data_dir = data_folder(
        roads=[
            {"segment_id": segment_id, "municipality": "M", "road_type": "trunk"}
            for segment_id in "ABC"
        ],
        historical_speeds=[
            make_traffic_reading("A", 10),
            make_traffic_reading("A", None, days=1),
            make_traffic_reading("B", 50),
        ],
        incidents=[
            {"incident_id": str(i), "affected_segment_id": segment_id, "type": "hazard"}
            for i, segment_id in enumerate("AAABC")
        ],
        weather=[
            *(make_weather_observation("A", 0, minutes=minute) for minute in (0, 5, 9)),
            make_weather_observation("A", 8, days=9),
        ],
    )
    assert collect_tuples(reports.incident_mix(spark, data_dir)) == [
        ("M", "hazard", 3 * 2 + 1 + 1)
    ]
    assert collect_tuples(reports.speed_by_incident_type(spark, data_dir)) == [
        ("trunk", "hazard", 20.0)
    ]
    assert [
        row[1:] for row in collect_tuples(reports.daily_speed_vs_rain(spark, data_dir))
    ] == [(10.0, 2.0), (None, 2.0)]
    assert collect_tuples(reports.speed_volume_frames(spark, data_dir))[0] == (
        time_at(),
        "M",
        20.0,
        None,
        "2025-03-01 00:00",
    )


def test_roads_preview_returns_ten_distinct_stored_roads(spark, tiny_data):
    preview_rows = collect_dicts(exploration.roads_preview(spark, tiny_data))
    assert len({road["segment_id"] for road in preview_rows}) == len(preview_rows) == 10
    assert all(road in read_stored_rows(tiny_data, "roads") for road in preview_rows)


def test_adhoc_sql_can_query_every_table(spark, tiny_data):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {table}) AS {table}" for table in STORED_TABLES
    )
    (row_counts,) = collect_dicts(
        exploration.adhoc_sql(spark, tiny_data, f"SELECT {count_subqueries}")
    )
    assert row_counts == {
        table: len(read_stored_rows(tiny_data, table)) for table in STORED_TABLES
    }


def test_adhoc_sql_parameters_prevent_sql_injection(spark, tiny_data):
    # Synthetic SQL injection payload.
    parameters = {"name": "' OR '1' = '1"}
    assert exploration.adhoc_sql(
        spark, tiny_data, "SELECT * FROM roads WHERE province = :name", parameters
    ).isEmpty()


def test_analytics_batch_prints_reports_in_order(spark, tiny_data, capsys):
    analysis.analytics_batch(spark, tiny_data)
    stdout = capsys.readouterr().out
    title_positions = [stdout.index(spec.title) for spec in analysis.REPORT_SPECS]
    assert len(title_positions) == 10 and title_positions == sorted(title_positions)
    assert "only showing top 10 rows" in stdout


def test_export_truncates_dataset_names_and_rejects_collisions(spark, target):
    with ReleaseTarget(spark, target).publish() as release:
        assert list(reports.export_datasets(release, {"n" * 40: spark.range(1)})) == [
            "n" * 31
        ]
        with pytest.raises(ValueError):
            reports.export_datasets(
                release, {"m" * 40: spark.range(1), "m" * 41: spark.range(1)}
            )


def split_usable_readings(data_dir):
    rows = read_stored_rows(data_dir, "historical_speeds")
    valid_rows = [
        row
        for row in rows
        if row["avg_speed_kph"] is not None and 0 <= row["avg_speed_kph"] <= 250
    ]
    return (
        [
            row
            for row in valid_rows
            if (row["timestamp"] >= prediction.TRAINING_END) == is_holdout
        ]
        for is_holdout in (False, True)
    )


def test_predictions_beat_mean_baseline_on_holdout_week(spark, small_data):
    training_rows, holdout_rows = split_usable_readings(small_data)
    prediction_rows = collect_tuples(prediction.speed_prediction(spark, small_data))
    assert_same_rows(
        [row[:3] for row in prediction_rows],
        [tuple(row.values())[:3] for row in holdout_rows],
    )

    actual, predicted = np.array([row[2:] for row in prediction_rows], float).T
    training_mean = np.mean([float(row["avg_speed_kph"]) for row in training_rows])
    assert (
        np.abs(predicted - actual).mean() < 0.3 * np.abs(training_mean - actual).mean()
    )


def test_holdout_measurements_do_not_leak_into_predictions(
    spark, tiny_data, data_folder
):
    training_rows, holdout_rows = split_usable_readings(tiny_data)
    altered_rows = [
        row | {"avg_speed_kph": 1, "pct_freeflow": 0, "vehicle_count": 0}
        for row in holdout_rows
    ]
    other_tables = {
        name: read_stored_rows(tiny_data, name)
        for name in ("roads", "weather", "incidents")
    }
    original_df, altered_df = (
        prediction.speed_prediction(spark, data_dir).drop("actual_kph")
        for data_dir in (
            tiny_data,
            data_folder(historical_speeds=training_rows + altered_rows, **other_tables),
        )
    )
    assert_same_rows(altered_df, collect_tuples(original_df))
