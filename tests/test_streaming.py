"""Test that incremental streaming runs, with restarts and failures, produce the same tables as a single batch run."""

import json
import logging
import os
import random
import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_rows
from tests.brute_force import events, polls
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    read_stored_rows,
    collect_tuples,
)
from wayside.plans.traffic.exploration import adhoc_sql
from wayside.sources import live, paths
from wayside.sources.tables import read_table
from wayside.streaming import incidents, telemetry, traffic
from wayside.streaming.sink import LiveTarget, StreamOptions

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def split_randomly(rows, num_chunks):
    shuffled = random.Random(9).sample(rows, len(rows))
    return [shuffled[start::num_chunks] for start in range(num_chunks)]


def run_stream_with_restart(spark, job, data_folder, target, **source_tables):
    """Write the source tables in three random chunks, running the job after the first and restarting it after the last."""
    for step, chunks in enumerate(
        zip(*(split_randomly(rows, 3) for rows in source_tables.values()))
    ):
        data_dir = data_folder(**dict(zip(source_tables, chunks)))
        if step == 0:
            job(spark, data_dir, target)
    return job(spark, data_dir, target, ONE_FILE_PER_BATCH), data_dir


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(live, "MERGE_FACTOR", 2)


@pytest.mark.parametrize("stops_after_publishing", [False, True])
def test_feed_recovers_from_mid_batch_failure(
    spark, data_folder, target, monkeypatch, caplog, stops_after_publishing
):
    tables = odd_rows.make_traffic_tables()
    files = [
        file
        for file in odd_rows.landing_files()
        if file["file_name"].endswith(".jsonl")
    ]
    data_dir = data_folder(
        roads=tables["roads"], incidents=tables["incidents"], landing_files=files[:1]
    )
    with caplog.at_level(logging.INFO, incidents.log.name):
        assert incidents.live_incident_feed(spark, data_dir, target).count() == 1
    assert "Incidents added by batch 0: 1" in caplog.messages

    original_create_marker = paths.create_marker

    def simulate_crash(*args):
        if stops_after_publishing:
            original_create_marker(*args)
        raise OSError("the machine went away")

    data_folder(landing_files=files[1:2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(paths, "create_marker", simulate_crash)
        incidents.live_incident_feed(spark, data_dir, target)

    expected = events.get_new_incidents(
        files, read_stored_rows(data_dir, "roads"), tables["incidents"]
    )
    committed_count = LiveTarget(spark, target).read(incidents.INCIDENTS).count() - len(
        tables["incidents"]
    )
    assert committed_count == (len(expected) if stops_after_publishing else 1)

    for file in files[2:]:
        data_folder(landing_files=[file])
    assert_same_rows(
        incidents.live_incident_feed(spark, data_dir, target, ONE_FILE_PER_BATCH),
        expected,
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deduplication_keeps_lowest_file_id_regardless_of_mtime(
    spark, data_folder, files_per_batch
):
    event = {
        "ts": "2025-03-01T00:00:00Z",
        "segment_id": "S",
        "type": "hazard",
        "suffix": 1000,
    }
    data_dir = data_folder(roads=[{"segment_id": "S"}])
    part_files = set()
    for mtime_offset, file_id in enumerate((3, 1, 2)):
        content = json.dumps(event | {"severity": file_id})
        data_folder(
            landing_files=[
                {"file_id": file_id, "file_name": "a.jsonl", "content": content}
            ]
        )
        (part_file,) = (
            set(Path(data_dir, "landing_files.parquet").iterdir()) - part_files
        )
        part_files.add(part_file)
        os.utime(part_file, (time.time() - 100 + mtime_offset,) * 2)
    inserted_df = incidents.live_incident_feed(
        spark, data_dir, options=StreamOptions(files_per_batch=files_per_batch)
    )
    assert collect_tuples(inserted_df.select("incident_id", "severity")) == [
        ("INC-20250301000000-1000", 1)
    ]


def test_read_prunes_date_partitions_by_incident_id(spark, data_folder, target):
    ids = [
        "INC-20240301000000-1000",
        "INC-20240901000000-1000",
        "INC-20250301000000-1000",
        "other",
    ]
    live_target = LiveTarget(spark, target)
    data_dir = data_folder(
        incidents=[{"incident_id": incident_id} for incident_id in ids]
    )
    live_target.seed(incidents.INCIDENTS, read_table(spark, data_dir, "incidents"))
    # Corrupt the partition between the requested dates to verify that it is never read.
    (pruned_file,) = Path(target).glob("*/incidents.parquet/part=20240901/*.parquet")
    pruned_file.write_text("not Parquet")
    keys_df = spark.createDataFrame([(ids[0],), (ids[2],)], "incident_id string")
    assert_same_rows(
        live_target.read(incidents.INCIDENTS, matching=keys_df).select("incident_id"),
        collect_tuples(keys_df),
    )


@pytest.mark.parametrize(
    "job", [incidents.live_incident_feed, incidents.live_incident_analytics]
)
def test_feed_raises_if_roads_table_is_empty(spark, data_folder, job):
    with pytest.raises(ValueError, match="roads"):
        job(spark, data_folder(roads=[]))


@pytest.mark.parametrize(
    ("job", "replay"),
    [
        (telemetry.live_poll_health, polls.current_health),
        (telemetry.live_poll_gauges, polls.current_gauges),
    ],
)
class TestPollStreams:
    def test_single_batch_matches_reference(self, spark, small_data, job, replay):
        assert_same_rows(
            job(spark, small_data), replay(read_stored_rows(small_data, "api_polls"))
        )

    def test_out_of_order_batches_match_reference(
        self, spark, data_folder, target, job, replay
    ):
        result_df, _ = run_stream_with_restart(
            spark, job, data_folder, target, api_polls=odd_rows.api_polls()
        )
        assert_same_rows(result_df, replay(odd_rows.api_polls()))


def test_tuple_rate_detects_counter_reset_from_late_sample(spark, data_folder, target):
    def make_sample(seconds, value):
        labels = [("job", "postgres_exporter")]
        return {
            "metric": "pg_stat_database_tup_returned",
            "labels": labels,
            "ts": time_at(seconds=seconds),
            "value": value,
        }

    data_dir = data_folder(
        metric_samples=[
            make_sample(seconds, 1000.0 + seconds) for seconds in range(0, 3000, 20)
        ]
    )
    initial_rows = set(
        collect_tuples(telemetry.live_tuple_rate(spark, data_dir, target))
    )
    data_folder(metric_samples=[make_sample(1499, 3.0)])
    updated_df = telemetry.live_tuple_rate(spark, data_dir, target)
    assert_matches_sql(updated_df, "live_tuple_rate", data_dir)
    assert len(set(collect_tuples(updated_df)) - initial_rows) == 20


def test_traffic_windows_handle_out_of_order_batches(spark, data_folder, target):
    tables = odd_rows.make_traffic_tables()
    data_folder(roads=tables["roads"])
    job = traffic.live_traffic_windows
    result_df, data_dir = run_stream_with_restart(
        spark, job, data_folder, target, historical_speeds=tables["historical_speeds"]
    )
    assert_matches_sql(result_df, job.__name__, data_dir)


def test_readings_and_weather_may_arrive_in_either_order(spark, data_folder, target):
    tables = odd_rows.make_traffic_tables()
    speed_chunks = split_randomly(tables["historical_speeds"], 3)
    weather_chunks = split_randomly(tables["weather"], 2)
    batches = [
        {"historical_speeds": speed_chunks[0]},
        {"weather": weather_chunks[0]},
        {"historical_speeds": speed_chunks[1], "weather": weather_chunks[1]},
        {"historical_speeds": speed_chunks[2]},
    ]
    for batch in batches:
        data_dir = data_folder(**batch)
        result_df = traffic.live_weather_impact(spark, data_dir, target)
    assert_matches_sql(result_df, "live_weather_impact", data_dir)


def test_traffic_windows_include_late_readings_without_state_store(
    spark, data_folder, target
):
    for speeds_by_day in ({0: 10, 900: 50}, {0: 40, 1: None}):
        rows = [
            {"segment_id": "S", "timestamp": time_at(days=day), "avg_speed_kph": kph}
            for day, kph in speeds_by_day.items()
        ]
        windows_df = traffic.live_traffic_windows(
            spark, data_folder(roads=[], historical_speeds=rows), target
        )
    expected = [
        (time_at(), 2, 25.0),
        (time_at(days=1), 1, None),
        (time_at(days=900), 1, 50.0),
    ]
    assert_same_rows(
        windows_df.select("window_start", "readings", "avg_speed"), expected
    )
    assert not Path(target, "_checkpoint", "state").exists()


def test_follow_mode_processes_new_files_until_stopped(spark, data_folder, target):
    def write_sample(value):
        return data_folder(
            metric_samples=[
                {
                    "metric": "m",
                    "labels": [],
                    "ts": time_at(seconds=value),
                    "value": value,
                }
            ]
        )

    def wait_for_gauge(value):
        deadline = time.monotonic() + 60
        while collect_tuples(
            LiveTarget(spark, target).read(telemetry.LATEST_GAUGES).select("value")
        ) != [(value,)]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    options = StreamOptions(follow=True, every=timedelta(milliseconds=200))
    stream_thread = threading.Thread(
        target=telemetry.live_latest_gauges,
        args=(spark, write_sample(1.0), target, options),
    )
    stream_thread.start()
    try:
        wait_for_gauge(1.0)
        write_sample(2.0)
        wait_for_gauge(2.0)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join(60)
    assert not stream_thread.is_alive()
