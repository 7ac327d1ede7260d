import json

import pytest

from tests import odd_rows
from tests.brute_force import polls as brute_force
from tests.support import assert_same_rows, time_at, collect_tuples
from wayside.plans.telemetry import polls


def test_stat_samples_are_named_correctly_with_missing_stats_nulls_and_duplicates(
    spark, data_folder
):
    # Synthetic API responses, duplicated across several files.
    body = json.dumps(
        {
            "sol_keys": ["1", "2", "1"],
            "1": {"AT": {"av": None, "mx": " 2 "}, "PRE": {"mn": 3}},
        }
    )
    rows = [
        {"target": endpoint, "ts": ts, "http_status": 200, "body": text}
        for endpoint, ts, text in [
            ("t", time_at(), body),
            (None, None, body),
            ("u", time_at(), None),
            ("v", time_at(), ""),
        ]
    ]
    for _ in range(spark.sparkContext.defaultParallelism):
        data_dir = data_folder(api_polls=rows)
    stats = [
        ("mars_insight_temp_celsius", "1", "mx", 2.0),
        ("mars_insight_pressure_pa", "1", "mn", 3.0),
    ]
    expected = [
        (*poll, *stat) for poll in [("t", time_at()), (None, None)] for stat in stats
    ]
    assert_same_rows(polls.poll_stat_samples(spark, data_dir), expected)


def test_missing_response_keeps_last_status_and_empty_payload_is_not_an_error(
    spark, data_folder
):
    responses = [
        (200, json.dumps({"sol_keys": ["1"]})),
        (500, ""),
        (None, None),
        (200, "{}"),
    ]
    rows = [
        {"target": "t", "ts": time_at(hours=hour), "http_status": status, "body": body}
        for hour, (status, body) in enumerate(responses)
    ]
    history_df = polls.poll_health_history(spark, data_folder(api_polls=rows)).orderBy(
        "ts"
    )
    assert collect_tuples(
        history_df.select("api_up", "errors_total", "http_status", "last_success")
    ) == [
        (1, 0, 200, time_at()),
        (0, 1, 500, time_at()),
        (0, 2, 500, time_at()),
        (0, 2, 200, time_at()),
    ]


def test_backfill_deduplicates_edge_case_polls_across_files(spark, data_folder):
    for _ in range(spark.sparkContext.defaultParallelism):
        data_dir = data_folder(api_polls=odd_rows.api_polls())
    expected = [
        (
            endpoint,
            ts,
            metric,
            brute_force.format_series_key(labels | {"instance": endpoint}),
            value,
        )
        for endpoint, ts, metric, labels, value in brute_force.build_samples(
            odd_rows.api_polls()
        )
    ]
    assert_same_rows(polls.backfill_poll_samples(spark, data_dir), expected)
