import csv
from pathlib import Path

import pytest
from wayside import cli


def test_prints_query_result(spark, tiny_data, capsys):
    cli.main(
        [
            "adhoc_sql",
            tiny_data,
            "--statement",
            "SELECT :n + 1 AS answer",
            "--parameters",
            '{"n": 41}',
        ],
        spark,
    )
    assert "42" in capsys.readouterr().out


def test_passes_streaming_options_to_job(spark, tiny_data, target):
    cli.main(
        [
            "live_latest_gauges",
            tiny_data,
            "--target",
            target,
            "--files-per-batch",
            "1",
            "--every",
            "2s",
        ],
        spark,
    )
    assert Path(target, "_checkpoint").is_dir()


def test_help_lists_jobs():
    assert "weather_impact" in cli.build_parser().format_help()
