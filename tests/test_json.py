"""Tests for the input the JSON parsers accept. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, time_at, collect_tuples
from wayside.functions.traffic import parse_route
from wayside.sources.tables import read_table
from wayside.streaming.incidents import read_events

VALID_BODY = '{"sol_keys":["1"],"1":{"AT":{"av":1}}}'


def make_wind_bucket_json(point: str, count: object) -> str:
    return f'{{"compass_point":"{point}","compass_degrees":0.0,"ct":{count}}}'


@pytest.mark.parametrize(
    ("text", "route"),
    [
        ('["a", null, 1]', ["a", None, "1"]),
        ('["a"],"x":["b"]', None),
        ('["a"],["b"]', None),
        ('["a"]] [1]', None),
    ],
)
def test_parse_route_requires_single_json_array(spark, text, route):
    assert collect_tuples(spark.range(1).select(parse_route(lit(text)))) == [(route,)]


def test_read_events_requires_single_object_and_keeps_last_duplicate_key(spark):
    content = (
        '{"suffix":1}\n{"suffix":2},"x":1\n{"suffix":3,"suffix":4}\n{"suffix":5}{}'
    )
    files_df = spark.createDataFrame(
        [(1, "a.jsonl", content)], "file_id bigint, file_name string, content string"
    )
    assert_same_rows(
        read_events(files_df).select("line_no", "suffix"),
        [(1, 1), (2, None), (3, 4), (4, None)],
    )
