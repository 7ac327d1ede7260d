import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, timestamp_micros, unix_micros

from tests.support import assert_same_rows, time_at, collect_tuples
from wayside.operators.components import connected_components
from wayside.operators.episodes import find_episodes
from wayside.operators.joins import lookup_join
from wayside.operators.keyed import find_rows_to_insert
from wayside.operators.regression import fit_plane
from wayside.operators.running import (
    choose_id_blocks,
    with_row_number,
    with_running_aggregates,
    choose_time_blocks,
    with_prior_totals,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcast, how):
    df = spark.range(300).selectExpr("nullif(greatest(id % 9 - 3, 0), 5) AS key", "id")
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "one"), (1, "uno"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", spread_by="id", how=how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_connected_components_merge_across_tasks(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [*pairwise(path), *((500, leaf) for leaf in range(100, 160)), (900, 900)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), links_per_task=40
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in (*range(101, 160), 500)],
    )


def test_running_aggregates_carry_across_nested_blocks(spark):
    rng = random.Random(10)
    ids = sorted(rng.sample(range(-3000, 3000), 400))
    values = [rng.randrange(-9, 99) for _ in ids]
    rows = [
        (key, row_id, value, value)
        for key in ("a", None)
        for row_id, value in zip(ids, values)
    ]
    df = spark.createDataFrame(rows, "key string, id int, total int, peak int")

    result_df = with_running_aggregates(
        df,
        ["key"],
        [shiftright("id", 10), shiftright("id", 5)],
        ["id"],
        {"total": F.sum, "peak": F.max},
    )

    expected_per_key = list(zip(ids, accumulate(values), accumulate(values, max)))
    assert_same_rows(
        result_df, [(key, *row) for key in ("a", None) for row in expected_per_key]
    )


@pytest.mark.parametrize(
    ("ids", "levels"),
    [
        ([-9, 0, 65_526], 0),
        ([0, 1, 65_536], 1),
        ([-(2**63), -1, 0, 65_535, 65_536, 2**63 - 1], 3),
    ],
)
def test_with_row_number_handles_any_id_range(spark, ids, levels):
    df = spark.createDataFrame(
        [("m", row_id) for row_id in reversed(ids)], "key string, id bigint"
    )
    assert len(choose_id_blocks(df, "id")) == levels
    assert_same_rows(
        with_row_number(df, ["key"], "id", "n"),
        [("m", row_id, n) for n, row_id in enumerate(ids)],
    )


@pytest.mark.parametrize(("micros_apart", "levels"), [(10**6, 1), (1000, 2), (1, 3)])
def test_time_block_granularity_adapts_to_hottest_key(spark, micros_apart, levels):
    df = spark.range(70_000).selectExpr(
        "'k' AS key", f"timestamp_micros(id * {micros_apart}) AS ts"
    )
    assert len(choose_time_blocks(df, ["key"], "ts")) == levels


def test_prior_totals_include_only_strictly_earlier_events(spark):
    events_df = spark.createDataFrame(
        [("k", time_at(hours=h), h) for h in (1, 2, 2, 50)],
        "key string, ts timestamp, n int",
    )
    probes_df = spark.createDataFrame(
        [("k", time_at(hours=h)) for h in (0, 2, 3, 99)], "key string, ts timestamp"
    )
    totals_df = with_prior_totals(events_df, probes_df, ["key"], "ts", ["n"]).orderBy(
        "ts"
    )
    assert [total for _, _, total in collect_tuples(totals_df)] == [0, 1, 5, 55]


def test_find_rows_to_insert_skips_existing_keys_and_keeps_first_duplicate(spark):
    existing_df = spark.createDataFrame([("k1", "a")], "key string, value string")
    rows = [(3, "k2", "d"), (1, "k1", "b"), (2, "k2", None)]
    incoming_df = spark.createDataFrame(rows, "n int, key string, value string")
    assert collect_tuples(
        find_rows_to_insert(incoming_df, existing_df, ["key"], ["n"])
    ) == [(2, "k2", None)]


def test_episode_can_span_multiple_blocks(spark):
    minutes = [*range(0, 1500, 10), 1501, 1502, 1503]
    rows = [
        ("k", time_at(minutes=minute), 9 if minute == 1502 else -minute)
        for minute in minutes
    ]
    df = spark.createDataFrame(rows, "key string, ts timestamp, level int")
    assert_same_rows(
        find_episodes(
            df, "key", "ts", col("level") < 5, timedelta(minutes=10), "level"
        ),
        [
            ("k", time_at(), time_at(minutes=1490), 150, -1490),
            ("k", time_at(minutes=1501), time_at(minutes=1501), 1, -1501),
            ("k", time_at(minutes=1503), time_at(minutes=1503), 1, -1503),
        ],
    )


def test_find_episodes_handles_hot_key_with_sub_hour_blocks(spark):
    # One row every 2 ms. The first gap between episodes spans whole blocks; the second is a single row within a block.
    df = spark.range(70_000).select(
        lit("k").alias("key"),
        timestamp_micros(unix_micros(lit(time_at())) + col("id") * 2000).alias("ts"),
        col("id").alias("level"),
    )
    condition = ~col("level").between(1000, 1999) & (col("level") != 30_250)
    assert_same_rows(
        find_episodes(df, "key", "ts", condition, timedelta(minutes=10), "level"),
        [
            (
                "k",
                time_at(milliseconds=2 * first),
                time_at(milliseconds=2 * last),
                last - first + 1,
                first,
            )
            for first, last in ((0, 999), (2000, 30_249), (30_251, 69_999))
        ],
    )


def test_fit_plane_returns_null_without_unique_solution(spark):
    predictors = {
        None: [("1", "1"), ("2", "5"), ("4", "2")],
        "too few": [("1", "1"), ("2", "5")],
        "constant": [("0.1", "1"), ("0.1", "2"), ("0.1", "3")],
        "collinear": [("0.1", "1.3"), ("0.2", "1.6"), ("9999999.7", "30000000.1")],
    }
    rows = [
        (key, int(7 + 2 * Decimal(a) - Decimal(b)), Decimal(a), Decimal(b))
        for key, pairs in predictors.items()
        for a, b in pairs
    ]
    df = spark.createDataFrame(
        rows, "key string, y int, a decimal(8,1), b decimal(10,2)"
    )
    null_fits = [
        (key, len(pairs), None, None, None, None)
        for key, pairs in predictors.items()
        if key
    ]
    assert_same_rows(
        fit_plane(df, "key", "y", "a", "b"),
        [(None, 3, 7.0, 2.0, -1.0, 0.0), *null_fits],
        1e-12,
    )


def make_series_df(spark, values_by_second):
    rows = [
        ("s", time_at(seconds=second), float(value))
        for second, value in values_by_second.items()
    ]
    return spark.createDataFrame(rows, "series string, ts timestamp, value double")
