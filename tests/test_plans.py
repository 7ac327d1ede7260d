"""Tests for query plan properties that only matter at data volumes too large to test directly."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.support import time_at
from wayside.geometry.mesh import Mesh
from wayside.operators.joins import lookup_join, repartition_small_scan, with_size_stats
from wayside.operators.keyed import filter_to_range
from wayside.plans.telemetry import polls
from wayside.plans.traffic import analysis, congestion, logistics, prediction, reports
from wayside.sources.tables import read_table
from wayside.streaming.telemetry import live_poll_dashboard


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def whole_scans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def small_skew_counts(settings, no_broadcast):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.weather_impact,
        reports.duration_by_route_type,
        reports.speed_volume_frames,
        reports.cost_per_km_histogram,
        logistics.route_legs,
        logistics.route_incident_exposure,
        congestion.incident_speed_impact,
        congestion.congestion_episodes,
        polls.poll_wind_samples,
    ],
)
def test_plan_has_no_nested_loop_joins_python_udfs_or_forced_broadcasts(
    spark, tiny_data, no_broadcast, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Broadcast",
        get_executed_plan(job(spark, tiny_data)),
    )


def test_range_filter_is_pushed_down_to_scan(spark, tiny_data, whole_scans):
    incoming_df = spark.createDataFrame(
        [(time_at(),), (time_at(hours=1),)], "timestamp timestamp"
    )
    plan = get_executed_plan(
        filter_to_range(
            read_table(spark, tiny_data, "weather"), incoming_df, ["timestamp"]
        )
    )
    assert (
        "GreaterThanOrEqual(timestamp," in plan and "LessThanOrEqual(timestamp," in plan
    )


def test_top_n_avoids_global_sort(spark, tiny_data):
    assert "TakeOrderedAndProject" in get_executed_plan(
        analysis.delivery_punctuality(spark, tiny_data)
    )


def test_aggregate_is_broadcast_only_if_actual_size_is_below_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    df = spark.range(100_000).withColumn("few", col("id") % 3)
    for join_key, is_broadcast in (("few", True), ("id", False)):
        joined_df = lookup_join(
            df, with_size_stats(df.groupBy(join_key).count()), join_key, spread_by="id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, settings, no_broadcast
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8000).withColumn("key", col("id") * 0)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key", spread_by="id")
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 8000 / 3
    )


def test_lookup_join_can_salt_only_hot_keys(spark, settings, no_broadcast):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).withColumn("key", greatest(col("id") - 8000, lit(0)))
    joined_df = lookup_join(
        df, spark.range(1000).toDF("key"), "key", spread_by="id", hot_among=df
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4
    assert re.search(
        r"explode\(sequence\(0, CASE WHEN .* ELSE 0 END", get_executed_plan(joined_df)
    )


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Record the executed plan of each DataFrame checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    return plans


def test_incident_impact_scans_readings_once(
    spark, tiny_data, no_broadcast, whole_scans, checkpointed_plans
):
    result_plan = get_executed_plan(congestion.incident_speed_impact(spark, tiny_data))
    assert (
        "".join([*checkpointed_plans, result_plan]).count("historical_speeds.parquet")
        == 1
    )


def test_prediction_shuffles_readings_once_per_pass(
    spark, tiny_data, no_broadcast, checkpointed_plans
):
    prediction_plan = get_executed_plan(prediction.speed_prediction(spark, tiny_data))
    assert [
        plan.count("Join ") for plan in (checkpointed_plans[0], prediction_plan)
    ] == [1, 1]


def test_scan_is_repartitioned_only_if_it_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(100, numPartitions=3 * parallelism))
    )
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


@pytest.fixture
def polls_on_most_cores(spark, data_folder, settings) -> str:
    """Return a data directory whose `api_polls` scan has enough partitions to use just over half of the cores."""
    settings({"spark.sql.files.openCostInBytes": "128m"})
    for second in range(spark.sparkContext.defaultParallelism // 2 + 1):
        data_dir = data_folder(
            api_polls=[{"target": "t", "ts": time_at(seconds=second)}]
        )
    return data_dir


def test_stat_samples_shuffle_excludes_bodies_and_metric_names(
    spark, polls_on_most_cores
):
    after_shuffle, before_shuffle = get_executed_plan(
        polls.poll_stat_samples(spark, polls_on_most_cores)
    ).split("Exchange")
    assert "body#" not in after_shuffle and "temp_celsius" not in before_shuffle


def test_backfill_deduplicates_in_one_shuffle_without_metric_names(
    spark, polls_on_most_cores, checkpointed_plans
):
    polls.backfill_poll_samples(spark, polls_on_most_cores)
    plans = "".join(checkpointed_plans)
    assert plans.count("Exchange") == 1 and "temp_celsius" not in plans


def test_single_file_scan_is_repartitioned_by_key(spark, data_folder):
    polls_df = read_table(
        spark, data_folder(api_polls=[{"target": "t", "ts": time_at()}]), "api_polls"
    )
    assert (
        repartition_small_scan(polls_df, "target", "ts").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_high_degree_vertex_triggers_skew_join_in_face_lookup(spark, small_skew_counts):
    vertices_df = spark.range(20_000).selectExpr(
        "string(id div 99999) AS model_id", "id AS vertex_id"
    )
    triangle_fan_df = vertices_df.selectExpr(
        "model_id",
        "vertex_id triangle_id",
        "vertex_id * 0 v0",
        "vertex_id v1",
        "vertex_id v2",
    )
    assert "skew=true" in get_final_plan(Mesh(vertices_df, triangle_fan_df).faces())


@pytest.mark.parametrize(
    "job",
    [
        analysis.delivery_punctuality,
        reports.distance_vs_duration,
        reports.delivery_costs,
        logistics.trip_duration_fit,
    ],
)
def test_delivery_with_many_trips_triggers_skew_join(
    spark, data_folder, small_skew_counts, job
):
    trip = {
        "delivery_id": "D",
        "planned_distance_km": 1,
        "planned_duration_min": 1,
        "route_segments": ["S"],
    }
    for part in range(4):
        data_folder(
            assignments=[trip | {"assignment_id": f"{part}-{i}"} for i in range(500)]
        )
    data_dir = data_folder(
        deliveries=[{"delivery_id": "D", "truck_id": "T"}],
        truck_profiles=[{"truck_id": "T", "max_weight_tons": 1}],
        roads=[{"segment_id": "S"}],
    )
    assert re.search(
        r"Join\(skew=true\) \[delivery_id", get_final_plan(job(spark, data_dir))
    )
