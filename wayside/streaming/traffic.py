"""Streaming jobs that incrementally update traffic metrics from readings and weather observations.

Results are independent of arrival order and micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wayside.functions.numbers import partial_mean_aggregates, pooled_mean, safe_divide
from wayside.functions.times import bucket_start
from wayside.operators.joins import union_all
from wayside.operators.keyed import filter_to_range
from wayside.plans.traffic.links import (
    hourly_conditions,
    hourly_speeds,
    with_municipality,
)
from wayside.sources.live import LiveTable
from wayside.sources.scratch import checkpoint_as_table
from wayside.sources.tables import read_table, stream_table
from wayside.streaming.sink import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveTarget,
    StreamOptions,
)

TRAFFIC_WINDOW = timedelta(minutes=5)
SPEED_SUM_TYPE = "decimal(38,1)"

WINDOW_TOTAL_COLUMNS = (
    "avg_speed_kph_sum",
    "avg_speed_kph_count",
    "vehicle_count_sum",
    "vehicle_count_count",
)
TRAFFIC_WINDOWS = LiveTable(
    "traffic_windows",
    "window_start timestamp, municipality string, readings bigint, avg_speed double, avg_vehicles double, "
    f"avg_speed_kph_sum {SPEED_SUM_TYPE}, avg_speed_kph_count bigint, "
    "vehicle_count_sum bigint, vehicle_count_count bigint",
    key=("window_start", "municipality"),
    partition="int(unix_seconds(window_start) div 86400)",
)
SEGMENT_SPEEDS = LiveTable(
    "segment_speeds",
    "segment_id string, hour_start timestamp, readings bigint, "
    "avg_speed_kph_sum decimal(16,1), avg_speed_kph_count bigint",
)
SEGMENT_CONDITIONS = LiveTable(
    "segment_conditions",
    "segment_id string, hour_start timestamp, condition string, observations bigint",
)
WEATHER_IMPACT = LiveTable(
    "weather_impact",
    "hour_start timestamp, condition string, pairs bigint, avg_speed double, "
    f"speed_sum {SPEED_SUM_TYPE}, speed_count bigint",
    key=("hour_start", "condition"),
)


def live_traffic_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the reading count, mean speed and mean vehicle count per municipality and five-minute window.

    The table stores each window's sums and counts, and each batch upserts only the affected windows.
    Readings are therefore counted however late they arrive, and no streaming state is needed.
    """
    roads = read_table(spark, data_dir, "roads")

    def update_windows(readings: DataFrame, batch: Batch) -> None:
        increments = checkpoint_as_table(
            with_municipality(readings, roads)
            .groupBy(
                bucket_start("timestamp", TRAFFIC_WINDOW).alias("window_start"),
                "municipality",
            )
            .agg(
                count("*").alias("readings"),
                *partial_mean_aggregates("avg_speed_kph"),
                *partial_mean_aggregates("vehicle_count"),
            )
        )
        existing = batch.earlier(
            TRAFFIC_WINDOWS, matching=increments.select(*TRAFFIC_WINDOWS.key)
        )
        means = pooled_mean("avg_speed_kph").alias("avg_speed"), pooled_mean(
            "vehicle_count"
        ).alias("avg_vehicles")
        totals = (
            F.sum(name).alias(name) for name in ("readings", *WINDOW_TOTAL_COLUMNS)
        )
        batch.write(
            TRAFFIC_WINDOWS,
            union_all([existing, increments])
            .groupBy(*TRAFFIC_WINDOWS.key)
            .agg(*means, *totals),
        )

    speeds = stream_table(spark, data_dir, "historical_speeds", options.files_per_batch)
    live = LiveTarget(spark, target)
    live.run(
        speeds.select("segment_id", "timestamp", "avg_speed_kph", "vehicle_count"),
        update_windows,
        options,
    )
    return live.read(TRAFFIC_WINDOWS).drop(*WINDOW_TOTAL_COLUMNS)


def live_weather_impact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the hourly mean speed in rainy and dry weather from the speed and weather streams.

    A reading is counted once per observation at its segment in the same clock hour. A stream-stream join
    would hold every row in state and emit every pair. Instead, both sides are pre-aggregated by segment
    and hour and joined incrementally: each batch joins its new readings with all observations, and
    existing readings with its new observations.
    """

    def update_weather_impact(batch_df: DataFrame, batch: Batch) -> None:
        speeds = batch.write(
            SEGMENT_SPEEDS, hourly_speeds(batch_df.filter("is_reading"))
        )
        conditions = batch.write(
            SEGMENT_CONDITIONS, hourly_conditions(batch_df.filter("NOT is_reading"))
        )
        existing_speeds = filter_to_range(
            batch.earlier(SEGMENT_SPEEDS), conditions, ["hour_start"]
        )
        existing_conditions = filter_to_range(
            batch.earlier(SEGMENT_CONDITIONS), speeds, ["hour_start"]
        )
        increments = _aggregate_weather_impact(
            _join_speeds_with_conditions(
                speeds, conditions.unionByName(existing_conditions)
            ),
            _join_speeds_with_conditions(existing_speeds, conditions),
        )
        existing_impact = batch.earlier(WEATHER_IMPACT).join(
            increments, list(WEATHER_IMPACT.key), "left_semi"
        )
        batch.write(
            WEATHER_IMPACT, _aggregate_weather_impact(existing_impact, increments)
        )

    readings = stream_table(
        spark, data_dir, "historical_speeds", options.files_per_batch
    ).select("segment_id", "timestamp", "avg_speed_kph", lit(True).alias("is_reading"))
    observations = stream_table(
        spark, data_dir, "weather", options.files_per_batch
    ).select(
        "nearest_segment_id", "timestamp", "precip_mm_h", lit(False).alias("is_reading")
    )
    live = LiveTarget(spark, target)
    live.run(union_all([readings, observations]), update_weather_impact, options)
    return live.read(WEATHER_IMPACT).drop("speed_sum", "speed_count")


def _join_speeds_with_conditions(speeds: DataFrame, conditions: DataFrame) -> DataFrame:
    observations = col("observations")
    return speeds.join(conditions, ["segment_id", "hour_start"]).select(
        *WEATHER_IMPACT.key,
        (col("readings") * observations).alias("pairs"),
        (col("avg_speed_kph_sum") * observations)
        .cast(SPEED_SUM_TYPE)
        .alias("speed_sum"),
        (col("avg_speed_kph_count") * observations).alias("speed_count"),
    )


def _aggregate_weather_impact(*partial_aggregates: DataFrame) -> DataFrame:
    return (
        union_all(partial_aggregates)
        .groupBy(*WEATHER_IMPACT.key)
        .agg(
            F.sum("pairs").alias("pairs"),
            safe_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("speed_count").alias("speed_count"),
        )
    )
