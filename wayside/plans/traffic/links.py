"""Joins and pre-aggregations of the traffic tables, shared by the batch and streaming jobs.

Readings, weather and incidents have many-to-many relationships. To avoid join fan-out, each side is
pre-aggregated to counts and sums per segment, or per segment and hour, before joining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wayside.functions.numbers import partial_mean_aggregates
from wayside.functions.times import HOUR, bucket_start
from wayside.functions.traffic import rain_condition
from wayside.operators.joins import lookup_join
from wayside.sources.tables import read_tables


def hour_start() -> Column:
    """Truncate the `timestamp` of a reading or observation to the UTC hour."""
    return bucket_start("timestamp", HOUR).alias("hour_start")


def hourly_speeds(speeds: DataFrame) -> DataFrame:
    """Return the `readings` count and the `partial_mean_aggregates` of speed per segment and hour."""
    return speeds.groupBy("segment_id", hour_start()).agg(
        count("*").alias("readings"), *partial_mean_aggregates("avg_speed_kph")
    )


def hourly_conditions(weather: DataFrame) -> DataFrame:
    """Count weather `observations` per segment, hour and rain `condition`."""
    return weather.groupBy(
        col("nearest_segment_id").alias("segment_id"),
        hour_start(),
        rain_condition(col("precip_mm_h")).alias("condition"),
    ).agg(count("*").alias("observations"))


def incidents_per_segment(incidents: DataFrame, *group_cols: str) -> DataFrame:
    """Count `incidents` per segment and any additional `group_cols`."""
    return incidents.groupBy(
        col("affected_segment_id").alias("segment_id"), *group_cols
    ).agg(count("*").alias("incidents"))


def with_municipality(speeds: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the segment's municipality to each reading, or null if the segment is unknown."""
    municipalities = roads.select("segment_id", "municipality")
    return lookup_join(
        speeds,
        municipalities,
        "segment_id",
        spread_by="timestamp",
        how="left",
        hot_among=speeds,
    )


def read_deliveries_with_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries inner-joined with their truck's capacity and hazmat flag."""
    deliveries, trucks = read_tables(spark, data_dir, "deliveries", "truck_profiles")
    truck_attributes = trucks.select("truck_id", "max_weight_tons", "hazmat")
    return lookup_join(
        deliveries,
        truck_attributes,
        "truck_id",
        spread_by="delivery_id",
        hot_among=deliveries,
    )
