"""Exploratory queries and ad hoc SQL over the stored tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first

from wayside.functions.numbers import partial_mean_aggregates, pooled_mean
from wayside.plans.traffic.links import read_deliveries_with_trucks
from wayside.sources.tables import read_table, read_tables, register_views

SEVERE_THRESHOLD = 3

SEVERE_INCIDENTS_BY_PROVINCE_SQL = """
    SELECT roads.province,
           incidents.type,
           count(*) AS incident_count,
           count(DISTINCT roads.segment_id) AS segment_count
    FROM incidents
    JOIN roads ON roads.segment_id = incidents.affected_segment_id
    WHERE incidents.severity >= :min_severity
    GROUP BY roads.province, incidents.type
"""


def roads_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary roads for spot-checking a load."""
    return read_table(spark, data_dir, "roads").limit(rows)


def severe_incidents(
    spark: SparkSession, data_dir: str, min_severity: int = SEVERE_THRESHOLD
) -> DataFrame:
    """Return incidents of at least `min_severity`, ordered by timestamp descending with nulls first."""
    return (
        read_table(spark, data_dir, "incidents")
        .filter(col("severity") >= min_severity)
        .select("incident_id", "type", "severity", "timestamp", "affected_segment_id")
        .orderBy(desc_nulls_first("timestamp"))
    )


def segments_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count road segments per municipality, highest count first."""
    return (
        read_table(spark, data_dir, "roads")
        .groupBy("municipality")
        .agg(count("*").alias("num_segments"))
        .orderBy(desc("num_segments"))
    )


def volume_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max vehicle count per reading for each road type."""
    speeds, roads = read_tables(spark, data_dir, "historical_speeds", "roads")
    per_segment = speeds.groupBy("segment_id").agg(
        *partial_mean_aggregates("vehicle_count"),
        F.min("vehicle_count").alias("min_volume"),
        F.max("vehicle_count").alias("max_volume"),
    )
    return (
        per_segment.join(roads, "segment_id")
        .groupBy("road_type")
        .agg(
            pooled_mean("vehicle_count").alias("avg_volume"),
            F.min("min_volume").alias("min_volume"),
            F.max("max_volume").alias("max_volume"),
        )
    )


def deliveries_with_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that have a matching truck, with the truck's capacity and hazmat flag."""
    return read_deliveries_with_trucks(spark, data_dir).select(
        "delivery_id", "origin_name", "destination_name", "max_weight_tons", "hazmat"
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over the seven stored tables.

    Each `:name` marker is bound to its value in `parameters`; values are never parsed as SQL. The default
    statement counts incidents of at least `min_severity` (default 3) per province and type.
    """
    register_views(spark, data_dir)
    if statement is None:
        return spark.sql(
            SEVERE_INCIDENTS_BY_PROVINCE_SQL,
            args={"min_severity": SEVERE_THRESHOLD, **(parameters or {})},
        )
    return spark.sql(statement, args=dict(parameters or {}))
