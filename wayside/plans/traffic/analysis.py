"""Ten standard traffic and logistics reports, run individually or as a batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
)

from wayside.functions.numbers import mean, partial_mean_aggregates, pooled_mean
from wayside.functions.times import seconds_between, utc_day
from wayside.operators.joins import union_all
from wayside.plans.traffic.links import (
    hourly_conditions,
    hourly_speeds,
    incidents_per_segment,
)
from wayside.session import run_concurrently
from wayside.sources.scratch import checkpoint
from wayside.sources.tables import read_table, read_tables

PREVIEW_ROWS = 10


def speed_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed over all readings per road type, fastest first."""
    speeds, roads = read_tables(spark, data_dir, "historical_speeds", "roads")
    return (
        speeds.groupBy("segment_id")
        .agg(*partial_mean_aggregates("avg_speed_kph"))
        .join(roads, "segment_id")
        .groupBy("road_type")
        .agg(pooled_mean("avg_speed_kph").alias("avg_speed"))
        .orderBy(desc_nulls_first("avg_speed"))
    )


def top_incident_municipalities(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the `top` municipalities by incident count, excluding incidents on unknown segments."""
    incidents, roads = read_tables(spark, data_dir, "incidents", "roads")
    return (
        incidents_per_segment(incidents)
        .join(roads, "segment_id")
        .groupBy("municipality")
        .agg(F.sum("incidents").alias("total_incidents"))
        .orderBy(desc("total_incidents"), asc_nulls_last("municipality"))
        .limit(top)
    )


def plan_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean planned trip distance and duration per delivery priority."""
    assignments, deliveries = read_tables(spark, data_dir, "assignments", "deliveries")
    return (
        assignments.groupBy("delivery_id")
        .agg(
            *partial_mean_aggregates("planned_distance_km"),
            *partial_mean_aggregates("planned_duration_min"),
        )
        .join(deliveries, "delivery_id")
        .groupBy("priority")
        .agg(
            pooled_mean("planned_distance_km").alias("avg_distance"),
            pooled_mean("planned_duration_min").alias("avg_duration"),
        )
    )


def daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide mean speed per UTC day."""
    return (
        read_table(spark, data_dir, "historical_speeds")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(mean("avg_speed_kph").alias("avg_daily_speed"))
        .orderBy("day")
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed in rainy and dry weather.

    Each reading is weighted by the number of weather observations for its segment and clock hour, so an
    hour with both rainy and dry observations contributes to both conditions.
    """
    speeds, weather = read_tables(spark, data_dir, "historical_speeds", "weather")
    return (
        hourly_speeds(speeds)
        .join(hourly_conditions(weather), ["segment_id", "hour_start"])
        .groupBy("condition")
        .agg(pooled_mean("avg_speed_kph", repeats="observations").alias("avg_speed"))
    )


def hazmat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries assigned to hazmat-certified trucks."""
    deliveries, trucks = read_tables(spark, data_dir, "deliveries", "truck_profiles")
    return (
        deliveries.groupBy("truck_id")
        .count()
        .join(trucks.filter(col("hazmat") == 1), "truck_id", "left_semi")
        .agg(coalesce(F.sum("count"), lit(0)).alias("hazmat_deliveries"))
    )


def busiest_segments(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` segments by total vehicle count. Null totals sort first."""
    return (
        read_table(spark, data_dir, "historical_speeds")
        .groupBy("segment_id")
        .agg(F.sum("vehicle_count").alias("total_vehicles"))
        .orderBy(desc_nulls_first("total_vehicles"), "segment_id")
        .limit(top)
    )


def average_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery cost per kilometre and per hour."""
    return read_table(spark, data_dir, "deliveries").agg(
        mean("per_km_cost_rand").alias("avg_cost_per_km"),
        mean("per_hour_cost_rand").alias("avg_cost_per_hour"),
    )


def delivery_punctuality(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` trips by delay in seconds from the delivery's scheduled arrival to the planned arrival."""
    assignments, deliveries = read_tables(spark, data_dir, "assignments", "deliveries")
    delay_seconds = seconds_between("scheduled_arrival_utc", "planned_arrival_utc")
    return (
        assignments.join(deliveries, "delivery_id")
        .select("assignment_id", "delivery_id", delay_seconds.alias("arrival_diff_s"))
        .orderBy(desc_nulls_last("arrival_diff_s"), "assignment_id")
        .limit(top)
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per severity, in ascending order of severity."""
    return (
        read_table(spark, data_dir, "incidents")
        .groupBy("severity")
        .agg(count("*").alias("incident_count"))
        .orderBy(asc_nulls_last("severity"))
    )


@dataclass(frozen=True)
class ReportSpec:
    """Definition of a batch report: its title, job, row label column and measure columns."""

    title: str
    job: Callable[[SparkSession, str], DataFrame]
    label: str | None
    measures: tuple[str, ...]

    def long_form(self, result: DataFrame) -> DataFrame:
        label = col(self.label) if self.label else lit(None)
        return result.select(
            lit(self.job.__name__).alias("report"),
            label.cast("string").alias("label"),
            *(col(name).cast("double") for name in self.measures),
        ).unpivot(["report", "label"], list(self.measures), "measure", "value")


REPORT_SPECS = (
    ReportSpec("Speed by road type", speed_by_road_type, "road_type", ("avg_speed",)),
    ReportSpec(
        "Where incidents gather",
        top_incident_municipalities,
        "municipality",
        ("total_incidents",),
    ),
    ReportSpec(
        "Planned trips by priority",
        plan_by_priority,
        "priority",
        ("avg_distance", "avg_duration"),
    ),
    ReportSpec("Speed by day", daily_speed, "day", ("avg_daily_speed",)),
    ReportSpec(
        "Speed in rain and in dry weather", weather_impact, "condition", ("avg_speed",)
    ),
    ReportSpec(
        "Deliveries on hazardous-goods trucks",
        hazmat_deliveries,
        None,
        ("hazmat_deliveries",),
    ),
    ReportSpec("Busiest segments", busiest_segments, "segment_id", ("total_vehicles",)),
    ReportSpec(
        "Mean tariffs", average_costs, None, ("avg_cost_per_km", "avg_cost_per_hour")
    ),
    ReportSpec(
        "Trips furthest behind schedule",
        delivery_punctuality,
        "assignment_id",
        ("arrival_diff_s",),
    ),
    ReportSpec(
        "Incidents by severity", severity_distribution, "severity", ("incident_count",)
    ),
)


def analytics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports, print the title and a preview of each, and return the union of their results.

    The output has one row per `report`, `label` and `measure`. Each report is checkpointed, so it is computed once.
    """
    results = run_concurrently(
        spark, lambda spec: checkpoint(spec.job(spark, data_dir)), REPORT_SPECS
    )
    for spec, result in zip(REPORT_SPECS, results):
        print(f"{spec.title} ({spec.job.__name__})")
        result.show(PREVIEW_ROWS, truncate=False)
    return union_all(
        spec.long_form(result) for spec, result in zip(REPORT_SPECS, results)
    )
