"""Chart datasets for the traffic report and the jobs that export them.

Several datasets are defined over joins that fan out, and the duplicate rows intentionally affect the
result. The fan-out is computed as weights to keep the cost linear in the input size.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
)

from wayside.functions.numbers import (
    WIDE_INTEGER_TYPE,
    partial_mean_aggregates,
    pooled_mean,
    weighted_mean,
)
from wayside.functions.times import utc_day, format_utc
from wayside.functions.traffic import explode_distinct_segments
from wayside.operators.joins import lookup_join, union_all
from wayside.operators.summaries import grand_total, histogram, profile_columns
from wayside.plans.traffic.links import (
    hour_start,
    incidents_per_segment,
    read_deliveries_with_trucks,
    with_municipality,
)
from wayside.schemas import INCIDENT_TYPES
from wayside.session import run_concurrently
from wayside.sources.releases import Release, ReleaseTarget
from wayside.sources.scratch import checkpoint, new_scratch_path
from wayside.sources.sheets import write_sheets
from wayside.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

HISTOGRAM_BINS = 20

# Spreadsheet sheet names are limited to this length.
MAX_DATASET_NAME_LENGTH = 31


def incident_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted incident totals per municipality and incident type.

    Each incident is weighted by its segment's number of speed readings, with a minimum weight of 1.
    """
    return _compute_weighted_incidents(spark, data_dir).orderBy(
        asc_nulls_last("municipality")
    )


def incident_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident type's percentage of the weighted total, rounded to one decimal place."""
    return _compute_type_shares(
        checkpoint(_compute_weighted_incidents(spark, data_dir))
    )


def speed_by_incident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed of affected segments per road type and incident type, fastest first.

    Each reading is counted once per incident of that type on its segment, regardless of timestamps.
    """
    return _compute_incident_segment_speeds(spark, data_dir).orderBy(
        desc_nulls_first("avg_speed")
    )


def speed_incident_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot `speed_by_incident_type` to one row per road type and one column per incident type."""
    return _pivot_by_incident_type(_compute_incident_segment_speeds(spark, data_dir))


def duration_by_route_type(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` combinations of road type and priority by mean planned trip duration.

    A trip's full duration is counted once for each distinct segment of that road type on its route.
    """
    assignments, roads = read_tables(spark, data_dir, "assignments", "roads")
    legs = assignments.select(
        "assignment_id",
        "delivery_id",
        "planned_duration_min",
        explode_distinct_segments(),
    )
    return (
        lookup_join(
            legs,
            roads.select("segment_id", "road_type"),
            "segment_id",
            spread_by="assignment_id",
            hot_among=legs,
        )
        .groupBy("delivery_id", "road_type")
        .agg(*partial_mean_aggregates("planned_duration_min"))
        .join(read_deliveries_with_trucks(spark, data_dir), "delivery_id")
        .groupBy("road_type", "priority")
        .agg(pooled_mean("planned_duration_min").alias("avg_duration"))
        .orderBy(
            desc_nulls_first("avg_duration"),
            asc_nulls_last("road_type"),
            asc_nulls_last("priority"),
        )
        .limit(top)
    )


def daily_speed_vs_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's mean speed and the mean rainfall of the segments measured that day.

    Readings are joined to weather observations by segment only, not by date. The rainfall is therefore
    the all-time average for those segments rather than that day's rainfall.
    """
    speeds, weather = read_tables(spark, data_dir, "historical_speeds", "weather")
    daily_speeds = speeds.groupBy("segment_id", utc_day("timestamp").alias("day")).agg(
        count("*").alias("readings"), *partial_mean_aggregates("avg_speed_kph")
    )
    segment_rainfall = weather.groupBy(
        col("nearest_segment_id").alias("segment_id")
    ).agg(count("*").alias("observations"), *partial_mean_aggregates("precip_mm_h"))
    return (
        daily_speeds.join(segment_rainfall, "segment_id")
        .groupBy("day")
        .agg(
            pooled_mean("avg_speed_kph", repeats="observations").alias("avg_speed"),
            pooled_mean("precip_mm_h", repeats="readings").alias("avg_rain"),
        )
        .orderBy("day")
    )


def delivery_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commodity, cost per kilometre and truck capacity for each trip and each delivery with no trips."""
    trips = read_table(spark, data_dir, "assignments").select("delivery_id")
    tariffs = _read_tariffs(spark, data_dir)
    # Left join written as inner + anti join: Spark can only split a skewed delivery's trips in an inner join.
    planned = tariffs.join(trips, "delivery_id")
    unplanned = tariffs.join(trips.distinct(), "delivery_id", "left_anti")
    return planned.unionByName(unplanned).drop("delivery_id")


def cost_per_km_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return an equal-width histogram of `cost_per_km` in `delivery_costs`."""
    trip_counts = (
        read_table(spark, data_dir, "assignments").groupBy("delivery_id").count()
    )
    frequencies = (
        _read_tariffs(spark, data_dir)
        .join(trip_counts, "delivery_id", "left")
        .groupBy("cost_per_km")
        .agg(F.sum(coalesce("count", lit(1))).alias("rows"))
    )
    return histogram(checkpoint(frequencies), "cost_per_km", bins, weight="rows")


def distance_vs_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned distance and duration, with one row per trip and distinct route segment found in `roads`."""
    assignments, roads = read_tables(spark, data_dir, "assignments", "roads")
    measure_cols = ["planned_distance_km", "planned_duration_min"]
    legs = (
        assignments.dropna(subset=measure_cols)
        .join(read_deliveries_with_trucks(spark, data_dir), "delivery_id")
        .select(
            "assignment_id",
            *measure_cols,
            "priority",
            "max_weight_tons",
            explode_distinct_segments(),
        )
    )
    matched = lookup_join(
        legs,
        roads.select("segment_id"),
        "segment_id",
        spread_by="assignment_id",
        how="left_semi",
    )
    return matched.drop("assignment_id", "segment_id")


def speed_volume_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed and vehicle count per municipality and reading timestamp, for use as animation frames.

    Each reading is weighted by its segment's weather observation count in that clock hour, with a minimum of 1.
    """
    speeds, roads, weather = read_tables(
        spark, data_dir, "historical_speeds", "roads", "weather"
    )
    weather_counts = weather.groupBy(
        col("nearest_segment_id").alias("segment_id"), hour_start()
    ).count()
    readings = with_municipality(speeds, roads).select("*", hour_start())
    return (
        lookup_join(
            readings,
            weather_counts,
            ["segment_id", "hour_start"],
            spread_by="timestamp",
            how="left",
            salts=2,
        )
        .withColumn("weight", coalesce("count", lit(1)))
        .groupBy("timestamp", "municipality")
        .agg(
            weighted_mean("avg_speed_kph", "weight").alias("avg_speed"),
            weighted_mean("vehicle_count", "weight").alias("avg_vehicles"),
        )
        .orderBy("timestamp")
        .withColumn("time", format_utc("timestamp", "yyyy-MM-dd HH:mm"))
    )


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the exported datasets: text width, or minimum, median and maximum."""
    datasets = _build_export_datasets(spark, data_dir)
    return profile_columns(
        dict(zip(datasets, run_concurrently(spark, checkpoint, datasets.values())))
    )


def report_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the full report: three named datasets, their column profile and six chart datasets.

    Returns the row and column counts of each named dataset. A rerun replaces the entire report.
    """
    with ReleaseTarget(spark, target).publish() as release:
        datasets = export_datasets(release, _build_export_datasets(spark, data_dir))
        release.write_all(
            {
                "column_profile": profile_columns(datasets),
                "charts/incident_type_share": _compute_type_shares(
                    datasets["Incidents_by_Municipality"]
                ),
                "charts/speed_incident_pivot": _pivot_by_incident_type(
                    datasets["Speed_by_RoadType"]
                ),
                "charts/cost_per_km_histogram": histogram(
                    datasets["Delivery_Costs"], "cost_per_km", HISTOGRAM_BINS
                ),
                "charts/duration_by_route_type": duration_by_route_type(
                    spark, data_dir
                ),
                "charts/daily_speed_vs_rain": daily_speed_vs_rain(spark, data_dir),
                "charts/distance_vs_duration": distance_vs_duration(spark, data_dir),
            }
        )
    sizes = union_all(
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("dataset"),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in datasets.items()
    )
    return sizes.withColumn("total_rows", grand_total(sizes, "row_count"))


def report_csv_sheets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the three report datasets to `target` as CSV sheets, overwriting old ones, and return their records."""
    sheets = write_sheets(
        spark,
        target or new_scratch_path(spark),
        _build_export_datasets(spark, data_dir),
    )
    records = union_all(
        df.select(lit(name).alias("sheet"), "*") for name, df in sheets.items()
    )
    log.info("Sheets written: %d, with %d rows", len(sheets), records.count())
    return records


def export_datasets(
    release: Release, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write datasets with names truncated to the sheet name limit, and return them read back from storage."""
    by_truncated_name = {
        name[:MAX_DATASET_NAME_LENGTH]: df for name, df in datasets.items()
    }
    if len(by_truncated_name) < len(datasets):
        raise ValueError(
            f"Dataset names must differ in their first {MAX_DATASET_NAME_LENGTH} characters."
        )
    return release.write_all(by_truncated_name)


def _build_export_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "Incidents_by_Municipality": incident_mix(spark, data_dir),
        "Speed_by_RoadType": speed_by_incident_type(spark, data_dir),
        "Delivery_Costs": delivery_costs(spark, data_dir),
    }


def _compute_weighted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents, roads, speeds = read_tables(
        spark, data_dir, "incidents", "roads", "historical_speeds"
    )
    reading_counts = speeds.groupBy("segment_id").agg(count("*").alias("readings"))
    return (
        incidents_per_segment(incidents, "type")
        .join(roads, "segment_id")
        .join(reading_counts, "segment_id", "left")
        .groupBy("municipality", "type")
        .agg(
            F.sum(col("incidents") * coalesce("readings", lit(1))).alias(
                "total_incidents"
            )
        )
    )


def _compute_type_shares(weighted_incidents: DataFrame) -> DataFrame:
    typed_incidents = weighted_incidents.filter(col("type").isNotNull())
    type_total = col("total_incidents").cast(WIDE_INTEGER_TYPE)
    total = col("whole").cast(WIDE_INTEGER_TYPE)
    # Compute tenths of a percent with integer arithmetic for exact half-up rounding.
    share_permille = call_function("div", type_total * 2000 + total, total * 2)
    return (
        typed_incidents.groupBy("type")
        .agg(F.sum("total_incidents").alias("total_incidents"))
        .withColumn("whole", grand_total(typed_incidents, "total_incidents"))
        .select("type", "total_incidents", (share_permille / 10).alias("share_pct"))
    )


def _compute_incident_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    speeds, roads, incidents = read_tables(
        spark, data_dir, "historical_speeds", "roads", "incidents"
    )
    return (
        speeds.groupBy("segment_id")
        .agg(*partial_mean_aggregates("avg_speed_kph"))
        .join(roads, "segment_id")
        .join(incidents_per_segment(incidents, "type"), "segment_id")
        .groupBy("road_type", col("type").alias("incident_type"))
        .agg(pooled_mean("avg_speed_kph", repeats="incidents").alias("avg_speed"))
    )


def _pivot_by_incident_type(speeds: DataFrame) -> DataFrame:
    return (
        speeds.groupBy("road_type")
        .pivot("incident_type", list(INCIDENT_TYPES))
        .max("avg_speed")
    )


def _read_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries_with_trucks(spark, data_dir).select(
        "delivery_id",
        "commodity",
        col("per_km_cost_rand").alias("cost_per_km"),
        "max_weight_tons",
    )
