"""Congestion jobs: hourly speed percentiles, congestion episodes, incident impact and incident hotspots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from wayside.functions.numbers import safe_divide
from wayside.functions.times import to_micros, time_bucket, utc_hour
from wayside.operators.clusters import density_clusters
from wayside.operators.episodes import find_episodes
from wayside.operators.joins import lookup_join
from wayside.operators.running import with_prior_totals
from wayside.sources.tables import read_table, read_tables

PERCENTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def congestion_episodes(
    spark: SparkSession,
    data_dir: str,
    below_freeflow: float = 0.5,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sessionize each segment's readings into episodes of continuous congestion.

    An episode ends at an uncongested reading or a gap longer than `max_gap`. Readings with a null
    `pct_freeflow` are ignored.
    """
    freeflow_ratio = col("pct_freeflow")
    readings = read_table(spark, data_dir, "historical_speeds").filter(
        freeflow_ratio.isNotNull()
    )
    episodes = find_episodes(
        readings,
        "segment_id",
        "timestamp",
        freeflow_ratio < below_freeflow,
        max_gap,
        "pct_freeflow",
    )
    return episodes.withColumnsRenamed(
        {"length": "readings", "least": "min_pct_freeflow"}
    )


def incident_speed_impact(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the mean speed in the `period` before and after incidents, by type and severity.

    Only incidents with readings in both windows are included, each weighted equally. Means are derived from
    per-segment running totals, which avoids a range join between incidents and readings.
    """
    incidents, speeds = read_tables(spark, data_dir, "incidents", "historical_speeds")
    probes = (
        incidents.dropna(subset=["affected_segment_id", "timestamp"])
        .withColumn("side", explode(lit([-1, 0, 1])))
        .select(
            "incident_id",
            "type",
            "severity",
            "side",
            col("affected_segment_id").alias("segment_id"),
            _shift_timestamp("timestamp", col("side"), period).alias("timestamp"),
        )
    )

    # An incident's probes fall in three adjacent time buckets, which cover all readings in its two windows.
    bucket = time_bucket("timestamp", period).alias("slot")
    readings = speeds.filter(col("avg_speed_kph").isNotNull()).select(
        "segment_id",
        "timestamp",
        bucket,
        col("avg_speed_kph").alias("speed"),
        lit(1).alias("readings"),
    )
    probe_keys = probes.select("segment_id", bucket).distinct()
    matched = lookup_join(
        readings,
        probe_keys,
        ["segment_id", "slot"],
        spread_by="timestamp",
        how="left_semi",
        salts=2,
    )

    per_incident = (
        with_prior_totals(
            matched.drop("slot"),
            probes,
            ["segment_id"],
            "timestamp",
            ["speed", "readings"],
        )
        .groupBy("incident_id", "type", "severity")
        .agg(
            _mean_speed_between(-1, 0).alias("before"),
            _mean_speed_between(0, 1).alias("after"),
        )
    )
    return (
        per_incident.dropna(subset=["before", "after"])
        .groupBy("type", "severity")
        .agg(
            count("*").alias("incident_count"),
            avg("before").alias("speed_before"),
            avg("after").alias("speed_after"),
        )
    )


def incident_hotspots(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0, min_incidents: int = 5
) -> DataFrame:
    """Cluster incidents by location (DBSCAN), ignoring segment, type and time. Returns one row per located incident.

    An incident `is_core` if at least `min_incidents`, itself included, lie within `radius_m`. Each connected component
    of core incidents is a hotspot, identified by its smallest incident id. A non-core incident is assigned the lowest
    hotspot id among the core incidents in range, if any. `hotspot_incidents` counts both core and border incidents.
    """
    clustered = density_clusters(
        read_table(spark, data_dir, "incidents"), "incident_id", radius_m, min_incidents
    )
    return clustered.withColumnsRenamed(
        {"cluster": "hotspot_id", "cluster_size": "hotspot_incidents"}
    )


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-rank p15, p50 and p85 speeds per road type and UTC hour of day.

    Speeds have one decimal place, so an exact histogram is as compact as a sketch and has no approximation error.
    """
    speeds, roads = read_tables(spark, data_dir, "historical_speeds", "roads")
    speed = col("avg_speed_kph")
    road_types = roads.select("segment_id", "road_type")
    window = Window.partitionBy("road_type", "hour_of_day")
    return (
        lookup_join(
            speeds.filter(speed.isNotNull()),
            road_types,
            "segment_id",
            spread_by="timestamp",
            hot_among=speeds,
        )
        .groupBy("road_type", utc_hour("timestamp").alias("hour_of_day"), speed)
        .count()
        .withColumn(
            "share_so_far",
            F.sum("count").over(window.orderBy(speed)) / F.sum("count").over(window),
        )
        .groupBy("road_type", "hour_of_day")
        .agg(
            F.sum("count").alias("readings"),
            *(
                F.min(when(col("share_so_far") >= quantile, speed))
                .cast("double")
                .alias(name)
                for name, quantile in PERCENTILES.items()
            ),
        )
    )


def _shift_timestamp(ts: str, periods: Column, period: timedelta) -> Column:
    return timestamp_micros(
        unix_micros(ts) + periods.cast("bigint") * to_micros(period)
    )


def _mean_speed_between(start_offset: int, end_offset: int) -> Column:
    sign = when(col("side") == end_offset, 1).when(col("side") == start_offset, -1)
    return safe_divide(F.sum(sign * col("speed")), F.sum(sign * col("readings")))
