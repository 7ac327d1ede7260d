"""Jobs that analyse planned trips: route legs, incident exposure, cost and duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    size,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from wayside.functions.numbers import safe_divide
from wayside.functions.traffic import explode_distinct_segments
from wayside.operators.joins import lookup_join
from wayside.operators.regression import fit_plane
from wayside.operators.running import with_prior_totals
from wayside.plans.traffic.links import read_deliveries_with_trucks
from wayside.sources.tables import read_table, read_tables

# 2^12 HyperLogLog registers give a standard error of 1.6%. At low cardinality the sketch is far smaller, and exact.
SKETCH_BITS = 12


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each route into one row per leg, flagging whether its segment is known and is a first visit."""
    assignments, roads = read_tables(spark, data_dir, "assignments", "roads")
    # Sorting the array by segment and position makes duplicates adjacent, so no shuffle is needed to detect them.
    sorted_legs = sort_array(
        transform(
            "route_segments",
            lambda segment, pos: struct(segment.alias("id"), pos.alias("position")),
        )
    )
    segment = col("leg.id")
    is_repeat = segment.eqNullSafe(get("by_segment", col("rank") - 1)["id"])
    legs = (
        assignments.filter(size("route_segments") > 0)
        .select("assignment_id", sorted_legs.alias("by_segment"))
        .select("*", posexplode_outer("by_segment").alias("rank", "leg"))
        .select(
            "assignment_id",
            "leg.position",
            segment.alias("segment_id"),
            (segment.isNotNull() & ~is_repeat).alias("first_visit"),
        )
    )
    road_types = roads.select("segment_id", "road_type", lit(True).alias("known"))
    return (
        lookup_join(
            legs, road_types, "segment_id", spread_by="assignment_id", how="left"
        )
        .fillna({"known": False})
        .select(
            "assignment_id",
            "position",
            "segment_id",
            "known",
            "first_visit",
            "road_type",
        )
    )


def route_incident_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and max severity of incidents on each trip's route between its departure and arrival.

    Joining trips to incidents would be quadratic on a busy segment. Instead, a running incident count is
    computed per segment and severity, and each trip takes the difference between the counts at its
    departure and just after its arrival.
    """
    assignments, incidents = read_tables(spark, data_dir, "assignments", "incidents")
    partition_cols = ["segment_id", "severity"]
    events = incidents.dropna(subset=["affected_segment_id", "timestamp"]).select(
        col("affected_segment_id").alias("segment_id"),
        "severity",
        "timestamp",
        lit(1).alias("seen"),
    )
    time_ranges = events.groupBy(*partition_cols).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )

    departure = col("planned_departure_utc")
    arrival = col("planned_arrival_utc")
    legs = assignments.filter(departure <= arrival).select(
        "assignment_id", departure, arrival, explode_distinct_segments()
    )
    after_arrival = timestamp_micros(unix_micros(arrival) + 1)
    probes = (
        lookup_join(legs, time_ranges, "segment_id", spread_by="assignment_id", salts=4)
        .filter((col("first") <= arrival) & (col("last") >= departure))
        .select(
            "assignment_id",
            *partition_cols,
            stack(lit(2), departure, lit(-1), after_arrival, lit(1)).alias(
                "timestamp", "sign"
            ),
        )
    )
    exposure = (
        with_prior_totals(events, probes, partition_cols, "timestamp", ["seen"])
        .groupBy("assignment_id", "severity")
        .agg(F.sum(col("sign") * col("seen")).alias("hits"))
        .filter(col("hits") > 0)
        .groupBy("assignment_id")
        .agg(
            F.sum("hits").alias("incident_count"),
            F.max("severity").alias("max_severity"),
        )
    )
    trips = assignments.select("assignment_id")
    return trips.join(exposure, "assignment_id", "left").fillna({"incident_count": 0})


def trip_cost_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price planned trips at their delivery's rates and aggregate the cost per commodity and status.

    A trip is priced only if its distance, duration, per-km rate and hourly rate are all non-null.
    """
    assignments, deliveries = read_tables(spark, data_dir, "assignments", "deliveries")
    distance = col("planned_distance_km")
    duration = col("planned_duration_min")
    has_measurements = distance.isNotNull() & duration.isNotNull()
    per_delivery = assignments.groupBy("delivery_id", "status").agg(
        count("*").alias("trips"),
        count_if(has_measurements).alias("measured_trips"),
        F.sum(when(has_measurements, distance)).alias("km"),
        F.sum(when(has_measurements, duration)).alias("minutes"),
    )
    # Scale the cost by 60 so that it stays an exact decimal, and divide only after aggregating.
    scaled_cost = col("km") * col("per_km_cost_rand") * 60 + col("minutes") * col(
        "per_hour_cost_rand"
    )
    return (
        per_delivery.join(deliveries, "delivery_id")
        .groupBy("commodity", "status")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(
                when(scaled_cost.isNotNull(), col("measured_trips")).otherwise(0)
            ).alias("priced_trips"),
            safe_divide(F.sum(scaled_cost), lit(60)).alias("total_cost"),
        )
        .withColumn("avg_cost", safe_divide(col("total_cost"), col("priced_trips")))
    )


def segment_deliveries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact trip count and approximate distinct delivery count for each known segment."""
    assignments, roads = read_tables(spark, data_dir, "assignments", "roads")
    # The HLL sketch ignores empty strings, so hash the ids first to count an empty id like any other.
    delivery_hash = when(col("delivery_id").isNotNull(), xxhash64("delivery_id"))
    return (
        assignments.select(delivery_hash.alias("delivery"), explode_distinct_segments())
        .groupBy("segment_id")
        .agg(
            count("*").alias("trips"),
            hll_sketch_estimate(hll_sketch_agg("delivery", SKETCH_BITS)).alias(
                "approx_deliveries"
            ),
        )
        .join(roads, "segment_id", "left_semi")
    )


def trip_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of planned duration on distance and truck capacity for each priority."""
    trips = read_table(spark, data_dir, "assignments").join(
        read_deliveries_with_trucks(spark, data_dir), "delivery_id"
    )
    fits = fit_plane(
        trips,
        "priority",
        "planned_duration_min",
        "planned_distance_km",
        "max_weight_tons",
    )
    return fits.withColumnsRenamed(
        {"observations": "trips", "first_slope": "per_km", "second_slope": "per_ton"}
    )
