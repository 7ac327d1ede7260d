"""Trip planning jobs: route travel time estimates and daily fleet utilization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    stack,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from wayside.functions.numbers import (
    floor_div,
    partial_mean_aggregates,
    pooled_mean,
    safe_divide,
)
from wayside.functions.times import DAY, to_micros, seconds_between, utc_hour
from wayside.operators.joins import lookup_join, with_size_stats
from wayside.operators.running import with_running_aggregates, choose_time_blocks
from wayside.plans.traffic.links import read_deliveries_with_trucks
from wayside.sources.scratch import checkpoint
from wayside.sources.tables import read_table, read_tables

MAX_SPEED_KPH = 250
MINUTES_PER_METRE_AT_1_KPH = 0.06


def route_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each planned route's travel time from measured speeds, and its slack before the scheduled arrival.

    Each leg uses its segment's mean speed for the trip's departure hour of day, falling back to the all-hours
    mean. `travel_min` sums the legs that have both a speed and a length; `spare_min` is null unless all legs do.
    """
    assignments, deliveries, roads, speeds = read_tables(
        spark, data_dir, "assignments", "deliveries", "roads", "historical_speeds"
    )
    speed = col("avg_speed_kph")
    hourly_mean = struct(
        "hour", safe_divide(col("avg_speed_kph_sum"), col("avg_speed_kph_count"))
    )
    speed_profiles = (
        speeds.filter((speed > 0) & (speed <= MAX_SPEED_KPH))
        .groupBy("segment_id", utc_hour("timestamp").alias("hour"))
        .agg(*partial_mean_aggregates("avg_speed_kph"))
        .groupBy("segment_id")
        .agg(
            map_from_entries(collect_list(hourly_mean)).alias("hourly"),
            pooled_mean("avg_speed_kph").alias("usual"),
        )
        .join(
            roads.filter(col("length_m") >= 0).select("segment_id", "length_m"),
            "segment_id",
        )
    )
    legs = assignments.select(
        "assignment_id",
        utc_hour("planned_departure_utc").alias("hour"),
        explode("route_segments").alias("segment_id"),
    )
    leg_minutes = (
        MINUTES_PER_METRE_AT_1_KPH
        * col("length_m")
        / coalesce(try_element_at("hourly", "hour"), "usual")
    )
    travel_times = (
        lookup_join(
            legs,
            with_size_stats(speed_profiles),
            "segment_id",
            spread_by="assignment_id",
            hot_among=legs,
        )
        .groupBy("assignment_id")
        .agg(count("*").alias("timed_legs"), F.sum(leg_minutes).alias("travel_min"))
    )
    available_minutes = (
        seconds_between("planned_departure_utc", "scheduled_arrival_utc") / 60
    )
    return (
        assignments.join(
            deliveries.select("delivery_id", "scheduled_arrival_utc"),
            "delivery_id",
            "left",
        )
        .withColumn("legs", zeroifnull(array_size("route_segments")).cast("bigint"))
        .join(travel_times, "assignment_id", "left")
        .select(
            "assignment_id",
            "legs",
            zeroifnull("timed_legs").alias("timed_legs"),
            "travel_min",
            when(
                col("timed_legs") == col("legs"), available_minutes - col("travel_min")
            ).alias("spare_min"),
        )
    )


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, busy and double-booked minutes, and peak concurrent trips per truck and UTC day.

    Cancelled trips are excluded, and back-to-back trips do not overlap. A sweep line avoids a self-join:
    each trip increments a running count at departure and decrements it at arrival.
    """
    departure = unix_micros("planned_departure_utc")
    arrival = unix_micros("planned_arrival_utc")
    day_start = col("day") * to_micros(DAY)
    start = greatest(departure, day_start)
    end = least(arrival, day_start + to_micros(DAY))
    events = checkpoint(
        read_table(spark, data_dir, "assignments")
        .filter((arrival > departure) & ~col("status").eqNullSafe("cancelled"))
        .join(read_deliveries_with_trucks(spark, data_dir), "delivery_id")
        .withColumn(
            "day",
            explode(
                sequence(
                    *(floor_div(ts, to_micros(DAY)) for ts in (departure, arrival - 1))
                )
            ),
        )
        .select(
            "truck_id",
            "day",
            stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "change"),
        )
        .groupBy("truck_id", "day", timestamp_micros("at").alias("at"))
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("trips")
        )
        .withColumn("load", col("change"))
    )

    def sum_active_minutes(min_trips: int) -> Column:
        """Sum the minutes with at least `min_trips` active trips by adding interval ends and subtracting starts."""
        was_active, is_active = (
            (load >= min_trips).cast("int")
            for load in (col("load") - col("change"), col("load"))
        )
        return F.sum((was_active - is_active) * (unix_micros("at") - day_start)) / 60e6

    keys = ["truck_id", "day"]
    return (
        with_running_aggregates(
            events,
            keys,
            choose_time_blocks(events, keys, "at"),
            ["at"],
            {"load": F.sum},
        )
        .groupBy(*keys)
        .agg(
            F.sum("trips").alias("trips"),
            sum_active_minutes(1).alias("busy_min"),
            sum_active_minutes(2).alias("double_booked_min"),
            F.max("load").alias("peak_trips"),
        )
        .withColumn("day", date_from_unix_date(col("day").cast("int")))
    )
