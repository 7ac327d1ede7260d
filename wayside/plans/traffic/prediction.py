"""Predict traffic speed from road attributes, time of week, rainfall and recent incidents.

Speed is modelled as a per-segment baseline (the `level` column) times a feature-dependent factor:

    speed = level(segment) * exp(linear function of hour, weekend, road class, rain, incident severity)

The factor is fitted by linear regression on the log of speed normalized by the segment mean.
The baseline is then total speed divided by total factor, which avoids underestimating segments measured
mostly during rush hours. Baselines for unseen segments are imputed from similar roads.
"""

from datetime import UTC, datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from wayside.functions.numbers import floor_div
from wayside.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    time_bucket,
    utc_day,
    utc_hour,
)
from wayside.operators.joins import lookup_join, with_size_stats
from wayside.plans.traffic.links import hour_start
from wayside.sources.scratch import checkpoint, checkpoint_as_table
from wayside.sources.tables import read_tables

TRAINING_END = datetime(2025, 3, 10, tzinfo=UTC)

# Values outside this range (km/h) are sensor error codes.
VALID_SPEED_RANGE = (0, 250)

# Fallback baseline when there is no training data and the road has no speed limit.
DEFAULT_SPEED_KPH = 60.0

INCIDENT_SLOT_DURATION = timedelta(minutes=5)
INCIDENT_IMPACT_SLOTS = 10
MAX_SEVERITY = 5
MAX_RAIN_MM_H = 12

RIDGE_PENALTY = 1e-4

SEGMENT_HOUR_KEY = ["segment_id", "hour_start"]

# All features have low cardinality, so any number of readings aggregates to a small training set.
FEATURE_COLUMNS = ["hour", "weekend", "motorway", "rain", "severity"]


def speed_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on the readings before `training_end` and predict the speed for each remaining reading.

    Speeds measured at or after `training_end` never leak into the predictions.
    """
    speeds, roads, weather, incidents = read_tables(
        spark, data_dir, "historical_speeds", "roads", "weather", "incidents"
    )
    valid_speeds = speeds.filter(col("avg_speed_kph").between(*VALID_SPEED_RANGE))
    hourly_context = checkpoint_as_table(
        _build_hourly_context(valid_speeds, roads, weather, incidents)
    )
    is_training = col("timestamp") < timestamp_literal(training_end)

    training_stats = checkpoint(
        _with_features(valid_speeds.filter(is_training), hourly_context)
        .groupBy("segment_id", *FEATURE_COLUMNS)
        .agg(
            count("*").alias("readings"),
            F.sum("avg_speed_kph").cast("double").alias("speed_sum"),
        )
    )
    factor = _fit_speed_factor(training_stats)
    baselines = training_stats.groupBy("segment_id").agg(
        (F.sum("speed_sum") / F.sum(col("readings") * factor)).alias("level")
    )
    global_baseline = baselines.agg(avg("level")).scalar()

    test_context = hourly_context.filter(
        col("hour_start") > timestamp_literal(training_end - HOUR)
    )
    test_context = lookup_join(
        test_context,
        with_size_stats(_impute_baseline_speeds(baselines, roads)),
        "segment_id",
        "hour_start",
        how="left",
        salts=2,
    )
    test_features = _with_features(
        valid_speeds.filter(~is_training), with_size_stats(test_context)
    )
    baseline = coalesce(
        "level", global_baseline, "speed_limit_kph", lit(DEFAULT_SPEED_KPH)
    )
    return test_features.select(
        "segment_id",
        "timestamp",
        col("avg_speed_kph").alias("actual_kph"),
        F.round(baseline * factor, 2).alias("predicted_kph"),
    )


def _build_hourly_context(
    speeds: DataFrame, roads: DataFrame, weather: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return road attributes, rainfall and per-slot incident `severities` for each segment and hour with readings."""
    local_rain = weather.groupBy(
        col("nearest_segment_id").alias("segment_id"), hour_start()
    ).agg(avg("precip_mm_h").alias("local_rain"))
    network_rain = weather.groupBy(hour_start()).agg(
        avg("precip_mm_h").alias("network_rain")
    )

    slot = time_bucket("timestamp", INCIDENT_SLOT_DURATION)
    hourly_severities = (
        incidents.withColumn(
            "slot", explode(sequence(slot + 1, slot + INCIDENT_IMPACT_SLOTS))
        )
        .groupBy(col("affected_segment_id").alias("segment_id"), "slot")
        .agg(F.max(_clamp(col("severity"), 1, MAX_SEVERITY)).alias("severity"))
        .groupBy(
            "segment_id",
            floor_div(col("slot"), HOUR // INCIDENT_SLOT_DURATION).alias("hour"),
        )
        .agg(
            map_from_entries(collect_list(struct("slot", "severity"))).alias(
                "severities"
            )
        )
        .select(
            "segment_id",
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
            "severities",
        )
    )

    context = speeds.select("segment_id", hour_start()).distinct()
    context = context.join(local_rain, SEGMENT_HOUR_KEY, "left").join(
        hourly_severities, SEGMENT_HOUR_KEY, "left"
    )
    context = lookup_join(
        context, with_size_stats(network_rain), "hour_start", "segment_id", how="left"
    )
    road_attributes = roads.select("segment_id", "road_type", "speed_limit_kph")
    return lookup_join(
        context, road_attributes, "segment_id", "hour_start", how="left", salts=2
    )


def _with_features(speeds: DataFrame, hourly_context: DataFrame) -> DataFrame:
    """Add `FEATURE_COLUMNS` to each reading in a single join. Missing local rain falls back to the network mean."""
    readings = speeds.select("segment_id", "timestamp", "avg_speed_kph", hour_start())
    enriched = lookup_join(
        readings,
        hourly_context,
        SEGMENT_HOUR_KEY,
        spread_by="timestamp",
        hot_among=readings,
    )
    return enriched.withColumns(
        {
            "hour": utc_hour("timestamp"),
            "weekend": weekday(utc_day("timestamp")) >= 5,
            "motorway": col("road_type").eqNullSafe("motorway"),
            "rain": _clamp(
                F.round(coalesce("local_rain", "network_rain")), 0, MAX_RAIN_MM_H
            ),
            "severity": zeroifnull(
                try_element_at(
                    "severities", time_bucket("timestamp", INCIDENT_SLOT_DURATION)
                )
            ),
        }
    )


def _clamp(value: Column, low: int, high: int) -> Column:
    """Clamp `value` to [low, high] and cast it to int. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high)).cast("int")


def _fit_speed_factor(training_stats: DataFrame) -> Column:
    """Fit the regression and return the speed factor as an expression over the feature columns."""
    segment_means = training_stats.groupBy("segment_id").agg(
        (F.sum("speed_sum") / F.sum("readings")).alias("mean")
    )
    training_set = checkpoint(
        training_stats.join(segment_means.filter(col("mean") > 0), "segment_id")
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            F.sum("readings").alias("weight"),
            log(F.sum(col("speed_sum") / col("mean")) / F.sum("readings")).alias(
                "label"
            ),
        )
        .dropna(subset="label")
    )
    if training_set.isEmpty():
        return lit(1.0)

    # Fit separate hourly profiles for weekends, weekday motorways and other weekday roads.
    profile = when(col("weekend"), 0).when(col("motorway"), 1).otherwise(2)
    period = profile * 24 + col("hour")
    num_periods = 3 * 24
    one_hot = transform(
        sequence(lit(0), lit(num_periods - 1)),
        lambda index: (index == period).cast("int"),
    )
    features = array_to_vector(concat(one_hot, array("rain", "severity")))
    regression = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    )
    *period_coefs, rain_coef, severity_coef = regression.fit(
        training_set.withColumn("features", features)
    ).coefficients
    period_effect = get(lit([float(coef) for coef in period_coefs]), period)
    return exp(
        period_effect
        + col("rain") * float(rain_coef)
        + col("severity") * float(severity_coef)
    )


def _impute_baseline_speeds(baselines: DataFrame, roads: DataFrame) -> DataFrame:
    """Impute baselines for segments without readings from the mean by speed limit, falling back to road type."""
    segments = roads.select("segment_id", "road_type", "speed_limit_kph").join(
        baselines, "segment_id", "full"
    )
    imputed = segments
    for group_col in ("speed_limit_kph", "road_type"):
        group_means = segments.groupBy(group_col).agg(avg("level").alias("typical"))
        imputed = (
            lookup_join(
                imputed, group_means, group_col, spread_by="segment_id", how="left"
            )
            .withColumn("level", coalesce("level", "typical"))
            .drop("typical")
        )
    return imputed.select("segment_id", "level")
