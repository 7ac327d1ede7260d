"""Endpoint health metrics, computed from polls validated by `read_polls`.

Health is one sum and three maxima over an endpoint's polls. The same input columns therefore feed both the
running aggregates for the history and a grouped aggregation for the current state, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_from_arrays,
    struct,
    when,
)

from wayside.functions.times import epoch_seconds
from wayside.operators.joins import union_all
from wayside.operators.running import with_running_aggregates, choose_time_blocks
from wayside.schemas import SCHEMAS
from wayside.sources.payloads import METRIC_PREFIX, weather_samples
from wayside.sources.scratch import checkpoint

# Endpoint health metric names.
UP_METRIC = f"{METRIC_PREFIX}api_up"
STATUS_METRIC = f"{METRIC_PREFIX}http_status"
DURATION_METRIC = f"{METRIC_PREFIX}request_duration_seconds"
ERRORS_METRIC = f"{METRIC_PREFIX}errors_total"
LAST_FETCH_METRIC = f"{METRIC_PREFIX}last_fetch_unix"

HEALTH_AGGREGATIONS = {
    "errors_total": F.sum,
    "last_success": F.max,
    "last_response": F.max,
}


def compute_health_history(
    polls: DataFrame, earlier: DataFrame | None = None, may_repeat: bool = True
) -> DataFrame:
    """Compute each endpoint's health after each of its polls, counting duplicate polls once.

    `earlier` is prior state from `updated_health`. An endpoint with a row in it resumes from that state, and all
    of its polls must be newer. If the polls are already deduplicated, pass `may_repeat=False` to save a shuffle.
    """
    health_inputs = polls.select("target", "ts", *_health_input_columns())
    if may_repeat:
        health_inputs = health_inputs.distinct()
    if earlier is not None:
        health_inputs = health_inputs.unionByName(
            earlier.select("target", col("last_poll").alias("ts"), *HEALTH_AGGREGATIONS)
        )
    health_inputs = checkpoint(health_inputs)
    running_health = with_running_aggregates(
        health_inputs,
        ["target"],
        choose_time_blocks(health_inputs, ["target"], "ts"),
        ["ts"],
        HEALTH_AGGREGATIONS,
    )
    return running_health.select("target", "ts", *_health_status_columns("ts"))


def updated_health(
    earlier: DataFrame, polls: DataFrame, new_errors: DataFrame
) -> DataFrame:
    """Return the health of each endpoint in `polls` as of its `last_poll`.

    `earlier` is this function's previous output for those endpoints. `polls` may contain duplicates, since they
    do not affect a maximum. `new_errors` holds the failed polls that have not been counted yet.
    """
    health_inputs = [
        earlier,
        polls.select(
            "target", col("ts").alias("last_poll"), *_health_input_columns()
        ).withColumn("errors_total", lit(0)),
        new_errors.select("target", lit(1).alias("errors_total")),
    ]
    return (
        union_all(health_inputs)
        .groupBy("target")
        .agg(
            F.max("last_poll").alias("last_poll"),
            *(agg_fn(name).alias(name) for name, agg_fn in HEALTH_AGGREGATIONS.items()),
        )
        .select(
            "target", "last_poll", *_health_status_columns("last_poll"), "last_response"
        )
    )


def health_gauges() -> Column:
    """Return a map column from the five health metric names to their values in a health row."""
    gauges = {
        UP_METRIC: col("api_up"),
        STATUS_METRIC: col("http_status"),
        DURATION_METRIC: col("request_duration_s"),
        ERRORS_METRIC: col("errors_total"),
        LAST_FETCH_METRIC: coalesce(epoch_seconds("last_success"), lit(0)),
    }
    return map_from_arrays(
        lit(list(gauges)), array(*(value.cast("double") for value in gauges.values()))
    )


def build_poll_samples(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Convert polled weather and `compute_health_history` rows to metric samples, with the endpoint as `instance` label."""
    instance_label = create_map(lit("instance"), "target")
    weather = polls.select("target", "ts", inline(weather_samples()))
    health = history.select(
        "target", "ts", explode(health_gauges()).alias("metric", "value")
    )
    return (
        weather.withColumn("labels", map_concat("labels", instance_label))
        .unionByName(health.withColumn("labels", instance_label))
        .select(*SCHEMAS["metric_samples"].columns)
    )


def _health_input_columns() -> list[Column]:
    outcome = col("outcome")
    response = struct("ts", "http_status", "duration_s")
    return [
        (outcome == "error").cast("bigint").alias("errors_total"),
        when(outcome == "good", col("ts")).alias("last_success"),
        when(isnotnull("http_status"), response).alias("last_response"),
    ]


def _health_status_columns(last_poll_column: str) -> list[Column]:
    never_responded = isnull("last_response")
    return [
        equal_null("last_success", last_poll_column).cast("int").alias("api_up"),
        when(never_responded, 0)
        .otherwise(col("last_response.http_status"))
        .alias("http_status"),
        when(never_responded, 0.0)
        .otherwise(col("last_response.duration_s"))
        .alias("request_duration_s"),
        col("errors_total"),
        col("last_success"),
    ]
