"""Streaming jobs that incrementally update gauges, health and rates from polls and samples.

Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_entries,
    map_from_entries,
    max_by,
)

from wayside.functions.labels import format_series_key
from wayside.functions.times import time_bucket
from wayside.operators import series
from wayside.operators.health import (
    health_gauges,
    compute_health_history,
    build_poll_samples,
    updated_health,
)
from wayside.operators.joins import lookup_join, repartition_small_scan, union_all
from wayside.operators.keyed import filter_to_range
from wayside.plans.telemetry.dashboards import WEATHER_PANELS, evaluate
from wayside.plans.telemetry.metrics import COUNTERS, DATABASE_JOB
from wayside.schemas import SCHEMAS
from wayside.sources.live import LiveTable
from wayside.sources.payloads import WEATHER_COLUMNS, read_polls, weather_samples
from wayside.sources.scratch import checkpoint, checkpoint_as_table
from wayside.sources.tables import read_table, stream_table
from wayside.streaming.sink import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveTarget,
    StreamOptions,
)

POLL_KEY = ["target", "ts"]
TARGET_PARTITION_EXPR = "pmod(hash(target), 64)"

POLL_ERRORS = LiveTable(
    "poll_errors",
    "target string, ts timestamp",
    partition="int(unix_seconds(ts) div 86400)",
)
POLL_OUTCOMES = LiveTable(
    "poll_outcomes",
    "target string, ts timestamp, http_status int, duration_s double, outcome string",
    partition=TARGET_PARTITION_EXPR,
)
POLL_SAMPLES = LiveTable(
    "metric_samples",
    f"{SCHEMAS['metric_samples'].ddl}, series string",
    key=("ts", "metric", "series"),
)
POLL_HEALTH = LiveTable(
    "poll_health",
    "target string, last_poll timestamp, api_up int, http_status int, request_duration_s double, errors_total bigint, "
    "last_success timestamp, last_response struct<ts: timestamp, http_status: int, duration_s: double>",
    key=("target",),
    partition=TARGET_PARTITION_EXPR,
)
POLL_GAUGES = LiveTable(
    "poll_gauges",
    "target string, metric string, series string, ts timestamp, value double",
    key=("target", "metric", "series"),
    partition=TARGET_PARTITION_EXPR,
)
LATEST_GAUGES = LiveTable(
    "latest_gauges",
    "metric string, series string, ts timestamp, value double",
    key=("metric", "series"),
)
TUPLE_COUNTS = LiveTable("tuple_counts", "series string, ts timestamp, value double")
TUPLE_RATES = LiveTable(
    "tuple_rates",
    "series string, eval_ts timestamp, rate double",
    key=("series", "eval_ts"),
)


def live_poll_health(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the current health of every polled endpoint.

    Only the error count is sensitive to duplicate polls. Failed polls are therefore stored in a table, which
    deduplicates them however late they arrive and avoids holding every poll in streaming state.
    """

    def update_health(raw_polls: DataFrame, batch: Batch) -> None:
        _update_health_tables(
            checkpoint(
                read_polls(repartition_small_scan(raw_polls)).drop(*WEATHER_COLUMNS)
            ),
            batch,
        )

    live = LiveTarget(spark, target)
    live.run(
        stream_table(spark, data_dir, "api_polls", options.files_per_batch),
        update_health,
        options,
    )
    return live.read(POLL_HEALTH).drop("last_response")


def live_poll_gauges(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the current value of every weather and health gauge for each endpoint.

    A weather gauge never expires: it retains its value when later polls fail or omit it.
    """

    def update_gauges(raw_polls: DataFrame, batch: Batch) -> None:
        polls = checkpoint(read_polls(repartition_small_scan(raw_polls)).drop("stats"))
        incoming = (
            polls.select("target", "ts", inline(weather_samples()))
            .groupBy("target", "metric", map_entries("labels").alias("labels"))
            .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
            .select(
                "target",
                "metric",
                format_series_key(map_from_entries("labels")).alias("series"),
                "ts",
                "value",
            )
        )
        existing = batch.earlier(POLL_GAUGES, polls.select("target")).selectExpr(
            *POLL_GAUGES.key, "ts AS known_ts"
        )
        updates = incoming.join(existing, list(POLL_GAUGES.key), "left").filter(
            "known_ts IS NULL OR known_ts < ts"
        )
        health = (
            _update_health_tables(polls, batch)
            .select(
                "target",
                col("last_poll").alias("ts"),
                explode(health_gauges()).alias("metric", "value"),
            )
            .withColumn("series", lit(""))
        )
        batch.write(POLL_GAUGES, union_all([updates.drop("known_ts"), health]))

    live = LiveTarget(spark, target)
    live.run(
        stream_table(spark, data_dir, "api_polls", options.files_per_batch),
        update_gauges,
        options,
    )
    return live.read(POLL_GAUGES).drop("ts")


def live_poll_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the history of weather and health samples, and return the weather panels over the full history.

    Dashboards can use `target` as their data directory, even while the stream is running. Endpoint health is
    computed incrementally from its stored state. An endpoint's outcomes are replayed only when a poll arrives
    late, to correct the subsequent samples.
    """

    def update_history(raw_polls: DataFrame, batch: Batch) -> None:
        polls = checkpoint(
            read_polls(repartition_small_scan(raw_polls, *POLL_KEY))
            .drop("stats")
            .dropDuplicates(POLL_KEY)
        )
        outcomes = batch.write(POLL_OUTCOMES, polls.drop(*WEATHER_COLUMNS))
        start_times = outcomes.groupBy("target").agg(F.min("ts").alias("since"))
        start_times = checkpoint_as_table(
            start_times.join(
                batch.earlier(POLL_HEALTH, start_times.select("target")),
                "target",
                "left",
            )
        )
        replayed = batch.earlier(
            POLL_OUTCOMES, start_times.filter("since <= last_poll").select("target")
        )
        health = compute_health_history(
            outcomes.unionByName(replayed),
            earlier=start_times.filter("since > last_poll"),
        )
        updates = lookup_join(
            health, start_times.select("target", "since"), "target", spread_by="ts"
        ).filter("ts >= since")
        batch.write(
            POLL_SAMPLES,
            build_poll_samples(polls, updates).withColumn(
                "series", format_series_key()
            ),
        )
        _update_health_tables(outcomes, batch)

    live = LiveTarget(spark, target)
    live.offer(POLL_SAMPLES, data_dir)
    live.run(
        stream_table(spark, data_dir, "api_polls", options.files_per_batch),
        update_history,
        options,
    )
    history = read_table(spark, live.path, "metric_samples")
    sparse = series.is_sparse(live.read(POLL_OUTCOMES), "target")
    return evaluate(
        history, WEATHER_PANELS, series.ALL_TIME, source="instance", sparse=sparse
    )


def live_latest_gauges(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the latest finite value of every series. A late sample never overwrites a newer one."""
    samples = stream_table(spark, data_dir, "metric_samples", options.files_per_batch)
    return LiveTarget(spark, target).maintain(
        LATEST_GAUGES, series.latest(series.to_points(samples)), options
    )


def live_tuple_rate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each database's rate of rows read over a sliding five-minute window.

    A late sample can reveal a counter reset between any two others, so samples cannot be discarded once
    their window is aggregated. They are stored in a table instead of streaming state, and each batch
    recomputes only the windows that contain its samples.
    """

    def update_rates(points: DataFrame, batch: Batch) -> None:
        new_points = batch.write(TUPLE_COUNTS, points)
        existing_points = filter_to_range(
            batch.earlier(TUPLE_COUNTS),
            new_points,
            ["ts"],
            margin=2 * series.RATE_WINDOW,
        )
        rates = series.rate(
            new_points.unionByName(
                _filter_to_nearby_slots(
                    existing_points, "ts", new_points, offsets=[-1, 0, 1]
                )
            )
        )
        updates = _filter_to_nearby_slots(rates, "eval_ts", new_points, offsets=[0, 1])
        batch.write(TUPLE_RATES, updates.withColumnRenamed("value", "rate"))

    samples = stream_table(spark, data_dir, "metric_samples", options.files_per_batch)
    counts = series.to_points(
        series.select(samples, [COUNTERS["tuple_rate"]], DATABASE_JOB)
    )
    live = LiveTarget(spark, target)
    live.run(counts.drop("metric"), update_rates, options)
    return live.read(TUPLE_RATES)


def _update_health_tables(polls: DataFrame, batch: Batch) -> DataFrame:
    """Record the batch's deduplicated errors, then upsert and return the health of its endpoints."""
    errors = polls.filter(col("outcome") == "error").select("target", "ts")
    existing_errors = batch.earlier(POLL_ERRORS, matching=errors)
    new_errors = batch.write(
        POLL_ERRORS, errors.distinct().join(existing_errors, POLL_KEY, "left_anti")
    )
    existing_health = batch.earlier(POLL_HEALTH, matching=polls.select("target"))
    return batch.write(POLL_HEALTH, updated_health(existing_health, polls, new_errors))


def _filter_to_nearby_slots(
    df: DataFrame, time_col: str, new_points: DataFrame, offsets: list[int]
) -> DataFrame:
    """Return rows whose time slot is at one of `offsets` from the slot of a new point in the same series.

    A slot is a time bucket of length `RATE_WINDOW`.
    """
    slots = new_points.select(
        "series", time_bucket("ts", series.RATE_WINDOW).alias("slot")
    ).distinct()
    nearby_slots = slots.select(
        "series",
        explode(array(*(col("slot") + offset for offset in offsets))).alias("slot"),
    )
    with_slot = df.withColumn("slot", time_bucket(time_col, series.RATE_WINDOW))
    return with_slot.join(nearby_slots, ["series", "slot"], "left_semi").drop("slot")
