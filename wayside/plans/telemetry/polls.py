"""Jobs that process logged weather API polls. Polls are deduplicated by target and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline

from wayside.functions.labels import label, format_series_key
from wayside.operators.health import compute_health_history, build_poll_samples
from wayside.operators.joins import repartition_small_scan
from wayside.sources.payloads import read_polls, stat_readings
from wayside.sources.releases import publish
from wayside.sources.scratch import checkpoint
from wayside.sources.tables import read_table


def poll_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's health after every poll.

    A poll with no response carries the previous status and duration forward. A response with no sols marks
    the endpoint as down but does not count as an error.
    """
    return compute_health_history(_load_polls(spark, data_dir))


def poll_stat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min and max temperature, wind speed and pressure per sol for each successful poll."""
    return _explode_readings(spark, data_dir, "sensors", stat_readings())


def poll_season_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season per sol for each successful poll. `hemisphere` holds the northern hemisphere's season."""
    return _explode_readings(spark, data_dir, "seasons")


def poll_wind_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind reading count per sol and compass direction for each successful poll."""
    return _explode_readings(spark, data_dir, "winds")


def backfill_poll_samples(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish weather and health metrics from all polls as a `metric_samples` table for dashboards.

    Each sample's `instance` label holds its endpoint. A rerun overwrites the table.
    """
    polls = checkpoint(
        _load_polls(spark, data_dir).drop("stats").dropDuplicates(["target", "ts"])
    )
    samples = build_poll_samples(polls, compute_health_history(polls, may_repeat=False))
    written = publish(spark, target, {"metric_samples": samples})["metric_samples"]
    return written.select(
        label("instance").alias("target"),
        "ts",
        "metric",
        format_series_key().alias("series"),
        "value",
    )


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_polls(
        repartition_small_scan(read_table(spark, data_dir, "api_polls"), "target", "ts")
    )


def _explode_readings(
    spark: SparkSession, data_dir: str, kind: str, listed: Column | None = None
) -> DataFrame:
    """Deduplicate polls and explode the column `kind`, or the array expression `listed` derived from it."""
    polls = (
        _load_polls(spark, data_dir)
        .select("target", "ts", kind)
        .dropDuplicates(["target", "ts"])
    )
    return polls.select("target", "ts", inline(kind if listed is None else listed))
