"""Batch ingestion of CSV feeds into the stored tables.

Every loader takes the same arguments:

    data_dir  Directory of the base tables. A missing table is treated as empty. Input files are read from
              its `landing_files` table, or from the directory itself if that table does not exist.
    target    Directory to load into. A table's first load copies the base rows there. Later loads append
              only new keys, so loads are idempotent and a rerun completes an interrupted import.
              Concurrent imports into the same target are not supported.
    folder    Optional directory of CSV files to read instead.

Each run also publishes a `refused` table to the target, with the validation errors of every rejected file.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, posexplode, when

from wayside.operators.joins import lookup_join, with_size_stats, union_all
from wayside.operators.keyed import find_rows_to_insert
from wayside.session import run_concurrently
from wayside.sources import paths
from wayside.sources.feeds import (
    FEEDS,
    has_validation_errors,
    list_validation_errors,
    read_feed,
)
from wayside.sources.landing import LandingZone, open_landing
from wayside.sources.paths import has_table, table_path
from wayside.sources.releases import publish
from wayside.sources.scratch import checkpoint, new_scratch_path
from wayside.sources.tables import append_tables, empty_table, read_table


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load each file drop on an all-or-nothing basis and report the status per drop and table.

    A table is `skipped` if the drop has no file for it. If any file is `failed`, the drop's other files are
    `rolled_back`; otherwise they are `loaded`, with counts of `records` read and rows `added`.
    """
    paths.require_folder(spark, data_dir)
    landing = open_landing(spark, data_dir, folder)
    tables = _TargetTables(spark, data_dir, target or new_scratch_path(spark))
    records = _read_all_feeds(spark, landing)
    file_stats = checkpoint(
        union_all(
            df.select("drop_id", "file_id", has_validation_errors().alias("faulty"))
            for df in records.values()
        )
        .groupBy("drop_id", "file_id")
        .agg(count("*").alias("records"), F.max("faulty").alias("faulty"))
    )
    failed_drops = with_size_stats(
        file_stats.filter("faulty").select("drop_id").distinct()
    )

    def find_new_rows(table: str) -> DataFrame:
        valid = lookup_join(
            records[table].drop("faults"),
            failed_drops,
            "drop_id",
            spread_by="record_no",
            how="left_anti",
        )
        return tables.absent(table, valid, order=["drop_id", "file_id", "record_no"])

    new_rows = dict(zip(FEEDS, run_concurrently(spark, find_new_rows, FEEDS)))
    tables.insert(new_rows, refused=list_validation_errors(records))
    return _build_load_report(landing.files(), file_stats, failed_drops, new_rows)


def load_roads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new road segments, mapping columns by each file's header."""
    return load_table(spark, data_dir, "roads", target, folder)


def load_truck_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new truck profiles."""
    return load_table(spark, data_dir, "truck_profiles", target, folder)


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new deliveries, without checking that the referenced truck exists."""
    return load_table(spark, data_dir, "deliveries", target, folder)


def load_assignments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new planned trips, parsing each route into an array of segments."""
    return load_table(spark, data_dir, "assignments", target, folder)


def load_historical_speeds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new speed readings, keyed by segment and timestamp regardless of the timestamp's format."""
    return load_table(spark, data_dir, "historical_speeds", target, folder)


def load_incidents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new incidents. Descriptions may span multiple lines."""
    return load_table(spark, data_dir, "incidents", target, folder)


def load_weather(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Insert new weather observations, keyed by station and timestamp."""
    return load_table(spark, data_dir, "weather", target, folder)


def load_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load one table's files, accepting or rejecting each file as a whole, and return the inserted rows."""
    paths.require_folder(spark, data_dir)
    feed = FEEDS[table]
    tables = _TargetTables(spark, data_dir, target or new_scratch_path(spark))
    records = checkpoint(read_feed(open_landing(spark, data_dir, folder), feed))
    new_rows = tables.absent(
        table, _drop_rejected_files(records), order=["file_id", "record_no"]
    )
    tables.insert({table: new_rows}, refused=list_validation_errors({table: records}))
    return new_rows.select(*feed.schema.columns)


def feed_fault_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate all landed feeds without loading them, and list every error that would cause a file to be rejected.

    `fault` is `null_key`, `bad_label`, `bad_value` or `shape`, the last of which is reported once per file.
    """
    return list_validation_errors(
        _read_all_feeds(spark, open_landing(spark, data_dir, folder))
    )


def append_speed_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Append all records from valid speed files to the `speed_history` table and return that table.

    Not idempotent: records are not deduplicated, so each run appends them all again.
    """
    feed = FEEDS["historical_speeds"]
    records = checkpoint(read_feed(open_landing(spark, data_dir, folder), feed))
    valid = _drop_rejected_files(records).select(
        "file_id", "record_no", *feed.schema.columns
    )
    target = target or new_scratch_path(spark)
    append_tables(spark, target, {"speed_history": valid})
    return spark.read.schema(valid.schema).parquet(table_path(target, "speed_history"))


@dataclass(frozen=True)
class _TargetTables:
    """The target tables of an import, each seeded from `data_dir` on its first load."""

    spark: SparkSession
    data_dir: str
    target: str

    def absent(
        self, table: str, incoming: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        return checkpoint(
            find_rows_to_insert(
                incoming, self._stored(table), FEEDS[table].schema.key, order
            )
        )

    def insert(self, new_rows: Mapping[str, DataFrame], refused: DataFrame) -> None:
        to_append = {}
        for table, df in new_rows.items():
            to_append[table] = df.select(*FEEDS[table].schema.columns)
            if not has_table(self.spark, self.target, table):
                to_append[table] = self._stored(table).unionByName(to_append[table])
        writes = [
            partial(append_tables, self.spark, self.target, to_append),
            partial(publish, self.spark, self.target, {"refused": refused}),
        ]
        run_concurrently(self.spark, operator.call, writes)

    def _stored(self, table: str) -> DataFrame:
        for folder in (self.target, self.data_dir):
            if has_table(self.spark, folder, table):
                return read_table(self.spark, folder, table)
        return empty_table(self.spark, FEEDS[table].schema.ddl)


def _read_all_feeds(spark: SparkSession, landing: LandingZone) -> dict[str, DataFrame]:
    records = run_concurrently(
        spark, lambda feed: checkpoint(read_feed(landing, feed)), FEEDS.values()
    )
    return dict(zip(FEEDS, records))


def _drop_rejected_files(records: DataFrame) -> DataFrame:
    rejected_files = with_size_stats(
        records.filter(has_validation_errors()).select("file_id").distinct()
    )
    return lookup_join(
        records.drop("faults"),
        rejected_files,
        "file_id",
        spread_by="record_no",
        how="left_anti",
    )


def _build_load_report(
    files: DataFrame,
    file_stats: DataFrame,
    failed_drops: DataFrame,
    new_rows: Mapping[str, DataFrame],
) -> DataFrame:
    file_names = [feed.file_name for feed in FEEDS.values()]
    feed_files = files.filter(col("file_name").isin(file_names))
    drops = feed_files.select("drop_id").distinct()
    steps = drops.select(
        "drop_id", posexplode(lit(file_names)).alias("at", "file_name")
    )
    insert_counts = (
        union_all(df.select("drop_id", "file_id") for df in new_rows.values())
        .groupBy("drop_id", "file_id")
        .agg(count("*").alias("added"))
    )
    status = (
        when(col("file_id").isNull(), "skipped")
        .when(col("faulty"), "failed")
        .when(col("drop_failed"), "rolled_back")
        .otherwise("loaded")
    )
    return (
        steps.join(failed_drops.withColumn("drop_failed", lit(True)), "drop_id", "left")
        .join(feed_files, ["drop_id", "file_name"], "left")
        .join(file_stats, ["drop_id", "file_id"], "left")
        .join(insert_counts, ["drop_id", "file_id"], "left")
        .select(
            "drop_id",
            get(lit(list(FEEDS)), "at").alias("table_name"),
            (col("at") + 1).alias("step"),
            status.alias("status"),
            when(status == "loaded", col("records")).alias("records"),
            "added",
        )
        .fillna(0, ["records", "added"])
        .sortWithinPartitions("drop_id", "step")
    )
