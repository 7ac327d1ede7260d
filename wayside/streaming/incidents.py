"""The live incident feed, which parses JSON Lines events from `*.jsonl` files and converts them to incidents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    shiftright,
    split,
    struct,
    unix_micros,
)

from wayside.functions.parsing import json_integer, json_string, parse_json, parse_time
from wayside.functions.traffic import incident_description, incident_id, midpoint
from wayside.operators.joins import lookup_join, union_all
from wayside.operators.keyed import first_per_key
from wayside.plans.traffic.analysis import (
    severity_distribution,
    top_incident_municipalities,
)
from wayside.plans.traffic.exploration import severe_incidents
from wayside.schemas import INCIDENT_TYPES, SCHEMAS
from wayside.sources.landing import CHUNK_BITS
from wayside.sources.live import BATCH_ID_COLUMN, SEED_BATCH_ID, LiveTable
from wayside.sources.scratch import checkpoint_as_table, new_scratch_path
from wayside.sources.tables import read_table, stream_table
from wayside.streaming.sink import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveTarget,
    StreamOptions,
)

log = logging.getLogger(__name__)

# Maps each event field to the parser for its required JSON type.
EVENT_FIELD_PARSERS = {
    "ts": json_string,
    "segment_id": json_string,
    "type": json_string,
    "severity": json_integer,
    "suffix": json_integer,
    "source": json_string,
}
SUFFIX_RANGE = (1000, 9999)

ARRIVAL_ORDER_COLUMNS = ["file_id", "line_no"]

# Partition by the date embedded in feed-format ids. All other ids go to partition 0, which no batch reads.
ID_DATE_PARTITION_EXPR = "coalesce(try_cast(regexp_extract(incident_id, '^INC-([0-9]{8})[0-9]{6}-') AS int), 0)"

INCIDENTS = LiveTable(
    "incidents", SCHEMAS["incidents"].ddl, partition=ID_DATE_PARTITION_EXPR
)
INCIDENT_EVENTS = LiveTable(
    "incident_events", f"file_id bigint, line_no int, {INCIDENTS.columns}"
)


def live_incident_enrichment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of all valid events, including duplicates, each enriched into an incident."""
    files = stream_table(spark, data_dir, "landing_files", options.files_per_batch)
    events = enrich_events(read_events(files), read_table(spark, data_dir, "roads"))
    return LiveTarget(spark, target).maintain(INCIDENT_EVENTS, events, options)


def live_incident_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain a table of the stored incidents plus streamed incidents with new ids, and return the streamed ones.

    Events are deduplicated by id, keeping the first to arrive regardless of event time. Ids are checked against the
    table rather than streaming state, so nothing expires and no state accumulates. A batch reads only the date
    partitions of its ids. Any batch job can use `target` as its data folder, even while the feed is running.
    """
    roads = read_table(spark, data_dir, "roads")
    if roads.isEmpty():
        raise ValueError(
            "The incident feed cannot place events without roads. Load the roads table first."
        )
    sink = LiveTarget(spark, target)
    sink.seed(INCIDENTS, read_table(spark, data_dir, "incidents"))
    sink.offer(INCIDENTS, data_dir)

    def insert_new_incidents(files: DataFrame, batch: Batch) -> None:
        input_files = _include_out_of_order_files(
            files,
            _with_part_file_metadata(read_table(spark, data_dir, "landing_files")),
        )
        deduped_df = checkpoint_as_table(
            first_per_key(
                enrich_events(read_events(input_files), roads),
                ["incident_id"],
                ARRIVAL_ORDER_COLUMNS,
            )
        )
        existing_df = batch.earlier(
            INCIDENTS, matching=deduped_df.select("incident_id")
        )
        inserted_df = batch.write(
            INCIDENTS,
            deduped_df.join(existing_df, "incident_id", "left_anti").drop(
                *ARRIVAL_ORDER_COLUMNS
            ),
        )
        log.info("Incidents added by batch %d: %d", batch.id, inserted_df.count())

    sink.run(
        _with_part_file_metadata(
            stream_table(spark, data_dir, "landing_files", options.files_per_batch)
        ),
        insert_new_incidents,
        options,
    )
    return (
        sink.read_stamped(INCIDENTS)
        .filter(col(BATCH_ID_COLUMN) != SEED_BATCH_ID)
        .drop(BATCH_ID_COLUMN)
    )


def live_incident_analytics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Run the incident feed, then the three standard incident reports over the stored and streamed incidents."""
    target = target or new_scratch_path(spark)
    live_incident_feed(spark, data_dir, target, options)
    reports = (
        (severe_incidents, "incident_id", "severity"),
        (top_incident_municipalities, "municipality", "total_incidents"),
        (severity_distribution, "severity", "incident_count"),
    )
    return union_all(
        report(spark, target).select(
            lit(report.__name__).alias("report"),
            col(label_column).cast("string").alias("label"),
            col(value_column).cast("bigint").alias("value"),
        )
        for report, label_column, value_column in reports
    )


def read_events(files: DataFrame) -> DataFrame:
    """Parse each line of the `*.jsonl` files into event fields. Fields that are missing or the wrong type are null."""
    event_schema = (
        f"struct<{', '.join(f'{name}: variant' for name in EVENT_FIELD_PARSERS)}>"
    )
    # Wrap in a generator so each line is parsed once. A plain column would be re-parsed by every downstream filter.
    event = inline(array(parse_json(col("line"), event_schema)))
    return (
        files.filter(col("file_name").endswith(".jsonl"))
        .select("file_id", posexplode(split("content", "\n")).alias("index", "line"))
        .repartition("file_id", shiftright("index", CHUNK_BITS))
        .select("file_id", (col("index") + 1).alias("line_no"), event)
        .select(
            *ARRIVAL_ORDER_COLUMNS,
            *(
                parse(col(name)).alias(name)
                for name, parse in EVENT_FIELD_PARSERS.items()
            ),
        )
        .withColumn("ts", parse_time(col("ts")))
    )


def enrich_events(events: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the incident id, segment midpoint and standard description to each event.

    Events are dropped unless they have a timestamp, a suffix in range, a known type and a known segment.
    """
    midpoints = roads.select(
        "segment_id",
        midpoint(col("from_lat"), col("to_lat")).alias("lat"),
        midpoint(col("from_lon"), col("to_lon")).alias("lon"),
    )
    is_valid = (
        isnotnull("ts")
        & col("suffix").between(*SUFFIX_RANGE)
        & col("type").isin(*INCIDENT_TYPES)
    )
    return lookup_join(
        events.filter(is_valid),
        midpoints,
        "segment_id",
        spread_by=struct(*ARRIVAL_ORDER_COLUMNS),
    ).select(
        *ARRIVAL_ORDER_COLUMNS,
        incident_id(col("ts"), col("suffix")).alias("incident_id"),
        col("ts").alias("timestamp"),
        "type",
        "severity",
        "lat",
        "lon",
        col("segment_id").alias("affected_segment_id"),
        incident_description(col("type")).alias("description"),
        "source",
    )


def _with_part_file_metadata(files: DataFrame) -> DataFrame:
    """Add the name and modification time of the Parquet part file that contains each landed file."""
    columns = {
        "part_name": col("_metadata.file_name"),
        "part_time": unix_micros("_metadata.file_modification_time"),
    }
    return files.withColumns(columns)


def _include_out_of_order_files(
    batch_files: DataFrame, all_files: DataFrame
) -> DataFrame:
    """Return the batch's files plus any files with lower ids that are still pending in newer part files.

    Spark processes part files by modification time, but events must be applied in `file_id` order. Processing a
    file early is safe because its events are deduplicated when its own batch runs.
    """
    max_file_id, latest_time, latest_part = batch_files.agg(
        F.max("file_id"), F.max("part_time"), max_by("part_name", "part_time")
    ).first()
    is_pending = (col("part_time") >= latest_time) & (col("part_name") != latest_part)
    return batch_files.unionByName(
        all_files.filter(is_pending & (col("file_id") < max_file_id))
    )
