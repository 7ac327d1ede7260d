"""Parsing and validation for the seven CSV feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from wayside import schemas
from wayside.functions.parsing import parse_time
from wayside.functions.text import split_csv_fields, csv_unquote, translate
from wayside.functions.traffic import parse_route
from wayside.operators.joins import lookup_join, union_all
from wayside.sources.landing import LandingZone

# Alternative header names that suppliers use for the roads columns.
ROAD_HEADER_ALIASES = {
    "segment_id": ("segment", "segmentID", "seg_id"),
    "road_id": ("road", "roadID"),
    "from_lat": ("from_latitude",),
    "from_lon": ("from_longitude",),
    "to_lat": ("to_latitude",),
    "to_lon": ("to_longitude",),
    "length_m": ("length_meters", "length"),
    "speed_limit_kph": ("speed_limit",),
    "oneway": ("one_way",),
    "municipality": ("city", "muni"),
    "province": ("state", "prov"),
}


@dataclass(frozen=True)
class FeedSpec:
    """Parsing and validation rules for `<table>.csv` files.

    An unquoted empty field is always null. By default, a quoted empty field is an empty string in string
    columns and null in all others.

    Attributes:
        table: Name of the stored table that defines the columns, types and primary key.
        labels: Allowed non-null values for each categorical column.
        never_blank: Non-string columns in which a quoted empty field is a validation error.
        blank_is_null: Whether a quoted empty field is also null in string columns.
        aliases: Alternative header names. If set, columns are matched by name or alias instead of position.
    """

    table: str
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    never_blank: tuple[str, ...] = ()
    blank_is_null: bool = False
    aliases: Mapping[str, tuple[str, ...]] | None = None

    @property
    def schema(self) -> schemas.Schema:
        return schemas.STORED_TABLES[self.table]

    @property
    def file_name(self) -> str:
        return f"{self.table}.csv"


# Listed in load order.
FEEDS = {
    feed.table: feed
    for feed in (
        FeedSpec(
            "roads",
            {"road_type": schemas.ROAD_TYPES},
            blank_is_null=True,
            aliases=ROAD_HEADER_ALIASES,
        ),
        FeedSpec("truck_profiles"),
        FeedSpec("deliveries", {"priority": schemas.PRIORITIES}),
        FeedSpec("assignments", {"status": schemas.TRIP_STATUSES}, blank_is_null=True),
        FeedSpec("historical_speeds", never_blank=("timestamp",)),
        FeedSpec(
            "incidents", {"type": schemas.INCIDENT_TYPES}, never_blank=("timestamp",)
        ),
        FeedSpec(
            "weather",
            {"wx_condition": schemas.WEATHER_CONDITIONS},
            never_blank=("timestamp", "lat", "lon"),
        ),
    )
}

LINEAGE_COLUMNS = ["file_id", "drop_id", "record_no"]


def read_feed(landing: LandingZone, feed: FeedSpec) -> DataFrame:
    """Parse a feed's records into `LINEAGE_COLUMNS`, typed columns and a `faults` array of validation errors.

    Invalid input never raises. The header is included, as record 0, only if it is malformed.
    """
    columns = list(feed.schema.columns)
    records = landing.csv_records(feed.file_name).withColumn(
        "fields", split_csv_fields(col("record"))
    )
    aligned = (
        _map_fields_by_header(records, feed)
        if feed.aliases
        else _map_fields_by_position(records, feed)
    )
    text_fields = aligned.select(
        *LINEAGE_COLUMNS,
        "well_shaped",
        *(
            _field_text(get("fields", index), name, feed).alias(f"{name}_text")
            for index, name in enumerate(columns)
        ),
    )
    parsed = text_fields.withColumns(
        {
            name: _cast_field(col(f"{name}_text"), sql_type)
            for name, sql_type in feed.schema.columns.items()
        }
    )
    field_errors = array_compact(
        array(*(_validate_field(name, feed) for name in columns))
    )
    shape_error = _error_struct("", lit("shape"), lit(None).cast("string"))
    errors = when(col("well_shaped"), field_errors).otherwise(array(shape_error))
    return parsed.filter("record_no > 0 OR NOT well_shaped").select(
        *LINEAGE_COLUMNS, *columns, errors.alias("faults")
    )


def list_validation_errors(records_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per validation error, given the `read_feed` output for each table.

    Fields cannot be identified reliably in a malformed file, so it yields a single `shape` error at record 0.
    """
    errors = union_all(
        df.select(
            "file_id", "record_no", lit(table).alias("table_name"), inline("faults")
        )
        for table, df in records_by_table.items()
    )
    shape_errors = (
        errors.filter("fault = 'shape'")
        .withColumn("record_no", lit(0).cast("bigint"))
        .distinct()
    )
    field_errors = lookup_join(
        errors,
        shape_errors.select("file_id"),
        "file_id",
        spread_by="record_no",
        how="left_anti",
    )
    return shape_errors.unionByName(field_errors).select(
        "file_id", "record_no", "column_name", "table_name", "fault", "value"
    )


def has_validation_errors() -> Column:
    """Return a predicate for `read_feed` records with validation errors, which prevent their file from loading."""
    return size("faults") > 0


def _map_fields_by_position(records: DataFrame, feed: FeedSpec) -> DataFrame:
    has_valid_field_count = (col("record_no") == 0) | (
        array_size("fields") == len(feed.schema.columns)
    )
    return records.withColumn(
        "well_shaped", col("fields").isNotNull() & has_valid_field_count
    )


def _map_fields_by_header(records: DataFrame, feed: FeedSpec) -> DataFrame:
    """Reorder each record's fields to match the table schema, filling missing columns with null."""
    columns = list(feed.schema.columns)
    header_to_column = {
        header: name
        for name in columns
        for header in (name, *feed.aliases.get(name, ()))
    }
    names = transform(
        split_csv_fields(col("header")),
        lambda header: translate(csv_unquote(header), header_to_column),
    )
    known_names = array_compact("names")
    is_well_formed = (array_size("fields") == array_size("names")) & (
        known_names == array_distinct(known_names)
    )
    aligned_fields = transform(
        lit(columns), lambda name: get("fields", _index_of(col("names"), name))
    )
    return records.withColumn("names", names).withColumns(
        {"well_shaped": coalesce(is_well_formed, lit(False)), "fields": aligned_fields}
    )


def _index_of(values: Column, target: Column) -> Column:
    return array_position(values, target).cast("int") - 1


def _field_text(raw: Column, name: str, feed: FeedSpec) -> Column:
    """Unquote a raw field, converting empty values to null according to the feed's rules."""
    is_string = feed.schema.columns[name] == "string"
    preserve_empty = name in feed.never_blank or (is_string and not feed.blank_is_null)
    null_values = [""] if preserve_empty else ["", '""']
    return when(~raw.isin(null_values), csv_unquote(raw))


def _cast_field(text: Column, sql_type: str) -> Column:
    if sql_type == "timestamp":
        return parse_time(text)
    if sql_type == "array<string>":
        return parse_route(text)
    return text.try_cast(sql_type)


def _validate_field(name: str, feed: FeedSpec) -> Column:
    text = col(f"{name}_text")
    error_type = when(isnull(text), "null_key" if name in feed.schema.key else None)
    if name in feed.labels:
        error_type = error_type.when(~text.isin(*feed.labels[name]), "bad_label")
    error_type = error_type.when(isnull(name), "bad_value")
    return when(isnotnull(error_type), _error_struct(name, error_type, text))


def _error_struct(column_name: str, error_type: Column, value: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        error_type.alias("fault"),
        value.alias("value"),
    )
