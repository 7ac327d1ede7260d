"""Reference implementation of CSV feed ingestion, using a character-by-character parser."""

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import cached_property

MALFORMED_FILE_ERROR = (0, "", "shape", None)


@dataclass
class FeedSpec:
    """Schema and validation rules for a feed. The first `key_length` columns form the primary key."""

    ddl: str
    key_length: int = 1
    labels: dict[str, list[str]] = field(default_factory=dict)
    never_blank: tuple[str, ...] = ()
    blank_is_null: bool = False
    aliases: dict[str, str] | None = None

    @property
    def columns(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @cached_property
    def key(self) -> list[str]:
        return list(self.columns)[: self.key_length]


# Alternative header names for the columns of the roads feed.
ROAD_ALIASES = {
    "segment_id": "segment segmentID seg_id",
    "road_id": "road roadID",
    "from_lat": "from_latitude",
    "from_lon": "from_longitude",
    "to_lat": "to_latitude",
    "to_lon": "to_longitude",
    "length_m": "length_meters length",
    "speed_limit_kph": "speed_limit",
    "oneway": "one_way",
    "municipality": "city muni",
    "province": "state prov",
}

FEEDS = {
    "roads": FeedSpec(
        "segment_id string, road_id string, from_lat decimal(9,6), from_lon decimal(9,6), to_lat decimal(9,6), "
        "to_lon decimal(9,6), length_m decimal(10,1), road_type string, lanes int, speed_limit_kph int, oneway int, "
        "municipality string, province string",
        labels={
            "road_type": ["motorway", "trunk", "primary", "secondary", "residential"]
        },
        blank_is_null=True,
        aliases={
            alias: name
            for name, aliases in ROAD_ALIASES.items()
            for alias in aliases.split()
        },
    ),
    "truck_profiles": FeedSpec(
        "truck_id string, max_weight_tons decimal(6,2), height_m decimal(5,2), width_m decimal(5,2), hazmat int"
    ),
    "deliveries": FeedSpec(
        "delivery_id string, truck_id string, scheduled_departure_utc timestamp, scheduled_arrival_utc timestamp, "
        "origin_name string, origin_lat decimal(9,6), origin_lon decimal(9,6), destination_name string, "
        "destination_lat decimal(9,6), destination_lon decimal(9,6), priority string, commodity string, "
        "per_km_cost_rand decimal(10,2), per_hour_cost_rand decimal(10,2)",
        labels={"priority": ["low", "normal", "high", "urgent"]},
    ),
    "assignments": FeedSpec(
        "assignment_id string, delivery_id string, planned_departure_utc timestamp, planned_arrival_utc timestamp, "
        "planned_distance_km decimal(8,1), planned_duration_min int, route_segments array<string>, status string, "
        "reason string",
        labels={"status": ["planned", "dispatched", "completed", "cancelled"]},
        blank_is_null=True,
    ),
    "historical_speeds": FeedSpec(
        "segment_id string, timestamp timestamp, avg_speed_kph decimal(6,1), pct_freeflow decimal(5,3), "
        "vehicle_count int, interval_minutes int, source string",
        key_length=2,
        never_blank=("timestamp",),
    ),
    "incidents": FeedSpec(
        "incident_id string, timestamp timestamp, type string, severity int, lat decimal(9,6), lon decimal(9,6), "
        "affected_segment_id string, description string, source string",
        labels={"type": ["accident", "roadwork", "closure", "hazard"]},
        never_blank=("timestamp",),
    ),
    "weather": FeedSpec(
        "station_id string, timestamp timestamp, lat decimal(9,6), lon decimal(9,6), temperature_c decimal(5,2), "
        "precip_mm_h decimal(6,2), wind_kph decimal(6,2), visibility_km decimal(6,2), wx_condition string, "
        "nearest_segment_id string",
        key_length=2,
        labels={"wx_condition": ["clear", "cloudy", "rain", "storm", "fog"]},
        never_blank=("timestamp", "lat", "lon"),
    ),
}


def parse_csv_records(content: str) -> list[list[str | None]]:
    """Parse CSV text into records. Unquoted empty fields become None; malformed quoting raises ValueError."""
    records = []
    fields = []
    text = None
    state = "start"
    for token in re.findall(r"\r\n|.", content, re.DOTALL):
        if state == "quoted":
            text, state = (text, "closed") if token == '"' else (text + token, "quoted")
        elif token in (",", "\n", "\r\n"):
            fields.append(text)
            text, state = None, "start"
            if token != ",":
                records.append(fields)
                fields = []
        elif token == '"' and state != "plain":
            text = "" if state == "start" else text + '"'
            state = "quoted"
        elif token == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            text, state = (text or "") + token, "plain"
    if state == "quoted":
        raise ValueError("open quote")
    return records + [[*fields, text]] if fields or text is not None else records


def parse_timestamp(text: str) -> datetime:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\S*", text):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def parse_route(text: str | None) -> list[str | None]:
    text = (text or "").strip()
    if text[:1] + text[-1:] == "{}":
        raise ValueError(text)
    if text[:1] + text[-1:] == "[]":
        return [
            item if item is None or isinstance(item, str) else json.dumps(item)
            for item in json.loads(text)
        ]
    return list(filter(None, map(str.strip, text.split(","))))


def parse_value(text: str | None, sql_type: str):
    if sql_type == "array<string>":
        return parse_route(text)
    if text is None or sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_timestamp(text)
    if sql_type == "int":
        value, low, high = int(text), -(2**31) - 1, 2**31
    else:
        precision, scale = map(int, re.findall(r"\d+", sql_type))
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP) + 0
        high = 10 ** (precision - scale)
        low = -high
    if not low < value < high:
        raise ValueError(text)
    return value


def parse_file(content: str, feed: FeedSpec) -> tuple[list[tuple], list[tuple]]:
    """Parse a feed file and return its typed rows and validation errors."""
    columns = feed.columns
    try:
        header, *records = parse_csv_records(content) or [[]]
    except ValueError:
        return [], [MALFORMED_FILE_ERROR]
    names = list(columns)
    if feed.aliases:
        names = [feed.aliases.get(header_name, header_name) for header_name in header]
    if any(names.count(name) > 1 for name in columns) or any(
        len(record) != len(names) for record in records
    ):
        return [], [MALFORMED_FILE_ERROR]

    rows, errors = [], []
    for row_number, record in enumerate(records, 1):
        raw_values, row = dict(zip(names, record)), []
        for name, sql_type in columns.items():
            text = raw_values.get(name)
            if (
                text == ""
                and name not in feed.never_blank
                and (feed.blank_is_null or sql_type != "string")
            ):
                text = None
            if text is None and name in feed.key:
                errors.append((row_number, name, "null_key", None))
            if text is not None and text not in feed.labels.get(name, [text]):
                errors.append((row_number, name, "bad_label", text))
            try:
                row.append(parse_value(text, sql_type))
            except (ValueError, InvalidOperation):
                errors.append((row_number, name, "bad_value", text))
        rows.append(tuple(row))
    return rows, errors


def get_table_files(files: list[dict], table: str) -> list[dict]:
    return sorted(
        (file for file in files if file["file_name"] == f"{table}.csv"),
        key=lambda file: file["file_id"],
    )


def insert(rows: list[tuple], table: str, existing_keys: set[tuple]) -> list[tuple]:
    """Return rows whose primary key (the leading columns) is new, adding each key to `existing_keys` in place."""
    inserted_rows = []
    for row in rows:
        key = row[: len(FEEDS[table].key)]
        if key not in existing_keys:
            existing_keys.add(key)
            inserted_rows.append(row)
    return inserted_rows


def get_primary_keys(rows: list[dict], table: str) -> set[tuple]:
    return {tuple(row[name] for name in FEEDS[table].key) for row in rows}


def load(files: list[dict], table: str, existing_rows: list[dict]) -> list[tuple]:
    existing_keys = get_primary_keys(existing_rows, table)
    inserted_rows = []
    for file in get_table_files(files, table):
        rows, errors = parse_file(file["content"], FEEDS[table])
        inserted_rows += [] if errors else insert(rows, table, existing_keys)
    return inserted_rows


def build_error_report(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], row_number, column, table, error_type, value)
        for table, feed in FEEDS.items()
        for file in get_table_files(files, table)
        for row_number, column, error_type, value in parse_file(file["content"], feed)[
            1
        ]
    ]


def load_all_feeds(
    files: list[dict], existing_rows: dict[str, list[dict]]
) -> list[tuple]:
    existing_keys = {
        table: get_primary_keys(existing_rows[table], table) for table in FEEDS
    }
    batches = {}
    for table, feed in FEEDS.items():
        for file in get_table_files(files, table):
            batches.setdefault(file["drop_id"], {})[table] = parse_file(
                file["content"], feed
            )
    outcomes = []
    for drop_id, batch in sorted(batches.items()):
        for step, table in enumerate(FEEDS, 1):
            if table not in batch:
                outcome = "skipped", 0, 0
            elif any(errors for _, errors in batch.values()):
                outcome = "failed" if batch[table][1] else "rolled_back", 0, 0
            else:
                outcome = (
                    "loaded",
                    len(batch[table][0]),
                    len(insert(batch[table][0], table, existing_keys[table])),
                )
            outcomes.append((drop_id, table, step, *outcome))
    return outcomes
