"""Schemas and primary keys for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

COORDINATE_TYPE = "decimal(9,6)"

ROAD_TYPES = ("motorway", "trunk", "primary", "secondary", "residential")
INCIDENT_TYPES = ("accident", "roadwork", "closure", "hazard")
WEATHER_CONDITIONS = ("clear", "cloudy", "rain", "storm", "fog")
PRIORITIES = ("low", "normal", "high", "urgent")
TRIP_STATUSES = ("planned", "dispatched", "completed", "cancelled")


@dataclass(frozen=True)
class Schema:
    """A table's ordered columns, their Spark SQL types and its primary key."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


# Typed traffic tables with primary keys, listed in load order.
STORED_TABLES = {
    "roads": Schema(
        {
            "segment_id": "string",
            "road_id": "string",
            "from_lat": COORDINATE_TYPE,
            "from_lon": COORDINATE_TYPE,
            "to_lat": COORDINATE_TYPE,
            "to_lon": COORDINATE_TYPE,
            "length_m": "decimal(10,1)",
            "road_type": "string",
            "lanes": "int",
            "speed_limit_kph": "int",
            "oneway": "int",
            "municipality": "string",
            "province": "string",
        },
        key=("segment_id",),
    ),
    "truck_profiles": Schema(
        {
            "truck_id": "string",
            "max_weight_tons": "decimal(6,2)",
            "height_m": "decimal(5,2)",
            "width_m": "decimal(5,2)",
            "hazmat": "int",
        },
        key=("truck_id",),
    ),
    "deliveries": Schema(
        {
            "delivery_id": "string",
            "truck_id": "string",
            "scheduled_departure_utc": "timestamp",
            "scheduled_arrival_utc": "timestamp",
            "origin_name": "string",
            "origin_lat": COORDINATE_TYPE,
            "origin_lon": COORDINATE_TYPE,
            "destination_name": "string",
            "destination_lat": COORDINATE_TYPE,
            "destination_lon": COORDINATE_TYPE,
            "priority": "string",
            "commodity": "string",
            "per_km_cost_rand": "decimal(10,2)",
            "per_hour_cost_rand": "decimal(10,2)",
        },
        key=("delivery_id",),
    ),
    "assignments": Schema(
        {
            "assignment_id": "string",
            "delivery_id": "string",
            "planned_departure_utc": "timestamp",
            "planned_arrival_utc": "timestamp",
            "planned_distance_km": "decimal(8,1)",
            "planned_duration_min": "int",
            "route_segments": "array<string>",
            "status": "string",
            "reason": "string",
        },
        key=("assignment_id",),
    ),
    "historical_speeds": Schema(
        {
            "segment_id": "string",
            "timestamp": "timestamp",
            "avg_speed_kph": "decimal(6,1)",
            "pct_freeflow": "decimal(5,3)",
            "vehicle_count": "int",
            "interval_minutes": "int",
            "source": "string",
        },
        key=("segment_id", "timestamp"),
    ),
    "incidents": Schema(
        {
            "incident_id": "string",
            "timestamp": "timestamp",
            "type": "string",
            "severity": "int",
            "lat": COORDINATE_TYPE,
            "lon": COORDINATE_TYPE,
            "affected_segment_id": "string",
            "description": "string",
            "source": "string",
        },
        key=("incident_id",),
    ),
    "weather": Schema(
        {
            "station_id": "string",
            "timestamp": "timestamp",
            "lat": COORDINATE_TYPE,
            "lon": COORDINATE_TYPE,
            "temperature_c": "decimal(5,2)",
            "precip_mm_h": "decimal(6,2)",
            "wind_kph": "decimal(6,2)",
            "visibility_km": "decimal(6,2)",
            "wx_condition": "string",
            "nearest_segment_id": "string",
        },
        key=("station_id", "timestamp"),
    ),
}

RAW_TABLES = {
    "landing_files": Schema(
        {
            "file_id": "bigint",
            "drop_id": "bigint",
            "file_name": "string",
            "content": "string",
        },
        key=("file_id",),
    ),
    "api_polls": Schema(
        {
            "target": "string",
            "ts": "timestamp",
            "http_status": "int",
            "duration_s": "double",
            "body": "string",
        }
    ),
    "metric_samples": Schema(
        {
            "metric": "string",
            "labels": "map<string,string>",
            "ts": "timestamp",
            "value": "double",
        }
    ),
    "mesh_vertices": Schema(
        {
            "model_id": "string",
            "vertex_id": "bigint",
            "x": "double",
            "y": "double",
            "z": "double",
            "r": "double",
            "g": "double",
            "b": "double",
            "density": "double",
        },
        key=("model_id", "vertex_id"),
    ),
    "mesh_triangles": Schema(
        {
            "model_id": "string",
            "triangle_id": "bigint",
            "v0": "bigint",
            "v1": "bigint",
            "v2": "bigint",
        },
        key=("model_id", "triangle_id"),
    ),
}

SCHEMAS = STORED_TABLES | RAW_TABLES
