"""Reference implementation that converts incident events to incident rows, line by line."""

import json
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force.feeds import parse_timestamp
from tests.brute_force.polls import require_type

# The standard description of each incident type.
INCIDENT_DESCRIPTIONS = {
    "accident": "Two-vehicle collision reported by motorists",
    "roadwork": "Maintenance crew working on lane resurfacing",
    "closure": "Temporary closure due to local event",
    "hazard": "Debris on road — caution",
}


def enrich_events(files: list[dict], roads: list[dict]) -> list[tuple]:
    """Return the valid events, enriched with road data, in arrival order."""
    roads_by_segment = {road["segment_id"]: road for road in roads}
    rows = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        lines = (
            file["content"].split("\n") if file["file_name"].endswith(".jsonl") else []
        )
        for line_number, line in enumerate(lines, 1):
            try:
                rows.append(
                    (
                        file["file_id"],
                        line_number,
                        *build_incident_row(
                            require_type(json.loads(line), dict), roads_by_segment
                        ),
                    )
                )
            except (ValueError, KeyError):
                continue
    return rows


def build_incident_row(event: dict, roads_by_segment: dict[str, dict]) -> tuple:
    event_time = parse_timestamp(require_type(event["ts"], str))
    road = roads_by_segment[event["segment_id"]]
    if require_type(event["suffix"], int) not in range(1000, 10_000):
        raise ValueError(event)
    return (
        f"INC-{event_time:%Y%m%d%H%M%S}-{event['suffix']}",
        event_time,
        event["type"],
        event["severity"] if type(event.get("severity")) is int else None,
        *(
            midpoint(road[f"from_{axis}"], road[f"to_{axis}"])
            for axis in ("lat", "lon")
        ),
        event["segment_id"],
        INCIDENT_DESCRIPTIONS[event["type"]],
        event.get("source"),
    )


def midpoint(start: Decimal | None, end: Decimal | None) -> Decimal | None:
    return (
        None
        if None in (start, end)
        else ((start + end) / 2).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    )


def get_new_incidents(
    files: list[dict], roads: list[dict], existing_rows: list[dict]
) -> list[tuple]:
    first_row_by_id = {row[2]: row[2:] for row in reversed(enrich_events(files, roads))}
    existing_ids = {row["incident_id"] for row in existing_rows}
    return [
        row
        for incident_id, row in first_row_by_id.items()
        if incident_id not in existing_ids
    ]
