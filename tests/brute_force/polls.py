"""Reference implementation that parses and replays API polls sequentially."""

import json
from dataclasses import dataclass, field

# Metric names for the weather service.
METRIC_PREFIX = "mars_insight_"
SENSOR_METRICS = {
    "AT": "mars_insight_temp_celsius",
    "HWS": "mars_insight_wind_mps",
    "PRE": "mars_insight_pressure_pa",
}
SEASON_METRIC = "mars_insight_season_info"
WIND_METRIC = "mars_insight_wind_dir_counts"
STATS = ("av", "mn", "mx")


@dataclass
class ParsedPoll:
    outcome: str
    stats: list[tuple] = field(default_factory=list)
    seasons: list[tuple] = field(default_factory=list)
    winds: list[tuple] = field(default_factory=list)


def require_type(value, *types):
    if type(value) not in types:
        raise ValueError(value)
    return value


def number(value) -> float | None:
    return None if value is None else float(require_type(value, int, float, str))


def parse_poll(poll: dict) -> ParsedPoll:
    try:
        if poll["http_status"] != 200:
            return ParsedPoll("error")
        body = require_type(json.loads(require_type(poll["body"], str)), dict)
        if body.get("sol_keys") in (None, []):
            return ParsedPoll("idle")
        stringified_body = json.loads(poll["body"], parse_float=str, parse_int=str)
        parsed = ParsedPoll("good")
        for sol in {
            require_type(sol, str) for sol in require_type(body["sol_keys"], list)
        }:
            add_sol_block(
                parsed, sol, require_type(stringified_body.get(sol, {}), dict)
            )
        return parsed
    except ValueError:
        return ParsedPoll("error")


def add_sol_block(parsed: ParsedPoll, sol: str, block: dict) -> None:
    sensors = {
        metric: block[name]
        for name, metric in SENSOR_METRICS.items()
        if isinstance(block.get(name), dict)
    }
    readings = [
        (metric, sol, stat, number(sensor.get(stat)))
        for metric, sensor in sensors.items()
        for stat in STATS
    ]
    parsed.stats += [reading for reading in readings if None not in reading]
    parsed.seasons.append(
        (
            sol,
            *(block.get(name) or "unknown" for name in ("Season", "Northern_season")),
            1.0,
        )
    )

    histogram = require_type(block.get("WD"), dict, type(None)) or {}
    buckets = [
        require_type(histogram[name], dict)
        for name in histogram
        if name != "most_common"
    ]
    counts = [
        (
            bucket.get("compass_point"),
            bucket.get("compass_degrees"),
            number(bucket.get("ct")),
        )
        for bucket in buckets
    ]
    parsed.winds += {
        count[:2]: (sol, *count) for count in counts if None not in count
    }.values()


def deduplicate_and_sort(polls: list[dict]) -> list[dict]:
    polls_by_key = {(poll["target"], poll["ts"]): poll for poll in polls}
    return [polls_by_key[key] for key in sorted(polls_by_key)]


def extract_readings(polls: list[dict], kind: str) -> list[tuple]:
    return [
        (poll["target"], poll["ts"], *row)
        for poll in deduplicate_and_sort(polls)
        for row in getattr(parse_poll(poll), kind)
    ]


def build_health_history(polls: list[dict]) -> list[tuple]:
    classified = [
        {**poll, "outcome": parse_poll(poll).outcome}
        for poll in deduplicate_and_sort(polls)
    ]
    rows = []
    for poll in classified:
        history = [
            other
            for other in classified
            if other["target"] == poll["target"] and other["ts"] <= poll["ts"]
        ]
        responses = [
            (other["http_status"], other["duration_s"])
            for other in history
            if other["http_status"] is not None
        ]
        rows.append(
            (
                poll["target"],
                poll["ts"],
                int(poll["outcome"] == "good"),
                *(responses[-1] if responses else (0, 0.0)),
                sum(other["outcome"] == "error" for other in history),
                max(
                    (other["ts"] for other in history if other["outcome"] == "good"),
                    default=None,
                ),
            )
        )
    return rows


def current_health(polls: list[dict]) -> list[tuple]:
    return list({row[0]: row for row in build_health_history(polls)}.values())


def build_samples(polls: list[dict]) -> list[tuple]:
    """Return (target, timestamp, metric, labels, value) for every weather and health sample."""
    rows = [
        (*key, {"sol": sol, "stat": stat}, value)
        for *key, sol, stat, value in extract_readings(polls, "stats")
    ]
    for kind, metric, label_names in (
        ("seasons", SEASON_METRIC, ("sol", "season", "hemisphere")),
        ("winds", WIND_METRIC, ("sol", "dir", "deg")),
    ):
        rows += [
            (*row[:2], metric, dict(zip(label_names, row[2:])), row[-1])
            for row in extract_readings(polls, kind)
        ]
    health_metrics = (
        "api_up",
        "http_status",
        "request_duration_seconds",
        "errors_total",
        "last_fetch_unix",
    )
    for target, ts, *values, last_success in build_health_history(polls):
        for name, value in zip(
            health_metrics, [*values, last_success.timestamp() if last_success else 0]
        ):
            rows.append((target, ts, METRIC_PREFIX + name, {}, number(value)))
    return rows


def format_series_key(labels: dict[str, str]) -> str:
    return ",".join(f"{name}={labels[name]}" for name in sorted(labels))


def current_gauges(polls: list[dict]) -> list[tuple]:
    latest_values = {
        (target, metric, format_series_key(labels)): value
        for target, _, metric, labels, value in build_samples(polls)
    }
    return [(*key, value) for key, value in latest_values.items()]
