"""Column expressions for routes, rain and incidents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from wayside.functions.parsing import parse_json_list, strip
from wayside.functions.text import translate
from wayside.functions.times import format_utc
from wayside.schemas import COORDINATE_TYPE

# The standard description of each incident type.
INCIDENT_DESCRIPTIONS = {
    "accident": "Two-vehicle collision reported by motorists",
    "roadwork": "Maintenance crew working on lane resurfacing",
    "closure": "Temporary closure due to local event",
    "hazard": "Debris on road — caution",
}


def parse_route(text: Column) -> Column:
    """Parse a JSON array or comma-separated list into an array of segment ids in driving order.

    Null or blank input returns an empty array. A JSON object or a malformed array returns null.
    """
    return (
        when(text.rlike(r"(?sU)\A\s*\[.*\]\s*\z"), parse_json_list(strip(text)))
        .when(text.rlike(r"(?sU)\A\s*\{.*\}\s*\z"), lit(None))
        .otherwise(
            regexp_extract_all(
                coalesce(text, lit("")), lit(r"(?U)[^,\s](?:[^,]*[^,\s])?"), 0
            )
        )
    )


def explode_distinct_segments(route: Column | str = "route_segments") -> Column:
    """Explode a route into one row per distinct `segment_id`."""
    return explode(array_distinct(route)).alias("segment_id")


def rain_condition(precipitation: Column) -> Column:
    """Return `Rainy` if precipitation is above 0, otherwise `Dry`, including when it is null."""
    return when(precipitation > 0, "Rainy").otherwise("Dry")


def midpoint(start: Column, end: Column) -> Column:
    """Return the mean of two coordinates to six decimal places, rounding half away from zero."""
    return ((start + end) / 2).cast(COORDINATE_TYPE)


def incident_id(ts: Column, suffix: Column) -> Column:
    """Build the id `INC-<UTC timestamp>-<suffix>`. The suffix distinguishes incidents within the same second."""
    return concat(
        lit("INC-"), format_utc(ts, "yyyyMMddHHmmss"), lit("-"), suffix.cast("string")
    )


def incident_description(incident_type: Column) -> Column:
    """Return the standard description for an incident type, or null if the type is unknown."""
    return translate(incident_type, INCIDENT_DESCRIPTIONS)
