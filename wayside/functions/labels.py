"""Column expressions for the `labels` map of a metric sample."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_entries,
    sort_array,
    transform,
    try_element_at,
)


def label(name: str) -> Column:
    """Return a label's value, or an empty string if the label is missing or null."""
    return coalesce(try_element_at("labels", lit(name)), lit(""))


def is_full_match(value: Column, pattern: str) -> Column:
    """Return true if the regular expression matches the entire label value."""
    return value.rlike(rf"\A(?:{pattern})\z")


def format_series_key(labels: Column | str = "labels") -> Column:
    """Build the key that identifies a series: comma-separated `name=value` pairs, sorted by name."""
    pairs = transform(
        sort_array(map_entries(labels)),
        lambda entry: concat(entry["key"], lit("="), coalesce(entry["value"], lit(""))),
    )
    return array_join(pairs, ",")
