"""Insert-if-absent operators: existing rows are never overwritten, and incoming rows are deduplicated to the first per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from wayside.functions.times import to_micros
from wayside.operators.joins import with_size_stats
from wayside.sources.scratch import checkpoint


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Duplicates are aggregated before the shuffle, so hot keys cause no skew."""
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def find_rows_to_insert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each key that is not already in `existing`.

    Only existing keys within the range of the incoming keys are read, and those are semi-joined to the incoming
    keys before the anti join. A small batch therefore filters a huge table without shuffling it.
    """
    deduplicated = checkpoint(first_per_key(incoming, keys, order_by))
    incoming_keys = with_size_stats(deduplicated.select(*keys))
    existing_keys = filter_to_range(existing.select(*keys), incoming_keys, keys).join(
        incoming_keys, list(keys), "left_semi"
    )
    return deduplicated.join(existing_keys, list(keys), "left_anti").select(
        *incoming.columns
    )


def filter_to_range(
    history: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Filter `history` to the min/max range of `columns` in `incoming`, widening timestamp ranges by `margin`.

    The bounds are collected first so that they are pushed down to the scan as literals, enabling file skipping.
    """
    # Collect timestamps as epoch microseconds, since Python's datetime covers fewer years than Spark's timestamp.
    timestamp_columns = {
        name for name, sql_type in incoming.dtypes if sql_type == "timestamp"
    }
    values = [
        unix_micros(name) if name in timestamp_columns else col(name)
        for name in columns
    ]
    bounds = incoming.agg(
        *(array(F.min(value), F.max(value)) for value in values)
    ).first()
    for name, (low, high) in zip(columns, bounds):
        if name in timestamp_columns and low is not None:
            low, high = (
                timestamp_micros(lit(bound))
                for bound in (low - to_micros(margin), high + to_micros(margin))
            )
        history = history.filter(col(name).between(low, high))
    return history
