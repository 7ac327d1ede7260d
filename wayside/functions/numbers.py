"""Numeric expressions whose results do not depend on how rows are partitioned."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

# Wide enough for any bigint. Products of row counts can exceed 2^63, so they are computed as decimals.
WIDE_INTEGER_TYPE = "decimal(19,0)"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the whole bigint range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Return the mean of the non-null values. Unlike `avg`, this does not round decimals to a fixed scale."""
    return safe_divide(F.sum(column), F.count(column))


def partial_mean_aggregates(column: str) -> tuple[Column, Column]:
    """Return a column's sum and count, for pre-aggregating before a join. See `pooled_mean`."""
    return F.sum(column).alias(f"{column}_sum"), F.count(column).alias(
        f"{column}_count"
    )


def pooled_mean(column: str, repeats: str | None = None) -> Column:
    """Merge `partial_mean_aggregates` into an overall mean, optionally weighted by the `repeats` column.

    With `repeats`, this gives the mean over a many-to-many join without materializing the joined rows.
    """
    total = col(f"{column}_sum")
    count = col(f"{column}_count")
    if repeats:
        weight = col(repeats).cast(WIDE_INTEGER_TYPE)
        total, count = total * weight, count * weight
    return safe_divide(F.sum(total), F.sum(count))


def weighted_mean(column: str, weight_column: str) -> Column:
    """Return the weighted mean of the non-null values."""
    value = col(column)
    return safe_divide(
        F.sum(value * col(weight_column)),
        F.sum(when(value.isNotNull(), col(weight_column))),
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return safe_divide(100 * part, total)


def highest_threshold_reached(value: Column, thresholds: Sequence[int]) -> Column:
    """Return the highest positive threshold that the value meets, or 0 if it meets none or is null."""
    return greatest(
        lit(0), *(when(value >= threshold, threshold) for threshold in thresholds)
    )
