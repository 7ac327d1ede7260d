"""Per-group least-squares regression, computed from aggregate sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, struct, when
from pyspark.sql.types import IntegralType

from wayside.functions.numbers import WIDE_INTEGER_TYPE, mean
from wayside.operators.joins import lookup_join, with_size_stats

# Below this threshold, 1 minus the squared correlation of the predictors is only floating-point noise.
COLLINEARITY_TOLERANCE = 1e-14


def fit_plane(df: DataFrame, key: str, response: str, x1: str, x2: str) -> DataFrame:
    """Fit `response = intercept + first_slope * x1 + second_slope * x2` for each key.

    Returns the key, `observations`, the three coefficients and `rmse`. Rows missing any of the three values
    are dropped, and null keys form their own group. The last four columns are null if the fit is not
    unique. For decimal and integer columns the centred sums are exact, so a constant predictor is always
    detected.
    """

    def scaled_covariance(a: str, b: str) -> Column:
        left = _widen_integer(df, a)
        right = _widen_integer(df, b)
        return (count("*") * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    var_x1 = scaled_covariance(x1, x1)
    var_x2 = scaled_covariance(x2, x2)
    cov_x1_x2 = scaled_covariance(x1, x2)
    cov_x1_y = scaled_covariance(x1, response)
    cov_x2_y = scaled_covariance(x2, response)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    divisor = when(determinant > COLLINEARITY_TOLERANCE * var_x1 * var_x2, determinant)
    first_slope = (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / divisor
    second_slope = (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / divisor

    # Wrap the key in a struct to make the join null-safe: a struct containing a null is not itself null.
    complete_rows = df.dropna(subset=[response, x1, x2]).withColumn(
        "_group", struct(key)
    )
    coefficients = complete_rows.groupBy("_group").agg(
        (mean(response) - first_slope * mean(x1) - second_slope * mean(x2)).alias(
            "intercept"
        ),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
    )

    # Compute residuals in a second pass: deriving them from the sums causes catastrophic cancellation on a close fit.
    predicted = (
        col("intercept") + col("first_slope") * col(x1) + col("second_slope") * col(x2)
    )
    return (
        lookup_join(
            complete_rows,
            with_size_stats(coefficients),
            "_group",
            spread_by=struct(response, x1),
        )
        .groupBy(key)
        .agg(
            count("*").alias("observations"),
            *(
                F.max(name).alias(name)
                for name in ("intercept", "first_slope", "second_slope")
            ),
            sqrt(avg(F.pow(col(response) - predicted, 2))).alias("rmse"),
        )
    )


def _widen_integer(df: DataFrame, column: str) -> Column:
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    return col(column).cast(WIDE_INTEGER_TYPE) if is_integer else col(column)
