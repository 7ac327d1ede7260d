"""Point operators based on each model's bounding box: crop, clip, colour and voxelise.

They accept any DataFrame with `model_id`, `vertex_id`, `x`, `y` and `z`, such as a point cloud or mesh vertices.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    negative,
    signum,
    struct,
    try_divide,
)

from wayside.functions.vectors import AXES, Vector
from wayside.operators.joins import lookup_join, with_size_stats

Triple = tuple[float, float, float]

COLOUR_COLUMNS = ("r", "g", "b")
VOXEL_SIZE = 0.99


@dataclass(frozen=True)
class ColourGradient:
    """A linear gradient from blue to red along an axis, with a constant `green` channel.

    `slack` is an epsilon added to the model's extent. A model with zero extent is blue with it, and half red without.
    """

    axis: str
    green: float
    slack: float = 0.0

    def colours(self) -> dict[str, Column]:
        """Return the `r`, `g` and `b` expressions. Requires the columns from `bounds`."""
        low = F.col(f"min_{self.axis}")
        high = F.col(f"max_{self.axis}")
        red = coalesce(
            try_divide(F.col(self.axis) - low, high - low + self.slack), lit(0.5)
        )
        return {"r": red, "g": lit(self.green), "b": 1 - red}

    def marks(self) -> dict[str, Column]:
        """Return the `is_lowest` and `is_highest` flags. Requires the columns from `extreme_id_aggregates`."""
        return {
            f"is_{end}": F.col("vertex_id") == F.col(f"{end}_{self.axis}")
            for end in ("lowest", "highest")
        }


# Colour gradients keyed by scheme name.
GRADIENTS = {
    "height": ColourGradient("z", green=0.3),
    "x_ramp": ColourGradient("x", green=0.2, slack=1e-9),
    "z_ramp": ColourGradient("z", green=0.0, slack=1e-9),
}


def bounds() -> list[Column]:
    """Return aggregates for a model's bounding box, `min_x` to `max_z`."""
    position = Vector.of()
    return [
        *position.map(F.min).aliased("min_{}"),
        *position.map(F.max).aliased("max_{}"),
    ]


def mean_position_aggregates() -> list[Column]:
    """Return aggregates `mean_x` to `mean_z`, clamped so rounding error cannot move the mean off a flat model."""
    return (
        Vector.of()
        .map(lambda col: least(greatest(avg(col), F.min(col)), F.max(col)))
        .aliased("mean_{}")
    )


def extreme_id_aggregates(axis: str) -> list[Column]:
    """Return aggregates for the vertex ids `lowest_<axis>` and `highest_<axis>`, breaking ties by lowest id."""
    return [
        min_by("vertex_id", struct(axis, "vertex_id")).alias(f"lowest_{axis}"),
        min_by("vertex_id", struct(negative(axis), "vertex_id")).alias(
            f"highest_{axis}"
        ),
    ]


def box_centre() -> Vector:
    return (Vector.of("min_{}") + Vector.of("max_{}")) / 2


def box_extent() -> Vector:
    return Vector.of("max_{}") - Vector.of("min_{}")


def join_model_attributes(
    points: DataFrame, models: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join points on `model_id` to a table with one row per model."""
    return lookup_join(
        points, with_size_stats(models), "model_id", spread_by="vertex_id", how=how
    )


def with_bounds(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Add the model's `bounds` and any additional per-model aggregates to each point."""
    return join_model_attributes(
        points, points.groupBy("model_id").agg(*bounds(), *aggregates)
    )


def compute_bounding_boxes(points: DataFrame, scale: float | None = None) -> DataFrame:
    """Compute each model's bounding box, optionally scaled about the mean of its points."""
    if scale is None:
        return points.groupBy("model_id").agg(*bounds())
    low = Vector.of("min_{}")
    high = Vector.of("max_{}")
    mean = Vector.of("mean_{}")
    return (
        points.groupBy("model_id")
        .agg(*bounds(), *mean_position_aggregates())
        .select(
            "model_id",
            *(mean + (low - mean) * scale).aliased("min_{}"),
            *(mean + (high - mean) * scale).aliased("max_{}"),
        )
    )


def is_inside_box() -> Column:
    """Return the predicate for `crop_to_boxes`: true if a point is inside its model's box or the box is null."""
    condition = " AND ".join(
        f"{axis} BETWEEN min_{axis} AND max_{axis}" for axis in AXES
    )
    return expr(f"(min_x IS NULL OR {condition}) IS TRUE")


def crop_to_boxes(points: DataFrame, model_boxes: DataFrame) -> DataFrame:
    """Filter to the points inside their model's box, bounds inclusive. Models without a box keep all points."""
    return (
        join_model_attributes(points, model_boxes, "left")
        .filter(is_inside_box())
        .select(*points.columns)
    )


def clip(
    points: DataFrame, plane_point: Triple | None = None, normal: Triple = (1, 0, 0)
) -> tuple[DataFrame, DataFrame]:
    """Clip points against a plane, which by default passes through the centre of each model's bounding box.

    Returns the points on or behind the plane, and one row per model with `kept_points`, `removed_points`
    and `intersects`, which is true only if the model has points strictly on both sides of the plane.
    `points` is evaluated for each result, so checkpoint it first if it is expensive to compute.
    """
    if not any(normal):
        raise ValueError("The plane's normal must not be zero.")
    df, origin = (
        (with_bounds(points), box_centre())
        if plane_point is None
        else (points, Vector.constant(*plane_point))
    )
    distance = (Vector.of() - origin).dot(Vector.constant(*normal))
    points_with_side = df.select(*points.columns, signum(distance).alias("side"))
    side = F.col("side")
    model_stats = points_with_side.groupBy("model_id").agg(
        count_if(side <= 0).alias("kept_points"),
        count_if(side > 0).alias("removed_points"),
        ((F.min(side) < 0) & (F.max(side) > 0)).alias("intersects"),
    )
    return points_with_side.filter(side <= 0).drop("side"), model_stats


def apply_gradient(
    points: DataFrame, gradient: ColourGradient, model_boxes: DataFrame
) -> DataFrame:
    """Colour points with a gradient across their model's bounding box, replacing any existing colours."""
    colours = gradient.colours()
    other_columns = [name for name in points.columns if name not in colours]
    return (
        join_model_attributes(points, model_boxes)
        .withColumns(colours)
        .select(*other_columns, *colours)
    )


def apply_gradients_and_flag_extremes(
    points: DataFrame,
    gradients: Mapping[str, ColourGradient],
    source: DataFrame | None = None,
) -> DataFrame:
    """Return one row per point and `scheme`, with its colours and flags for the extremes on the scheme's axis.

    If `points` is expensive to compute, pass a `source` with the same ids and positions to avoid evaluating it twice.
    """

    def build_scheme_struct(name: str) -> Column:
        columns = {
            "scheme": lit(name),
            **gradients[name].colours(),
            **gradients[name].marks(),
        }
        return struct(*(value.alias(column) for column, value in columns.items()))

    axes = sorted({gradient.axis for gradient in gradients.values()})
    extreme_ids = (
        aggregate for axis in axes for aggregate in extreme_id_aggregates(axis)
    )
    joined = join_model_attributes(
        points,
        (points if source is None else source)
        .groupBy("model_id")
        .agg(*bounds(), *extreme_ids),
    )
    other_columns = [name for name in points.columns if name not in COLOUR_COLUMNS]
    return joined.select(
        *other_columns, inline(array(*map(build_scheme_struct, gradients)))
    )


def build_voxel_grid(points: DataFrame, voxel_size: float = VOXEL_SIZE) -> DataFrame:
    """Return the occupied voxels `i`, `j`, `k` with their `point_count` and the mean of any colour columns.

    Each model's grid origin is half a voxel below its minimum coordinates.
    """
    if voxel_size <= 0:
        raise ValueError("The voxel size must be positive.")
    origin = Vector.of("min_{}").map(lambda minimum: minimum - voxel_size / 2)
    voxel_index = ((Vector.of() - origin) / voxel_size).map(floor)
    return (
        with_bounds(points)
        .groupBy(
            "model_id", *(index.alias(name) for name, index in zip("ijk", voxel_index))
        )
        .agg(
            count("*").alias("point_count"),
            *(
                avg(colour).alias(colour)
                for colour in COLOUR_COLUMNS
                if colour in points.columns
            ),
        )
    )
