"""Parse Wavefront OBJ files into vertex and triangle rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    substring_index,
    try_subtract,
    when,
)

from wayside.functions.numbers import is_finite
from wayside.functions.parsing import parse_number
from wayside.functions.text import translate
from wayside.operators.joins import lookup_join
from wayside.sources.landing import LandingZone
from wayside.sources.scratch import checkpoint

OBJ_SUFFIX = ".obj"
ELEMENT_KINDS = {"v": "vertex", "f": "triangle", "vn": "normal"}


def read_obj_files(landing: LandingZone) -> tuple[DataFrame, DataFrame]:
    """Return the elements of all valid `*.obj` files, and the rejected files with the reason in `fault`.

    Each element has a `file_id`, a `kind` (`vertex`, `triangle` or `normal`), a zero-based `element_id` per kind
    and a `model_id` derived from the file name. A vertex has `x`, `y`, `z` and an optional colour `r`, `g`, `b`. A
    triangle has vertex indices `v0`, `v1`, `v2` and optional normal indices `n0`, `n1`, `n2`, all zero-based.
    Other lines are ignored, as are texture coordinates and the directions of normals.
    """
    is_vertex = col("keyword") == "v"
    is_triangle = (col("keyword") == "f") & (size("words") == 4)
    elements = checkpoint(
        landing.keyword_lines(OBJ_SUFFIX, list(ELEMENT_KINDS))
        .withColumn("words", regexp_extract_all("line", lit(r"\S+"), 0))
        .select(
            "file_id",
            translate(col("keyword"), ELEMENT_KINDS).alias("kind"),
            col("index").alias("element_id"),
            left("file_name", length("file_name") - len(OBJ_SUFFIX)).alias("model_id"),
            *(
                when(is_vertex, parse_number(get("words", i))).alias(name)
                for i, name in enumerate("xyzrgb", 1)
            ),
            *(
                when(is_triangle, _parse_vertex_index(i + 1)).alias(f"v{i}")
                for i in range(3)
            ),
            *(
                when(is_triangle, _parse_normal_index(i + 1)).alias(f"n{i}")
                for i in range(3)
            ),
        )
    )
    rejected = checkpoint(
        _find_rejected_files(
            landing.files().filter(col("file_name").endswith(OBJ_SUFFIX)), elements
        )
    )
    return (
        lookup_join(
            elements,
            rejected.select("file_id"),
            "file_id",
            spread_by="element_id",
            how="left_anti",
        ),
        rejected,
    )


def _parse_vertex_index(position: int) -> Column:
    """Parse the zero-based vertex index from a face token `a`, `a/b`, `a/b/c` or `a//c`, where `a` is one-based."""
    return try_subtract(
        substring_index(get("words", position), "/", 1).try_cast("bigint"), lit(1)
    )


def _parse_normal_index(position: int) -> Column:
    return (
        regexp_extract(get("words", position), r"\A[^/]*/[^/]*/(\+?\d+)\z", 1).try_cast(
            "bigint"
        )
        - 1
    )


def _find_rejected_files(files: DataFrame, elements: DataFrame) -> DataFrame:
    corner_columns = ("v0", "v1", "v2")
    file_stats = elements.groupBy("file_id").agg(
        count_if(col("kind") == "vertex").alias("vertices"),
        count_if(is_finite("x") & is_finite("y") & is_finite("z")).alias(
            "readable_vertices"
        ),
        count_if(col("kind") == "triangle").alias("faces"),
        count_if(isnotnull("v0") & isnotnull("v1") & isnotnull("v2")).alias(
            "readable_faces"
        ),
        F.min(least(*corner_columns)).alias("lowest_corner"),
        F.max(greatest(*corner_columns)).alias("highest_corner"),
    )
    reject_reason = (
        when(coalesce("vertices", lit(0)) == 0, "no_vertices")
        .when(col("readable_vertices") < col("vertices"), "bad_vertex")
        .when(col("readable_faces") < col("faces"), "bad_face")
        .when(
            (col("lowest_corner") < 0) | (col("highest_corner") >= col("vertices")),
            "corner_out_of_range",
        )
    )
    checked_df = files.join(file_stats, "file_id", "left").select(
        "file_id", "file_name", reject_reason.alias("fault")
    )
    return checked_df.filter(isnotnull("fault"))
