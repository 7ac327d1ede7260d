"""Export DataFrames as named, spreadsheet-compatible CSV sheets."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wayside.session import run_concurrently
from wayside.sources import paths

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(
    spark: SparkSession, folder: str, sheets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each sheet to `<folder>/<name>/*.csv` and return the sheets read back from storage.

    Nulls are written as empty fields and empty strings as quoted empty fields. All sheets are staged before any
    is moved into place. Existing sheets with the same names are archived under `_superseded`.
    """
    run_id = uuid.uuid4().hex
    staging_dir = paths.join_path(folder, "_staging", run_id)
    run_concurrently(
        spark,
        lambda name: sheets[name]
        .write.options(**CSV_OPTIONS)
        .csv(paths.join_path(staging_dir, name)),
        sheets,
    )
    for name in sheets:
        if paths.exists(spark, paths.join_path(folder, name)):
            paths.move(
                spark,
                paths.join_path(folder, name),
                paths.join_path(folder, "_superseded", run_id, name),
            )
        paths.move(
            spark, paths.join_path(staging_dir, name), paths.join_path(folder, name)
        )
    # Spark only distinguishes quoted from unquoted empty fields if `nullValue` is a non-empty sentinel.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue=run_id
    )
    return {
        name: reader.schema(df.schema).csv(paths.join_path(folder, name))
        for name, df in sheets.items()
    }
