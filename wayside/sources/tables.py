"""Read and append to the tables of a data folder, each stored as a Parquet file or folder `<name>.parquet`.

The target of a stream that maintains one of these tables can also be read as a data folder; see `LiveTableStore.offer`.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wayside.schemas import SCHEMAS, STORED_TABLES
from wayside.session import run_concurrently
from wayside.sources import paths
from wayside.sources.live import LiveTableStore
from wayside.sources.paths import has_table, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    store = LiveTableStore(spark, data_dir)
    if registration := store.offered():
        table, source_dir = registration
        if table.name == name:
            return store.read(table).select(*SCHEMAS[name].columns)
        return read_table(spark, source_dir, name)
    return spark.read.schema(SCHEMAS[name].ddl).parquet(table_path(data_dir, name))


def can_read(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `read_table` can find the table."""
    if registration := LiveTableStore(spark, data_dir).offered():
        table, source_dir = registration
        return table.name == name or can_read(spark, source_dir, name)
    return has_table(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, oldest to newest, then new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        paths.join_path(paths.escape_glob(data_dir), f"{{{name}.parquet}}")
    )


def append_tables(
    spark: SparkSession, data_dir: str, additions: Mapping[str, DataFrame]
) -> None:
    """Append rows to several tables, creating any that are missing. Existing files are not modified.

    All output is staged before it is moved into place, so a failed write appends nothing. Spark's append
    mode is unsuitable because it also commits files left behind by an earlier job that crashed.
    """
    staging_dir = paths.join_path(data_dir, "_staging", uuid.uuid4().hex)
    run_concurrently(
        spark,
        lambda name: additions[name].write.parquet(table_path(staging_dir, name)),
        additions,
    )
    moves = []
    for name in additions:
        staged_path, target_path = table_path(staging_dir, name), table_path(
            data_dir, name
        )
        if paths.exists(spark, target_path):
            part_files = (
                part
                for part in paths.list_names(spark, staged_path)
                if part.endswith(".parquet")
            )
            moves += [
                (paths.join_path(staged_path, part), paths.join_path(target_path, part))
                for part in part_files
            ]
        else:
            moves.append((staged_path, target_path))
    run_concurrently(spark, lambda move: paths.move(spark, *move), moves)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view for each stored table in the data folder, and drop the views of missing tables."""
    for name in STORED_TABLES:
        if can_read(spark, data_dir, name):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
