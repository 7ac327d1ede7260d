"""Atomic multi-table writes on plain Parquet folders.

A job writes its tables to a new folder under the target, called a release, and then publishes it by creating
a single marker file. Readers only see releases that have a marker. A job that fails midway therefore has no
effect, a rerun replaces the previous result atomically, and nothing is ever overwritten or deleted:

    <target>/00000001-3f2a9c1e/roads.parquet
    <target>/_published/00000001/3f2a9c1e

A release has the same layout as a data folder, so it can be the input of a downstream job. A target does not
support concurrent writers.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayside.session import run_concurrently
from wayside.sources import paths, scratch
from wayside.sources.paths import has_table, table_path

MARKER_FOLDER = "_published"


@dataclass(frozen=True)
class Release:
    """A folder of tables that are published atomically."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        return has_table(self.spark, self.path, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.path, name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it read back from storage, so that downstream steps do not recompute it."""
        path = table_path(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table and return only the appended rows, read back from storage."""
        path = table_path(self.path, name)
        existing_files = set(paths.list_names(self.spark, path))
        df.write.mode("append").parquet(path)
        new_files = sorted(set(paths.list_names(self.spark, path)) - existing_files)
        part_paths = (
            paths.join_path(path, file)
            for file in new_files
            if file.endswith(".parquet")
        )
        return self.spark.read.schema(df.schema).parquet(*part_paths)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


class ReleaseTarget:
    """A folder of releases. Defaults to a new scratch folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or scratch.new_scratch_path(spark))

    def release(self, number: int) -> Release | None:
        """Return the published release with this number, or None if there is none."""
        attempt_ids = paths.list_names(self.spark, self._marker_folder(number))
        return self._attempt(number, attempt_ids[0]) if attempt_ids else None

    def last_number(self) -> int:
        """Return the latest release number. Numbers are consecutive from 1, so a binary search avoids a listing."""
        upper = 1
        while self.release(upper):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda number: self.release(number) is None,
        )

    def latest(self, holding: str | None = None) -> Release | None:
        """Return the latest published release, or the latest that contains the table named by `holding`."""
        newest_first = map(self.release, range(self.last_number(), 0, -1))
        return next(
            (
                release
                for release in newest_first
                if holding is None or release.has(holding)
            ),
            None,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        release = self.latest(holding=name)
        if release is None:
            raise FileNotFoundError(
                f"No table {name} has been published in {self.path}"
            )
        return release.read(name)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Release]:
        """Yield a new release, by default with the next number, and publish it if the block exits without error."""
        number = self.last_number() + 1 if number is None else number
        attempt_id = uuid.uuid4().hex[:8]
        yield self._attempt(number, attempt_id)
        paths.create_marker(
            self.spark, paths.join_path(self._marker_folder(number), attempt_id)
        )

    def _marker_folder(self, number: int) -> str:
        return paths.join_path(self.path, MARKER_FOLDER, f"{number:08d}")

    def _attempt(self, number: int, attempt_id: str) -> Release:
        return Release(
            self.spark, paths.join_path(self.path, f"{number:08d}-{attempt_id}")
        )


def publish(
    spark: SparkSession, target: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish independent tables as one release and return them read back from storage."""
    with ReleaseTarget(spark, target).publish() as release:
        return release.write_all(tables)
