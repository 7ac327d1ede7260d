"""Tables maintained by a stream. Each micro-batch writes one release with the rows it inserted or updated."""

import json
import operator
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, max_by, struct

from wayside.operators.joins import with_size_stats, union_all
from wayside.sources import paths
from wayside.sources.releases import Release, ReleaseTarget

BATCH_ID_COLUMN = "batch_id"
SEED_BATCH_ID = -1
PARTITION_COLUMN = "part"
OFFER_FILE = "_offer.json"

# Every 32nd release compacts the previous 31, every 1024th the previous 1023, and so on. A reader
# therefore opens only a few dozen folders, however long the stream has run.
MERGE_FACTOR = 32


@dataclass(frozen=True)
class LiveTable:
    """The definition of a table maintained by a stream. If `key` is set, batches are upserted on that key.

    `partition` is an SQL expression of type int. It partitions the table so that a batch only needs to read
    the partitions it touches.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition: str | None = None


class LiveTableStore:
    """The folder that stores the tables of one streaming job."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._target = ReleaseTarget(spark, path)
        self.path = self._target.path

    def offer(self, table: LiveTable, data_dir: str) -> None:
        """Expose this store to batch jobs as a data folder, serving `table` from here and the rest from `data_dir`."""
        if self.offered() is None:
            payload = json.dumps(
                {
                    "table": asdict(table),
                    "data_dir": paths.qualify_path(self._spark, data_dir),
                }
            )
            paths.write_text(
                self._spark, paths.join_path(self.path, OFFER_FILE), payload
            )

    def offered(self) -> tuple[LiveTable, str] | None:
        """Return the table and data folder registered by `offer`, or None if there are none."""
        path = paths.join_path(self.path, OFFER_FILE)
        if not paths.exists(self._spark, path):
            return None
        metadata = json.loads(paths.read_text(self._spark, path))
        return LiveTable(**metadata["table"]), metadata["data_dir"]

    def read(
        self,
        table: LiveTable,
        batch_ids: range | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or the state produced by `batch_ids` alone.

        `matching` filters the result with a null-safe semi join on all of its columns. These columns must be part
        of the table's key, if it has one, and must determine the partition.
        """
        return self.read_stamped(table, batch_ids, matching).drop(BATCH_ID_COLUMN)

    def read_stamped(
        self,
        table: LiveTable,
        batch_ids: range | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Like `read`, but include the `batch_id` that wrote each row."""
        if batch_ids is None:
            batch_ids = range(SEED_BATCH_ID, self._target.last_number())
        folders = {
            batch_id: paths.table_path(release.path, table.name)
            for batch_id in _covering_batches(batch_ids)
            if (release := self._target.release(release_number(batch_id)))
        }
        if not folders:
            return self._spark.createDataFrame(
                [], f"{table.columns}, {BATCH_ID_COLUMN} bigint"
            ).limit(0)
        incremental_folders = [
            folder
            for batch_id, folder in folders.items()
            if not _is_seed_or_compacted(batch_id)
        ]
        compacted_groups = [
            [folder]
            for batch_id, folder in folders.items()
            if _is_seed_or_compacted(batch_id)
        ]
        df = union_all(
            self._scan(table, group)
            for group in (incremental_folders, *compacted_groups)
            if group
        )
        if matching is not None:
            df = _filter_to_matching_rows(
                df, table, with_size_stats(matching.distinct())
            )
        df = df.drop(PARTITION_COLUMN)
        return df if len(folders) == 1 else _latest_per_key(df, table)

    def write(
        self, release: Release, table: LiveTable, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write a batch's rows to its release and return them read back from storage.

        Seed and compacted releases get a folder per partition. Others are only sorted, to avoid small files.
        """
        output_df = df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        if ids_to_compact := range(_first_compacted_batch(batch_id), batch_id):
            output_df = _latest_per_key(
                output_df.unionByName(self.read_stamped(table, ids_to_compact)), table
            )
        writer = output_df.write
        if table.partition:
            partitioned_df = output_df.withColumn(
                PARTITION_COLUMN, expr(table.partition)
            )
            partitioned_writer = partitioned_df.hint(
                "rebalance", PARTITION_COLUMN
            ).write.partitionBy(PARTITION_COLUMN)
            writer = (
                partitioned_writer
                if _is_seed_or_compacted(batch_id)
                else partitioned_df.sortWithinPartitions(PARTITION_COLUMN).write
            )
        folder = paths.table_path(release.path, table.name)
        writer.parquet(folder)
        return (
            self._scan(table, [folder])
            .filter(col(BATCH_ID_COLUMN) == batch_id)
            .drop(BATCH_ID_COLUMN, PARTITION_COLUMN)
        )

    def _scan(self, table: LiveTable, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(
            f"{table.columns}, {BATCH_ID_COLUMN} bigint, {PARTITION_COLUMN} int"
        ).parquet(*folders)


def release_number(batch_id: int) -> int:
    return batch_id - SEED_BATCH_ID


def _filter_to_matching_rows(
    df: DataFrame, table: LiveTable, keys_df: DataFrame
) -> DataFrame:
    if table.partition:
        partition_values = keys_df.agg(collect_set(expr(table.partition))).first()[0]
        df = df.filter(
            col(PARTITION_COLUMN).isin(partition_values) | isnull(PARTITION_COLUMN)
        )
    join_conditions = (
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
    )
    renamed_df = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    return df.join(renamed_df, reduce(operator.and_, join_conditions), "left_semi")


def _latest_per_key(df: DataFrame, table: LiveTable) -> DataFrame:
    if not table.key:
        return df
    value_columns = [name for name in df.columns if name not in table.key]
    latest_df = df.groupBy(*table.key).agg(
        max_by(struct(*value_columns), BATCH_ID_COLUMN).alias("_newest")
    )
    return latest_df.select(*table.key, "_newest.*").select(*df.columns)


def _is_seed_or_compacted(batch_id: int) -> bool:
    return batch_id == SEED_BATCH_ID or _first_compacted_batch(batch_id) < batch_id


def _first_compacted_batch(batch_id: int) -> int:
    """Return the id of the earliest batch included in this batch's release."""
    number, span = release_number(batch_id), 1
    while number and number % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return batch_id - span + 1


def _covering_batches(batch_ids: range) -> Iterator[int]:
    """Yield the minimal set of batch ids whose releases cover all of `batch_ids`."""
    batch_id = batch_ids.stop - 1
    while batch_id >= batch_ids.start:
        yield batch_id
        batch_id = _first_compacted_batch(batch_id) - 1
