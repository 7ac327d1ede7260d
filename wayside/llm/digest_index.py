"""A distributed set of digests, stored as a table with one cuckoo filter per shard of the digest space."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
)

from wayside.llm.kernels.cuckoo import KEY_BYTES, CuckooFilter
from wayside.sources.scratch import checkpoint_as_table
from wayside.sources.tables import empty_table

SHARD_COLUMNS = "shard int, n_keys bigint, fingerprints binary, keys binary"
KEYS_PER_SHARD = 100_000
SHARDS_PER_PARTITION = 4

FilterOperation = Callable[[CuckooFilter, bytes], bool]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable, sharded index of SHA-256 digests. Inserts and deletes return a new index.

    Requests are DataFrames with a binary `digest` column; nulls are ignored. A task holds one shard and its
    requests in memory. A full filter doubles its capacity automatically, and the index is resharded before the
    average shard size would exceed `keys_per_shard`.
    """

    shards: DataFrame
    n_shards: int
    keys_per_shard: int = KEYS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, keys_per_shard: int = KEYS_PER_SHARD
    ) -> "DigestIndex":
        n_shards = SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(empty_table(spark, SHARD_COLUMNS), n_shards, keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        stored = spark.read.parquet(path)
        metadata = stored.select("n_shards", "keys_per_shard").first()
        return (
            cls(stored.drop("n_shards", "keys_per_shard"), *metadata)
            if metadata
            else cls.empty(spark)
        )

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        metadata = {
            "n_shards": lit(self.n_shards),
            "keys_per_shard": lit(self.keys_per_shard),
        }
        self.shards.withColumns(metadata).write.parquet(path)

    def count(self) -> int:
        return self.shards.agg(F.sum("n_keys")).first()[0] or 0

    def digests(self) -> DataFrame:
        """Return all digests in the index."""
        starts = sequence(lit(1), length("keys"), lit(KEY_BYTES))
        keys = transform(starts, lambda start: substring("keys", start, KEY_BYTES))
        return self.shards.filter(col("n_keys") > 0).select(
            explode(keys).alias("digest")
        )

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that are present in the index."""
        return _explode_hits(self._serve(digests, CuckooFilter.contains))

    def insert(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert digests and return the new index and the hits: digests already present or repeated in the input."""
        required_shards = -(-(self.count() + digests.count()) // self.keys_per_shard)
        index = (
            self
            if required_shards <= self.n_shards
            else self._resharded(2 * required_shards)
        )
        return index._changed(digests, CuckooFilter.insert)

    def delete(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Delete digests and return the new index and the digests that were present."""
        return self._changed(digests, CuckooFilter.delete)

    def _resharded(self, n_shards: int) -> "DigestIndex":
        new_index = DigestIndex(
            empty_table(self.shards.sparkSession, SHARD_COLUMNS),
            n_shards,
            self.keys_per_shard,
        )
        return new_index._changed(self.digests(), CuckooFilter.insert)[0]

    def _changed(
        self, digests: DataFrame, operation: FilterOperation
    ) -> tuple["DigestIndex", DataFrame]:
        results = checkpoint_as_table(self._serve(digests, operation))
        return DigestIndex(
            results.drop("hits"), self.n_shards, self.keys_per_shard
        ), _explode_hits(results)

    def _serve(self, digests: DataFrame, operation: FilterOperation) -> DataFrame:
        """Apply `operation` to each digest and return every shard's resulting state with its `hits`."""

        def process_shard(
            key: tuple[pa.Scalar], stored: pa.Table, shard_requests: pa.Table
        ) -> pa.Table:
            cuckoo_filter = CuckooFilter()
            if stored.num_rows:
                cuckoo_filter = CuckooFilter.from_bytes(
                    stored["fingerprints"][0].as_py(), stored["keys"][0].as_py()
                )
            hits = {
                digest
                for digest in shard_requests["digest"].to_pylist()
                if operation(cuckoo_filter, digest)
            }
            fingerprints, keys = cuckoo_filter.to_bytes()
            return pa.table(
                {
                    "shard": pa.array([key[0].as_py()], pa.int32()),
                    "n_keys": [len(keys) // KEY_BYTES],
                    "fingerprints": [fingerprints],
                    "keys": [keys],
                    "hits": pa.array([sorted(hits)], pa.list_(pa.binary())),
                }
            )

        requests = (
            digests.select("digest")
            .mapInArrow(_limit_to_two_per_digest, "digest binary")
            .withColumn("shard", pmod(F.hash("digest"), lit(self.n_shards)))
        )
        cogrouped = self.shards.groupBy("shard").cogroup(requests.groupBy("shard"))
        return cogrouped.applyInArrow(
            process_shard, f"{SHARD_COLUMNS}, hits array<binary>"
        )


def _limit_to_two_per_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Limit each digest to two rows per batch before the shuffle. Further copies would not change the result."""
    for batch in batches:
        digests, counts = batch["digest"].drop_null().value_counts().flatten()
        if pc.any(pc.not_equal(pc.binary_length(digests), KEY_BYTES)).as_py():
            raise ValueError(f"A digest must have {KEY_BYTES} bytes.")
        yield pa.record_batch(
            {
                "digest": pa.concat_arrays(
                    [digests, digests.filter(pc.greater(counts, 1))]
                )
            }
        )


def _explode_hits(results: DataFrame) -> DataFrame:
    return results.select(explode("hits").alias("digest"))
