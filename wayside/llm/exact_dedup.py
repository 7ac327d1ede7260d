"""Exact deduplication. A cuckoo-filter index finds duplicate digests, and only those documents' texts are compared."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    struct,
)

from wayside.llm.corpus import ascii_lower, filter_kept_rows, make_text_udf, text_hash
from wayside.llm.digest_index import DigestIndex
from wayside.operators.joins import lookup_join
from wayside.sources.scratch import checkpoint_as_table, self_cleaning

DigestFunction = Callable[[Column | str], Column]


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text after lowercasing A-Z. Null is treated as empty."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(content).digest() for content in lowercased], pa.binary()
        )

    return make_text_udf(compute_digests, "binary")(text)


@self_cleaning
def find_copies(docs: DataFrame, digest: DigestFunction = text_digest) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z, and select one to keep per group.

    Returns one row per input row: `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept`,
    `text_sha256` and `text_hash`. All digests are inserted into a `DigestIndex`. A document whose digest has no hit
    is unique and skips text comparison. The remaining candidates are bucketed by digest and compared by content, so
    hash collisions cannot cause false matches.

    Null text is treated as empty, and a null id sorts before all others. Duplicate rows each count towards
    `group_size`, and exactly one row per group is `kept`. Other columns are ignored, and empty input
    produces an empty result.
    """
    rows = docs.select("doc_id", "text")
    key_columns = [
        "doc_id",
        text_hash("text").alias("text_hash"),
        digest("text").alias("digest"),
    ]
    keys = checkpoint_as_table(rows.select(*key_columns))
    _, hits = DigestIndex.empty(docs.sparkSession).insert(keys)
    candidate_ids = checkpoint_as_table(
        lookup_join(keys, checkpoint_as_table(hits), "digest", "doc_id", "left_semi")
        .select(col("doc_id").alias("suspect_id"))
        .distinct()
    )
    is_candidate = col("doc_id").eqNullSafe(col("suspect_id"))
    unique_docs = keys.join(candidate_ids, is_candidate, "left_anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    candidates = rows.join(candidate_ids, is_candidate, "left_semi").select(
        *key_columns, ascii_lower("text").alias("content")
    )
    return unique_docs.unionByName(_deduplicate_by_content(candidates)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_copies` marks as `kept`, preserving all columns."""
    return filter_kept_rows(docs, find_copies(docs))


def _deduplicate_by_content(candidates: DataFrame) -> DataFrame:
    """Group candidates by content. Digests are salted to avoid skew, then pre-aggregated per salt and distinct text."""
    n_salts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = ["digest", "salt", "variant"]
    salted = (
        candidates.groupBy("doc_id", "text_hash", "digest", "content")
        .agg(count("*").alias("repeats"))
        .withColumn("salt", pmod(F.hash("doc_id", "text_hash"), lit(n_salts)))
        .withColumn(
            "variant",
            dense_rank().over(Window.partitionBy("digest", "salt").orderBy("content")),
        )
    )
    row_key = struct("doc_id", "text_hash")
    window = Window.partitionBy("digest", "content")
    groups = (
        salted.groupBy(*salted_key, "content")
        .agg(F.max(row_key).alias("best"), F.sum("repeats").alias("size"))
        .select(
            *salted_key,
            F.max("best").over(window).alias("best"),
            F.sum("size").over(window).alias("size")
        )
    )
    return (
        salted.join(groups, salted_key)
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            "doc_id",
            "text_hash",
            "digest",
            col("best.doc_id").alias("keep_id"),
            col("size").alias("group_size"),
            ((row_key == col("best")) & (col("repeat") == 1)).alias("kept"),
        )
    )
