"""Corpus table schemas and helpers shared by the text operators."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    xxhash64,
)

from wayside.llm.kernels.words import batch_slices
from wayside.sources.paths import table_path
from wayside.sources.scratch import checkpoint_as_table, scratch_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

CHUNK_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 6 MB, unless the session already sets a limit.

    With Spark's 64 MB default, the JVM and Python buffers use several hundred megabytes of off-heap memory per task.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    return translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows that have the same `doc_id` but different text."""
    return xxhash64(null_to_empty(text))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function over an Arrow array of texts as a UDF.

    `func` receives complete texts in chunks of about `chunk_bytes`, with nulls replaced by empty strings. Its
    memory usage therefore depends on the longest text rather than on Spark's batch size.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` each, with nulls replaced by empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk].fill_null("") for chunk in batch_slices(sizes, chunk_bytes))


def iter_sample_chunks(texts: list[bytes]) -> Iterator[pa.Array]:
    """Yield the texts from `collect_labelled_sample` as Arrow arrays of about `CHUNK_BYTES` each."""
    return (
        pa.array(texts[chunk], pa.string())
        for chunk in batch_slices([len(text) for text in texts], CHUNK_BYTES)
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> tuple[list[bytes], np.ndarray]:
    """Collect a training sample of complete UTF-8 texts and their labels, capped at `max_rows` and `max_bytes`.

    `labels` has `doc_id` and `label`. Sampling is stratified, with up to half of the rows per label so that a rare
    class is well represented, and hash-based so that it is deterministic. Labels other than 0 and 1 and rows with a
    null id are ignored. Texts are deduplicated, and a text gets label 1 if any of its rows has that label.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    negatives, positives = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    with scratch_scope(docs.sparkSession):
        candidates = checkpoint_as_table(
            docs.select("doc_id", null_to_empty("text").alias("text"))
            .join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumns(
                {"turn": xxhash64("text", lit(seed)), "bytes": octet_length("text")}
            )
        ).filter(col("bytes") <= max_bytes)
        sizes = (
            candidates.select("turn", "bytes").orderBy("turn").limit(max_rows).toArrow()
        )
        selected_keys = sizes["turn"].to_numpy()[
            sizes["bytes"].to_numpy().cumsum(dtype=np.int64) <= max_bytes
        ]
        sample = (
            candidates.filter(col("turn") <= int(selected_keys[-1]))
            if len(selected_keys)
            else candidates.limit(0)
        )
        rows = sorted(
            sample.select("turn", col("text").cast("binary"), "label").toLocalIterator()
        )
    return [bytes(row.text) for row in rows], np.array([row.label for row in rows], int)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` that are marked `kept` in `decisions`, preserving all columns.

    `decisions` has one row per row of `docs`, keyed by `doc_id` and `text_hash`. At most one row per key is kept.
    Only dropped or duplicated keys are joined, so `docs` is not shuffled as long as there are few of them.
    """
    flagged_keys = checkpoint_as_table(
        decisions.groupBy("doc_id", "text_hash")
        .agg(bool_or("kept").alias("stays"), count("*").alias("repeats"))
        .filter(~col("stays") | (col("repeats") > 1))
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged_keys["doc_id"]) & (
        text_hash(docs["text"]) == flagged_keys["text_hash"]
    )
    deduplicated = (
        docs.join(flagged_keys.filter("stays"), join_condition, "left_semi")
        .select(
            "doc_id", text_hash("text").alias("text_hash"), struct("*").alias("row")
        )
        .groupBy("doc_id", "text_hash")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return docs.join(flagged_keys, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )
