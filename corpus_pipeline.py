"""Turn raw documents into training tokens: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wayside.llm.bpe import load_codec
from wayside.llm.corpus import null_to_empty, read_corpus, configure_arrow_batch_size
from wayside.llm.exact_dedup import drop_exact_duplicates
from wayside.llm.jaccard_join import drop_near_duplicates
from wayside.llm.queries import SCORE_THRESHOLD, build_standard_mix, toxicity_model
from wayside.llm.toxicity import drop_toxic
from wayside.operators.joins import repartition_small_scan
from wayside.sources.scratch import self_cleaning


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        repartition_small_scan(docs), toxicity_model(spark, sf_dir), SCORE_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Each document appears zero, one or two times."""
    return build_standard_mix(docs).resample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original text."""
    configure_arrow_batch_size(spark)
    encoded_df = repartition_small_scan(docs).withColumn(
        "coded", load_codec().round_trip("text")
    )
    n_tokens = size("coded.ids").cast("long").alias("n_tokens")
    round_trips = (col("coded.decoded") == null_to_empty("text")).alias("round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "coded.ids", round_trips
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each writes Parquet to the shared directory for the next to read."""

    @self_cleaning
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    result = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = run_stage(result, stage)
    return result
