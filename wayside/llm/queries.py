"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_join, col, crc32, lit, row_number, sha2, size

from wayside.llm.bpe import load_codec
from wayside.llm.corpus import read_corpus, configure_arrow_batch_size
from wayside.llm.exact_dedup import find_copies
from wayside.llm.extraction import extract_main_text
from wayside.llm.jaccard_join import jaccard_classes
from wayside.llm.licenses import scan_licenses
from wayside.llm.mixing import MixPlan, mix_sources
from wayside.llm.quality import train_quality
from wayside.llm.toxicity import ToxicityModel, train_toxicity
from wayside.llm.warc import write_archive
from wayside.operators.joins import repartition_small_scan
from wayside.sources.scratch import new_scratch_path

SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = [5, 2, 1]

# Folds held out from classifier training, as (modulus, remainder) of the CRC-32 of `doc_id` cast to string.
TOXICITY_TEST_FOLD = (3, 1)
QUALITY_TEST_FOLD = (4, 2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length."""
    pages = repartition_small_scan(_read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group. The largest id in each group is the one to keep."""
    return find_copies(_read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return _score_documents(
        spark,
        data_dir,
        toxicity_model(spark, data_dir).score("text"),
        TOXICITY_TEST_FOLD,
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_classes(_read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(_read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mix = build_standard_mix(_read_corpus_table(spark, data_dir, "documents"))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    labels = _training_labels(spark, data_dir, "quality", QUALITY_TEST_FOLD)
    model = train_quality(_read_corpus_table(spark, data_dir, "documents"), labels)
    return _score_documents(spark, data_dir, model.score("text"), QUALITY_TEST_FOLD)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in the new directory `output_dir`, then read back the record metadata."""
    archive = write_archive(
        _read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark),
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    round_trip = load_codec(vocabulary).round_trip("text").alias("coded")
    return (
        repartition_small_scan(_read_corpus_table(spark, data_dir, "documents"))
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the test fold."""
    labels = _training_labels(spark, data_dir, "toxic", TOXICITY_TEST_FOLD)
    return train_toxicity(_read_corpus_table(spark, data_dir, "documents"), labels)


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus in at most two epochs. Weights cycle through 5, 2, 1 in source name order."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(SOURCE_WEIGHTS)[source_index % len(SOURCE_WEIGHTS)])
    )
    return mix_sources(docs, weights, total_share=1.5, max_epochs=2)


def _read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_corpus(spark, data_dir, table_name)


def _in_fold(fold: tuple[int, int]) -> Column:
    modulus, remainder = fold
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _training_labels(
    spark: SparkSession, data_dir: str, label_column: str, test_fold: tuple[int, int]
) -> DataFrame:
    return (
        _read_corpus_table(spark, data_dir, "labels")
        .filter(~_in_fold(test_fold))
        .select("doc_id", col(label_column).alias("label"))
    )


def _score_documents(
    spark: SparkSession, data_dir: str, score: Column, test_fold: tuple[int, int]
) -> DataFrame:
    docs = repartition_small_scan(_read_corpus_table(spark, data_dir, "documents"))
    scored = docs.select(
        "doc_id", _in_fold(test_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))
