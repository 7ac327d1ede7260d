"""Read landed text files as numbered records that can be processed in parallel.

Files arrive either as rows of the `landing_files` table or as physical files in a folder. Both kinds of
landing zone implement the same three methods, so loaders work with either.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    ltrim,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    url_decode,
    when,
)

from wayside.functions.text import csv_records, has_valid_quoting
from wayside.operators.joins import lookup_join, with_size_stats
from wayside.operators.running import id_block, with_running_aggregates
from wayside.sources import paths
from wayside.sources.scratch import checkpoint
from wayside.sources.tables import read_table

FILE_COLUMNS = ["file_id", "drop_id", "file_name"]

# Records are repartitioned in consecutive chunks of 2^10, so a large file is parsed by many tasks.
CHUNK_BITS = 10

# Spreadsheets prepend a BOM to their CSV exports. Spark's text reader already strips it from physical files.
BYTE_ORDER_MARK = "\ufeff"


class LandingZone(Protocol):
    """A source of landed files. Later files and drops have higher ids."""

    def files(self) -> DataFrame:
        """Return `file_id`, `drop_id` and `file_name` for every file, including empty ones."""

    def csv_records(self, file_name: str) -> DataFrame:
        """Return `file_id`, `drop_id`, `header`, `record_no` and `record` for files with exactly this name.

        Record 0 is the header row.
        """

    def keyword_lines(self, suffix: str, keywords: Sequence[str]) -> DataFrame:
        """Return `file_id`, `file_name`, `keyword`, `index` and `line` for lines that start with a keyword.

        Only files whose name ends in `suffix` are read. `index` is zero-based per file and keyword.
        """


def open_landing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> LandingZone:
    """Open `folder` if given, otherwise the landing table in `data_dir`, falling back to the files in `data_dir`."""
    paths.require_folder(spark, folder or data_dir)
    if folder is None and paths.has_table(spark, data_dir, "landing_files"):
        return LandingTable(read_table(spark, data_dir, "landing_files"))
    return LandingFolder(spark, folder or data_dir)


class LandingTable:
    """A landing zone backed by a table with one row per file and the full text in `content`."""

    def __init__(self, df: DataFrame):
        self._rows = df.withColumn("content", ltrim("content", lit(BYTE_ORDER_MARK)))

    def files(self) -> DataFrame:
        return self._rows.select(*FILE_COLUMNS)

    def csv_records(self, file_name: str) -> DataFrame:
        return (
            self._rows.filter((col("file_name") == file_name) & (col("content") != ""))
            .select("file_id", "drop_id", csv_records(col("content")).alias("records"))
            .withColumn("header", get("records", 0))
            .select(
                "file_id",
                "drop_id",
                "header",
                posexplode_outer("records").alias("record_no", "record"),
            )
            .withColumn("record_no", col("record_no").cast("bigint"))
            .repartition("file_id", shiftright("record_no", CHUNK_BITS))
        )

    def keyword_lines(self, suffix: str, keywords: Sequence[str]) -> DataFrame:
        matches = (
            regexp_extract_all("content", lit(_line_pattern(word)), 0)
            for word in keywords
        )
        lines_by_keyword = map_from_arrays(lit(list(keywords)), array(*matches))
        return (
            self._rows.filter(col("file_name").endswith(suffix))
            .select(
                "file_id",
                "file_name",
                explode(lines_by_keyword).alias("keyword", "lines"),
            )
            .select(
                "file_id",
                "file_name",
                "keyword",
                posexplode("lines").alias("index", "line"),
            )
            .withColumn("index", col("index").cast("bigint"))
            .repartition("file_id", shiftright("index", CHUNK_BITS))
        )


class LandingFolder:
    """A landing zone backed by the files directly inside a folder, treated as one drop and numbered in name order.

    Files are read in splits, so they can be arbitrarily large. Spark's CSV reader cannot split files whose
    quoted fields may contain line breaks, and it neither numbers records nor detects malformed quoting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)

    def files(self) -> DataFrame:
        return self._listing

    def csv_records(self, file_name: str) -> DataFrame:
        lines = self._lines(paths.escape_glob(file_name))
        if lines.filter(_count_quotes() % 2 == 1).isEmpty():
            records = lines.selectExpr(
                "file_id", "drop_id", "line_no AS record_no", "line AS record"
            )
        else:
            records = checkpoint(_assemble_multiline_records(lines))
        records = records.withColumn("record", _strip_carriage_return("record"))
        headers = with_size_stats(
            records.filter("record_no = 0").selectExpr("file_id", "record AS header")
        )
        return lookup_join(records, headers, "file_id", spread_by="record_no")

    def keyword_lines(self, suffix: str, keywords: Sequence[str]) -> DataFrame:
        line = col("line")
        keyword = coalesce(
            *(when(line.rlike(_line_pattern(word)), word) for word in keywords)
        )
        lines = self._lines(f"*{paths.escape_glob(suffix)}").withColumns(
            {"keyword": keyword, "seen": lit(1)}
        )
        return _running_sum(
            lines.dropna(subset="keyword"), ["file_id", "keyword"], "seen"
        ).select(
            "file_id", "file_name", "keyword", (col("seen") - 1).alias("index"), "line"
        )

    @cached_property
    def _listing(self) -> DataFrame:
        names = paths.list_names(self._spark, self._folder)
        rows = [(file_id, 0, name) for file_id, name in enumerate(names)]
        return with_size_stats(
            self._spark.createDataFrame(
                rows, "file_id bigint, drop_id bigint, file_name string"
            )
        )

    def _lines(self, name_glob: str) -> DataFrame:
        """Return each `line` of the matching files with a zero-based `line_no`, without shuffling to number them."""
        raw_df = self._spark.read.text(
            paths.escape_glob(self._folder), lineSep="\n", pathGlobFilter=name_glob
        )
        lines = checkpoint(
            raw_df.select(
                _decode_file_name(col("_metadata.file_name")).alias("file_name"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("serial"),
                col("value").alias("line"),
            )
        )
        # Generated ids are consecutive within a split, so one offset per split converts them to line numbers.
        lines_before = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        ) - col("lines")
        split_offsets = (
            lines.groupBy("file_name", "split")
            .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
            .select(
                "file_name",
                "split",
                (lines_before - col("first_serial")).alias("correction"),
            )
            .join(self._listing, "file_name")
        )
        joined_df = lookup_join(
            lines,
            with_size_stats(split_offsets),
            ["file_name", "split"],
            spread_by="serial",
        )
        return joined_df.selectExpr(
            *FILE_COLUMNS, "serial + correction AS line_no", "line"
        )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into CSV records. A line break ends a record unless an odd number of quotes precedes it in the file.

    An unbalanced quote would merge all lines up to the next quote into one row, so quoting is validated per line
    first. In an invalid file, each record is truncated to its first line, which still exposes the error.
    """
    quote_counts = checkpoint(
        _running_sum(lines.withColumn("quotes", _count_quotes()), ["file_id"], "quotes")
    )
    starts_record = (col("quotes") - _count_quotes()) % 2 == 0
    numbered_df = _running_sum(
        quote_counts.withColumn("opened", starts_record.cast("int")),
        ["file_id"],
        "opened",
    )

    prefix = when(~starts_record, '"')
    suffix = when(col("quotes") % 2 == 1, '"')
    all_lines_valid = bool_and(
        has_valid_quoting(concat_ws("", prefix, _strip_carriage_return("line"), suffix))
    )
    validity_df = quote_counts.groupBy("file_id").agg(
        (all_lines_valid & (F.max("quotes") % 2 == 0)).alias("is_sound")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return (
        lookup_join(
            numbered_df, with_size_stats(validity_df), "file_id", spread_by="line_no"
        )
        .filter(starts_record | col("is_sound"))
        .groupBy("file_id", "drop_id", (col("opened") - 1).alias("record_no"))
        .agg(array_join(sorted_lines["line"], "\n").alias("record"))
    )


def _strip_carriage_return(column: str) -> Column:
    return regexp_replace(column, r"\r\z", "")


def _count_quotes() -> Column:
    return regexp_count("line", lit('"'))


def _line_pattern(keyword: str) -> str:
    """Return a regex matching a whole line whose first token is `keyword`. Only a line feed ends a line."""
    return rf"(?md)^[^\S\n]*+{keyword}(?!\S).*+"


def _running_sum(lines: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return with_running_aggregates(
        lines, keys, [id_block("line_no")], ["line_no"], {column: F.sum}
    )


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a percent-encoded file name, preserving literal plus signs."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
