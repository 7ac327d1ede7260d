"""Indexed reads and writes of WARC web archives.

An archive is a folder of `.warc.gz` files plus an index table with each record's file, offset, length, URL and digest.
Readers filter the index and fetch only the selected byte ranges, sorted and coalesced into a few large reads.
Tasks open the files through Arrow, so the folder may be on HDFS, an object store or a shared mount.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wayside.llm.corpus import null_to_empty
from wayside.llm.kernels import records
from wayside.llm.kernels.records import RESPONSE, REVISIT, RecordLocation, WarcRecord
from wayside.llm.kernels.words import batch_slices
from wayside.operators.joins import lookup_join, with_size_stats, union_all
from wayside.sources import paths
from wayside.sources.scratch import checkpoint_as_table, scratch_scope

METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
INDEX_SCHEMA = pa.schema(
    [
        *METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*METADATA_FIELDS, ("payload", pa.binary())])

INDEX_FILE_NAME = "index.parquet"
WARC_SUFFIX = ".warc.gz"
INDEX_BATCH_SIZE = 10_000
DEFAULT_WARC_DATE = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Archive:
    """The URI of a folder of WARC files and the index of their records."""

    folder: str
    index: DataFrame

    def read(
        self,
        where: Column | str = "true",
        max_gap: int = 64 << 10,
        max_read: int = 8 << 20,
    ) -> DataFrame:
        """Read the records whose index entries match `where`, including their `payload`.

        The other columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and `payload_bytes`.
        A revisit record gets the payload of its response record, even if the filter excludes that response, or null
        if the response is not in the archive. Payloads are verified against their digests. Byte ranges up to
        `max_gap` bytes apart are coalesced into one read of at most `max_read` bytes.
        """
        selected = self.index.where(where)
        is_revisit = col("record_type") == REVISIT
        revisits = selected.where(is_revisit).drop("payload_bytes")
        responses = (
            self.index.where(~is_revisit)
            .join(
                revisits.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
            .groupBy("payload_digest")
            .agg(
                F.min(struct(*RecordLocation._fields)).alias("response"),
                F.max("payload_bytes").alias("payload_bytes"),
            )
        )
        resolved_revisits = lookup_join(
            revisits, with_size_stats(responses), "payload_digest", "offset", "left"
        )
        num_partitions = int(
            self.index.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            union_all([selected.where(~is_revisit), resolved_revisits])
            .repartitionByRange(num_partitions, "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(_read_entries, self.folder, max_gap, max_read),
                from_arrow_schema(RECORD_SCHEMA),
            )
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime = DEFAULT_WARC_DATE,
    max_file_bytes: int = 256 << 20,
    level: int = 4,
) -> Archive:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new folder and build its index.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response record and the others
    become revisit records. Null ids sort lowest, and rows tied for the largest id are all responses. A missing URL
    is written to the record as `about:blank`, but the index keeps the original value. Other columns are ignored,
    and empty input produces an empty archive.

    Each file is renamed to its content hash only once it is complete, and only indexed files belong to the
    archive, so failed or duplicate task attempts are safe.
    """
    spark = pages.sparkSession
    if paths.exists(spark, folder):
        raise FileExistsError(f"An archive needs a new folder: {folder}")
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        struct("page_id", "url"), payload, sha2(payload, 256)
    ).toDF("page", "payload", "hash")
    warc_date = f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, paths.to_uri(spark, folder), warc_date, max_file_bytes, level
    )
    with scratch_scope(spark):
        originals = checkpoint_as_table(
            hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("hash")
            .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
            .where(col("n_pages") > 1)
        )
        pages_to_write = hashed_pages.withColumn("original", col("page"))
        if not originals.isEmpty():
            pages_to_write = lookup_join(
                hashed_pages, originals, "hash", spread_by="page", how="left"
            )
            pages_to_write = pages_to_write.withColumn(
                "original", coalesce("original", "page")
            )
        entries = pages_to_write.select("page", "original", "payload").mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        )
        entries.write.parquet(paths.join_path(folder, INDEX_FILE_NAME))
    return open_archive(spark, folder)


def open_archive(spark: SparkSession, folder: str) -> Archive:
    """Open an archive written by `write_archive`."""
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        paths.join_path(folder, INDEX_FILE_NAME)
    )
    return Archive(paths.to_uri(spark, folder), index)


def index_archive(spark: SparkSession, folder: str) -> Archive:
    """Index the response and revisit records in a folder of external `.warc.gz` files, streaming each file once."""
    uri = paths.to_uri(spark, folder)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(folder)
    )
    file_names = listing.select(substring_index("path", "/", -1).alias("file"))
    entries = file_names.mapInArrow(
        partial(_scan_files, uri), from_arrow_schema(INDEX_SCHEMA)
    )
    return Archive(uri, checkpoint_as_table(entries))


def _write_files(
    uri: str,
    date: str,
    max_file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_row in rows:
        file_system.create_dir(folder)
        temp_path, content_hash, entries = (
            f"{folder}/_{uuid.uuid4().hex}.open",
            hashlib.sha1(),
            [],
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for row in chain([first_row], rows):
                entry, gzip_member = _serialize_page(**row, date=date, level=level)
                entries.append(
                    entry | {"offset": stream.tell(), "length": len(gzip_member)}
                )
                stream.write(gzip_member)
                content_hash.update(gzip_member)
                if stream.tell() >= max_file_bytes:
                    break
        file_name = content_hash.hexdigest() + WARC_SUFFIX
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield from _batch_index_entries(
            entry | {"file": file_name} for entry in entries
        )


def _serialize_page(
    page: dict, original: dict, payload: bytes, date: str, level: int
) -> tuple[dict, bytes]:
    """Return a page's index metadata and its serialized WARC record."""
    is_revisit = original["page_id"] != page["page_id"]
    digest = records.payload_digest(payload)
    entry = page | {
        "record_type": REVISIT if is_revisit else RESPONSE,
        "refers_to": original["page_id"] if is_revisit else None,
        "payload_digest": digest,
        "payload_bytes": len(payload),
    }
    return entry, records.pack_record(
        page, payload, digest, original if is_revisit else None, date, level
    )


def _scan_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with file_system.open_input_stream(
            f"{folder}/{file_name}", compression=None
        ) as stream:
            entries = (
                _extract_metadata(records.parse_record(content))
                | RecordLocation(file_name, offset, length)._asdict()
                for offset, length, content in records.iter_gzip_members(stream)
            )
            yield from _batch_index_entries(
                entry
                for entry in entries
                if entry["record_type"] in (RESPONSE, REVISIT)
            )


def _batch_index_entries(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, INDEX_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def _extract_metadata(record: WarcRecord) -> dict:
    return {
        "page_id": record.number("warc-page-id"),
        "url": record.headers.get("warc-target-uri"),
        "record_type": record.headers.get("warc-type"),
        "refers_to": record.number("warc-refers-to-page-id"),
        "payload_digest": record.digest,
        "payload_bytes": len(record.payload),
    }


def _read_entries(
    uri: str, max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records for sorted index entries, in batches of about `max_read` payload bytes."""
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for batch_slice in batch_slices(
            batch["payload_bytes"].fill_null(0).to_numpy(), max_read
        ):
            entries = batch[batch_slice].to_pylist()
            record_locations = [
                RecordLocation(entry["file"], entry["offset"], entry["length"])
                for entry in entries
            ]
            response_locations = [
                entry["response"] and RecordLocation(**entry["response"])
                for entry in entries
            ]
            reads = records.coalesce_ranges(
                [*record_locations, *filter(None, response_locations)],
                max_gap,
                max_read,
            )
            fetched = dict(_fetch_records(file_system, folder, reads))
            rows = map(
                _resolve_payload,
                entries,
                map(fetched.get, record_locations),
                map(fetched.get, response_locations),
            )
            yield pa.RecordBatch.from_pylist(list(rows), RECORD_SCHEMA)


def _fetch_records(
    file_system: FileSystem, folder: str, reads: list[list[RecordLocation]]
) -> Iterator[tuple[RecordLocation, WarcRecord]]:
    for file_name, file_reads in groupby(reads, lambda read: read[0].file):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for read in file_reads:
                start = read[0].offset
                content = file.read_at(read[-1].end - start, start)
                for location in read:
                    yield location, records.unpack_record(
                        content[location.offset - start : location.end - start]
                    )


def _resolve_payload(
    entry: dict, record: WarcRecord, response: WarcRecord | None
) -> dict:
    row = _extract_metadata(record) | {"url": entry["url"]}
    payload_record = response if row["record_type"] == REVISIT else record
    if payload_record is None:
        return row | {"payload_bytes": None}
    if (
        not records.payload_digest(payload_record.payload)
        == row["payload_digest"]
        == entry["payload_digest"]
    ):
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} does not match its digest."
        )
    return row | {
        "payload": payload_record.payload,
        "payload_bytes": len(payload_record.payload),
    }
