"""CSV parsing and small lookups for string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    try_element_at,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
CSV_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'
CSV_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'


def csv_records(content: Column) -> Column:
    """Split CSV content into records, without line endings. Quoted line breaks do not end a record."""
    return regexp_extract_all(content, lit(CSV_RECORD_PATTERN), 1)


def has_valid_quoting(record: Column) -> Column:
    """Return true if every field in the record is either fully quoted or contains no quotes."""
    return ~record.contains('"') | record.rlike(
        rf"\A(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+\z"
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes so `""` differs from an empty field. Null if quoting is invalid."""
    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quoting(record),
        regexp_extract_all(
            concat(record, lit(",")), lit(rf"({CSV_FIELD_PATTERN}),"), 1
        ),
    )


def csv_unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a well-formed field and unescape doubled quotes."""
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"("|\z)', "$1")
    ).otherwise(field)


def translate(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string in `mapping`, returning null if there is no match."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, text)
