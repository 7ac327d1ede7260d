"""Strict parsers for raw string columns. Each returns null for malformed input and never raises."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    is_variant_null,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|[^"{}]++'
DUPLICATE_KEY_PREFIX = "\N{OBJECT REPLACEMENT CHARACTER}overridden"


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a `T` or space separator. Assume UTC if it has no offset."""
    with_offset = when(
        text.rlike(rf"\A{LOCAL_TIME_PATTERN}{UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def is_number(text: Column) -> Column:
    """Return true for a number in decimal or scientific notation. A cast would also accept `NaN`, `1d` or hex."""
    return text.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z")


def parse_number(text: Column) -> Column:
    """Parse a string as a double if it passes `is_number`."""
    return when(is_number(text), text).try_cast("double")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def parse_json(text: Column, sql_type: str) -> Column:
    """Parse exactly one JSON value as a variant and cast it to `sql_type`. Duplicate keys keep the last value."""

    def try_parse(candidate: Column) -> Column:
        return try_parse_json(_wrap_with_sentinel(candidate, text)).try_cast(
            "array<variant>"
        )

    is_well_formed = json_array_length(_wrap_with_sentinel(text, text)) == 2
    parsed = coalesce(
        try_parse(text), when(is_well_formed, try_parse(_rename_duplicate_keys(text)))
    )
    return bind_once(
        parsed,
        lambda values: _unwrap_single_value(values, json_string(get(values, 1)), text),
    ).try_cast(sql_type)


def parse_json_list(text: Column) -> Column:
    """Parse exactly one JSON array into strings. Nulls are preserved and other non-strings become JSON text."""
    wrapped = concat(lit("["), text, lit(',["'), _sentinel_hash(text), lit('"]]'))
    parsed = from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)
    return bind_once(
        parsed,
        lambda values: _unwrap_single_value(values, get(get(values, 1), 0), text),
    )


def with_unique_json_keys(text: Column) -> Column:
    """Give all but the last occurrence of a duplicate JSON key a unique name starting with `DUPLICATE_KEY_PREFIX`."""
    return when(isnull(try_parse_json(text)), _rename_duplicate_keys(text)).otherwise(
        text
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return get(transform(array(value), func), 0)


def json_string(value: Column) -> Column:
    """Extract a variant as a string if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a variant as an int if it is a JSON integer within range, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def is_json_null(value: Column) -> Column:
    """Return true if a field is missing or is JSON null."""
    return value.isNull() | is_variant_null(value)


def _wrap_with_sentinel(candidate: Column, text: Column) -> Column:
    """Wrap JSON in an array ending in a sentinel to detect trailing content, which Spark's parsers ignore."""
    return concat(lit("["), candidate, lit(',"'), _sentinel_hash(text), lit('"]'))


def _sentinel_hash(text: Column) -> Column:
    """Hash the input to get its sentinel. To forge it, the input would have to contain its own hash."""
    return xxhash64(text).cast("string")


def _unwrap_single_value(
    values: Column, parsed_sentinel: Column, text: Column
) -> Column:
    return when(
        (array_size(values) == 2) & (parsed_sentinel == _sentinel_hash(text)),
        get(values, 0),
    )


def _rename_duplicate_keys(text: Column) -> Column:
    """Rename duplicate keys, which a variant cannot hold. Slow, so only meant for the rare JSON that has them."""

    def scan_token(acc: Column, token: Column) -> Column:
        """Track open objects by token index, and record each key prefixed with its enclosing object's index."""
        stack, keys = acc["stack"], acc["names"]
        pushed = array_prepend(stack, size(keys))
        popped = F.slice(stack, 2, size(stack))
        key = get(json_object_keys(concat(lit("{"), token, lit("0}"))), 0)
        scoped_key = when(
            token.startswith('"'), concat(get(stack, 0).cast("string"), lit(" "), key)
        )
        return struct(
            when(token == "{", pushed)
            .when(token == "}", popped)
            .otherwise(stack)
            .alias("stack"),
            array_append(keys, scoped_key).alias("names"),
        )

    def rebuild_json(tokens: Column, keys: Column) -> Column:
        def rename_if_duplicate(token: Column, index: Column) -> Column:
            has_later_duplicate = array_contains(
                F.slice(keys, index + 2, size(keys)), get(keys, index)
            )
            return when(
                has_later_duplicate,
                format_string(f'"{DUPLICATE_KEY_PREFIX}%d":', index),
            ).otherwise(token)

        return array_join(transform(tokens, rename_if_duplicate), "")

    initial = struct(
        array().cast("array<int>").alias("stack"),
        array().cast("array<string>").alias("names"),
    )
    return bind_once(
        regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0),
        lambda tokens: aggregate(
            tokens, initial, scan_token, lambda acc: rebuild_json(tokens, acc["names"])
        ),
    )
