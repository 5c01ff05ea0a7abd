"""Column expressions for parsing references.

A reference is a ``struct<link, value>``: ``value`` is the id of a record in another table, and
``link`` is a URL that ends in ``/table/<table>/<id>``. Some references arrive as JSON strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from legible.functions.text import column, quoted

TABLE_MARKER = "/table/"

KEY_SQL = "CAST({field}.value AS STRING)"
"""SQL form of ``extract_reference_key``, for use on hundreds of columns in one expression."""

# Matches the source system's standard format with no escapes, which can skip JSON parsing.
_FAST_PATH_JSON_PATTERN = (
    r'\A\{"link": ?"[^"\\\x00-\x1F]*", ?"value": ?"([^"\\\x00-\x1F]*)"\}\z'
)


def extract_reference_key(field: str) -> Column:
    """Return the referenced id as a string, or null if the struct is null."""
    return expr(KEY_SQL.format(field=quoted(field)))


def extract_reference_link(field: str) -> Column:
    """Return the URL in a reference column, or null if the struct is null."""
    return col(f"{quoted(field)}.link")


def has_table_marker(link: Column) -> Column:
    """Return whether a link contains the ``/table/`` marker, or null if the link is null."""
    return link.contains(TABLE_MARKER)


def linked_table(link: Column) -> Column:
    """Return the path segment after a link's last ``/table/``, or null if the marker is absent."""
    suffix = substring_index(link, TABLE_MARKER, -1)
    return when(has_table_marker(link), substring_index(suffix, "/", 1))


def extract_json_reference_key(field: str) -> Column:
    """Return the id in a JSON-encoded reference, or null unless it is exactly one JSON object.

    Spark's parsers ignore anything after the first value. To reject trailing content, the string
    is wrapped in an array with its own hash appended as a sentinel. The sentinel parses as the
    second element only if nothing else follows the first value.
    """
    raw_json = column(field)
    sentinel = xxhash64(raw_json)

    def extract_key(parsed: Column) -> Column:
        value = try_variant_get(parsed, "$[0].value", "variant")
        # Variants preserve numeric precision, but not the order of object keys.
        is_nested = substring(to_json(value), 1, 1).isin("{", "[")
        key = when(is_nested, get_json_object(raw_json, "$.value")).otherwise(
            value.cast("string")
        )
        return when(try_variant_get(parsed, "$[1]", "bigint") == sentinel, key)

    wrapped_json = concat(
        lit("["), raw_json, lit(","), sentinel.cast("string"), lit("]")
    )
    fast_path_key = nullif(
        regexp_extract(raw_json, _FAST_PATH_JSON_PATTERN, 1), lit("")
    )
    return coalesce(
        fast_path_key, transform(array(try_parse_json(wrapped_json)), extract_key)[0]
    )
