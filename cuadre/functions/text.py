"""String expressions for the lists, paths and binary data that the ERP stores as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    base64,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching iterative, which avoids a stack overflow on long lists.
_ID_LIST_PATTERN = r"^\[\s*+(?:-?\d++\s*+(?:,\s*+-?\d++\s*+)*+)?\]\z"


def contains_ci(column: str, substring: str) -> Column:
    """Check whether the column contains `substring`. Case-insensitive but accent-sensitive."""
    return lower(column).contains(substring.lower())


def parse_id_list(column: str) -> Column:
    """Parse a string such as `[12, 34]` into an ID array, empty for null or malformed input."""
    validated = when(col(column).rlike(_ID_LIST_PATTERN), col(column)).otherwise("")
    return regexp_extract_all(validated, lit(r"-?\d+"), 0).try_cast("array<bigint>")


def format_id_list(ids: str) -> Column:
    """Serialize an ID array in the format that `parse_id_list` accepts."""
    return concat(lit("["), array_join(col(ids).cast("array<string>"), ", "), lit("]"))


def split_names(column: str) -> Column:
    """Split a comma-separated string into trimmed, non-empty values. Null gives an empty array."""
    parts = split(coalesce(column, lit("")), ",")
    return array_remove(transform(parts, lambda part: trim(part)), "")


def base_name(path: str = "path") -> Column:
    """Return the part of a path after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def encode_base64(content: str) -> Column:
    """Encode as standard, padded Base64 without the line breaks that Spark inserts by default."""
    return replace(base64(content), lit("\r\n"), lit(""))
