"""Strict parsing of JSON Lines whose fields are read as variants and may have any type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

# The variant types that a JSON number can have.
NUMBER_TYPE_PATTERN = "BIGINT|DOUBLE|DECIMAL.*"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_json(lines: DataFrame, record_schema: str) -> DataFrame:
    """Add a `json` column with the parsed object, or null unless the line is exactly one object.

    Spark stops parsing after the first value, so the line is wrapped in an array, where trailing
    content is an error. A line that closes that array itself is detected with a second array, in
    which a sentinel element must be reached. Using `inline` prevents the optimizer from
    duplicating the parse in every filter on its result.
    """
    # Without this, a duplicate key inside one field's value makes the whole line unparseable.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    leaves_array_open = json_array_length(concat(lit("["), "raw", lit(", 0]"))) == 2
    wrapped = concat(lit('{"records": ['), "raw", lit("]}"))
    schema = f"records array<{record_schema}>, broken string"
    parsed = lines.select(
        "*", inline(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )
    is_valid = col("broken").isNull() & (size("records") == 1) & leaves_array_open
    return parsed.select(
        *lines.columns, when(is_valid, get("records", 0)).alias("json")
    )


def json_value(value: Column, type_pattern: str, data_type: str) -> Column:
    """Cast the variant to `data_type` if its type matches `type_pattern`, else return null."""
    type_matches = schema_of_variant(value).rlike(f"^({type_pattern})$")
    return when(type_matches, try_variant_get(value, "$", data_type))


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is an integer, else null."""
    return json_value(value, "BIGINT", "long")


def json_text(value: Column) -> Column:
    """Return the variant's value if it is a non-empty string, else null."""
    return when(value.cast("string") != "", json_value(value, "STRING", "string"))
