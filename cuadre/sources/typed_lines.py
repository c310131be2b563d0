"""Vectorized parsing of ERP export lines in which every field has its declared type."""

from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.sources import schemas

_UNSET_PATTERN = 'null|false|""'
_HEX_PATTERN = "[0-9a-fA-F]"
# A Unicode escape sequence. Unpaired surrogates do not match.
_UNICODE_ESCAPE_PATTERN = rf"\\u(?:[0-9a-cefA-CEF]{_HEX_PATTERN}|[dD][0-7]|[dD][89abAB]{_HEX_PATTERN}{{2}}\\u[dD][c-fC-F]){_HEX_PATTERN}{{2}}"
_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|{_UNICODE_ESCAPE_PATTERN})*"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,30})(?:\.\d{1,30})?(?:[eE][+-]?\d\d?)?"
_SCALAR_PATTERN = f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null"
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DATE_PATTERN = rf'"[1-9]\d(?:\d\d-(?:{_MONTH_DAY_PATTERN})|(?:0[48]|[2468][048]|[13579][26])-02-29)"'


def parse_well_typed_lines(
    lines: DataFrame,
    fields: Sequence[StructField],
    label_columns: Mapping[str, str],
    key_column: str,
) -> DataFrame:
    """Parse `(raw, place)` rows into typed columns, setting `raw` to null on success.

    A line is parsed only if `key_column` is set and every field is unset or matches its type
    exactly. Fields may appear in any order, and undeclared fields are allowed if they hold a
    scalar or a list of scalars. `label_columns` maps each field that is exported as `[id, label]`
    to the column for its label.
    """
    record_schema = StructType(
        [*fields, *(StructField(n, schemas.TEXT) for n in label_columns.values())]
    )
    arrow_schema = to_arrow_schema(record_schema)
    read_schema = pa.schema(
        f.with_type(pa.string()) if f.type == pa.date32() else f for f in arrow_schema
    )
    pattern = _line_pattern(fields, label_columns)
    replacements = _build_regex_replacements(record_schema, label_columns)

    def parse_json(json_lines: pa.Array) -> pa.Table:
        for regex, replacement in replacements:
            json_lines = pc.replace_substring_regex(json_lines, regex, replacement)
        block = b"\n".join(json_lines.to_pylist())
        read_options = json.ReadOptions(use_threads=False, block_size=len(block) + 1)
        parse_options = json.ParseOptions(
            explicit_schema=read_schema, unexpected_field_behavior="ignore"
        )
        try:
            return json.read_json(
                pa.BufferReader(block), read_options, parse_options
            ).cast(arrow_schema)
        except pa.ArrowInvalid:
            # Arrow rejects the whole batch if any line has a duplicate key.
            return pa.table(
                [pa.nulls(len(json_lines), f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_well_typed = pc.and_(
                batch["is_text"], pc.match_substring_regex(batch["raw"], pattern)
            )
            records = parse_json(pc.if_else(is_well_typed, batch["raw"], b"{}"))
            unparsed_lines = pc.if_else(
                pc.is_null(records[key_column]), batch["raw"], None
            )
            records_with_position = records.append_column("place", batch["place"])
            yield from records_with_position.append_column(
                "raw", unparsed_lines
            ).to_batches()

    output_schema = StructType(
        [*record_schema, lines.schema["place"], StructField("raw", BinaryType())]
    )
    return (
        lines.select(
            col("raw").cast("binary"), "place", is_valid_utf8("raw").alias("is_text")
        )
        .mapInArrow(parse_batches, output_schema)
        .withColumn("raw", col("raw").cast("string"))
    )


def _line_pattern(
    fields: Sequence[StructField], label_columns: Mapping[str, str]
) -> str:
    member_patterns = []
    for field in fields:
        value_pattern = _value_pattern(field.dataType)
        if field.name in label_columns:
            value_pattern = (
                rf"\[ *{value_pattern} *, *(?:{_STRING_PATTERN}|{_UNSET_PATTERN}) *\]"
            )
        member_patterns.append(
            f'"{field.name}" *: *(?:{value_pattern}|{_UNSET_PATTERN})'
        )
    undeclared_key = _word_pattern_excluding(
        {*(field.name for field in fields), *label_columns.values()}
    )
    member_patterns.append(
        f'"{undeclared_key}" *: *(?:{_SCALAR_PATTERN}|{_list_pattern(_SCALAR_PATTERN)})'
    )
    return f"^ *{_list_pattern('|'.join(member_patterns), '{}')} *$"


def _value_pattern(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return _STRING_PATTERN
        case BooleanType():
            return "true"
        case LongType():
            return _integer_pattern(18)
        case IntegerType():
            return _integer_pattern(9)
        case DecimalType(precision=precision, scale=scale):
            return rf"{_integer_pattern(precision - scale)}(?:\.\d{{1,{scale}}})?"
        case DateType():
            return _DATE_PATTERN
        case schemas.IDS:
            return _list_pattern(f"{_integer_pattern(18)}|null")
    raise TypeError(f"exports hold no values of the type {data_type.simpleString()}")


def _build_regex_replacements(
    record_schema: StructType, label_columns: Mapping[str, str]
) -> list[tuple[str, str]]:
    """Build replacements that split `[id, label]` pairs into two fields and nullify unset values.

    No pattern can match inside a JSON string, where a quote after a letter would end the string.
    """
    pair_replacements = [
        (
            rf'("{name}" *:) *\[ *(-?\d+) *, *({_STRING_PATTERN}|{_UNSET_PATTERN}) *\]',
            rf'\1\2,"{label}":\3',
        )
        for name, label in label_columns.items()
    ]
    boolean_fields = [
        field.name for field in record_schema if field.dataType == BooleanType()
    ]
    # `false` is a real value for a boolean field, so a tab stops the last pattern from matching it.
    boolean_replacements = [
        (f'"{name}" *: *false', f'"{name}":\tfalse') for name in boolean_fields
    ]
    return [
        *pair_replacements,
        *boolean_replacements,
        (r'\b" *: *(?:false|"")', '":null'),
    ]


def _integer_pattern(max_digits: int) -> str:
    return rf"-?(?:0|[1-9]\d{{0,{max_digits - 1}}})"


def _list_pattern(item_pattern: str, brackets: str = "[]") -> str:
    opening, closing = ("\\" + bracket for bracket in brackets)
    return f"{opening} *(?:(?:{item_pattern}) *(?:, *(?:{item_pattern}) *)*)?{closing}"


def _word_pattern_excluding(words: Collection[str]) -> str:
    """Build a regex for any word not in `words`, letter by letter since Arrow has no lookahead."""
    first_chars = sorted({word[0] for word in words if word})
    alternatives = [
        c + _word_pattern_excluding({w[1:] for w in words if w.startswith(c)})
        for c in first_chars
    ]
    alternatives.append(rf"[^\W{''.join(first_chars)}]\w*")
    return f"(?:{'|'.join(alternatives)})" + ("" if "" in words else "?")
