"""Read the ERP's export of order changes: one JSON object per line, where `false` means unset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, schema_of_variant, struct, try_variant_get, when

from cuadre.functions.amounts import MONEY
from cuadre.functions.dates import parse_timestamp
from cuadre.sources.json_lines import (
    NUMBER_TYPE_PATTERN,
    json_integer,
    json_text,
    json_value,
    with_json,
)
from cuadre.sources.shared_folder import SharedFolder

EXPORT_FOLDER = "erp"

# Columns that are always read, regardless of the requested fields.
KEY_COLUMNS = ("id", "write_date", "deleted")
# Maps each exported field to its typed output columns.
FIELD_COLUMNS = {
    "name": ("name",),
    "state": ("state",),
    "partner_id": ("partner_id", "partner_name"),
    "team_id": ("team_id", "team_name"),
    "amount_total": ("amount_total",),
    "invoice_ids": ("invoice_ids",),
    "note": ("note",),
}
ALL_FIELDS = tuple(FIELD_COLUMNS)


def read_export_lines(
    folder: SharedFolder, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Return one typed row per non-empty line of the export files, in batch or streaming mode.

    The output has `path`, `line_no`, `raw` and `valid`, then the key columns, the columns for
    `fields`, and a `has` struct that flags which fields are present in the record. The parser
    skips all other fields. Record columns are null for invalid lines.
    """
    if not fields or set(fields) - set(ALL_FIELDS):
        raise ValueError(f"choose some of the fields {', '.join(ALL_FIELDS)}")
    fields = [field for field in ALL_FIELDS if field in fields]
    # Any field may hold `false` instead of a value, so each is parsed as a variant and its type is
    # checked on cast. A variant also distinguishes a missing field from an explicit null.
    fields_ddl = ", ".join(f"{field}: variant" for field in (*KEY_COLUMNS, *fields))
    parsed_df = (
        with_json(
            folder.lines(EXPORT_FOLDER).filter(col("raw") != ""),
            f"struct<{fields_ddl}>",
        )
        .withColumns(
            {
                "id": json_integer(col("json.id")),
                "write_date": parse_timestamp(json_text(col("json.write_date"))),
            }
        )
        .withColumn("valid", col("id").isNotNull() & col("write_date").isNotNull())
    )
    column_exprs = {
        "id": col("id"),
        "write_date": col("write_date"),
        "deleted": json_value(col("json.deleted"), "BOOLEAN", "boolean").eqNullSafe(
            True
        ),
        "name": json_text(col("json.name")),
        "state": json_text(col("json.state")),
        **dict(
            zip(
                FIELD_COLUMNS["partner_id"], _parse_id_and_label(col("json.partner_id"))
            )
        ),
        **dict(zip(FIELD_COLUMNS["team_id"], _parse_id_and_label(col("json.team_id")))),
        "amount_total": json_value(
            col("json.amount_total"), NUMBER_TYPE_PATTERN, MONEY
        ),
        "invoice_ids": _parse_id_list(col("json.invoice_ids")),
        "note": json_text(col("json.note")),
        "has": struct(*(col(f"json.{f}").isNotNull().alias(f) for f in fields)),
    }
    column_names = [
        *KEY_COLUMNS,
        *(column for field in fields for column in FIELD_COLUMNS[field]),
        "has",
    ]
    typed_columns = (
        when(col("valid"), column_exprs[name]).alias(name) for name in column_names
    )
    return parsed_df.select("path", "line_no", "raw", "valid", *typed_columns)


def last_record_with_field(field: str) -> Column:
    """Aggregate to a struct of the latest record that contains `field`, or null if none does."""
    record = struct("write_date", "path", "line_no", *FIELD_COLUMNS[field])
    return F.max(when(col(f"has.{field}"), record))


def _parse_id_list(value: Column) -> Column:
    has_null = value.cast("string").contains("null")
    return when(~has_null, json_value(value, "ARRAY<(BIGINT|VOID)>", "array<bigint>"))


def _parse_id_and_label(value: Column) -> tuple[Column, Column]:
    """Split an `[id, label]` pair into two columns, both null if the value is not such a pair."""
    key, label, extra = (try_variant_get(value, f"$[{i}]", "variant") for i in range(3))
    has_string_label = schema_of_variant(label) == "STRING"
    is_pair = json_integer(key).isNotNull() & has_string_label & extra.isNull()
    return when(is_pair, json_integer(key)), when(is_pair, json_text(label))
