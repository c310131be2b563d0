"""Ad hoc corrections from an edit sheet, where each row updates one field of one record.

Values are stored as the canonical string form of their type, so a single table can hold edits to
any field, and `7`, `7.0` and `+7.00` normalize to the same price.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    equal_null,
    exists,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from cuadre.functions.dates import parse_day_first
from cuadre.functions.erp import is_open_draft
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import with_match_flag
from cuadre.sources.schemas import DATE, ID, SOURCE_TABLES, TEXT, make_struct

EDIT_SHEET_SCHEMA = make_struct(
    table_name=TEXT, record_id=TEXT, field=TEXT, expected=TEXT, new_value=TEXT
)
EDIT_KEY = ["table_name", "record_id", "field"]

# Fields that can be edited at any time. States, numbers, links and deliveries have dedicated jobs.
ALWAYS_EDITABLE_FIELDS = {
    "sale_orders": (
        "channel_order_id",
        "channel_order_reference",
        "pack_id",
        "note",
        "reference",
        "user_id",
        "partner_shipping_id",
        "fiscal_position_id",
        "payment_term_id",
    ),
    "order_lines": ("name", "sequence"),
    "moves": ("invoice_payment_term_id", "narration", "ref", "payment_reference"),
    "move_lines": ("date_maturity",),
}
# Fields that appear on a fiscal document. They are locked once the move is posted or stamped.
DRAFT_ONLY_FIELDS = {
    "moves": ("invoice_date", "usage", "origin", "payment_method_id"),
    "move_lines": ("name", "sequence", "quantity", "price_unit", "discount"),
}
_REQUIRED_FIELDS = ("name", "sequence", "quantity", "price_unit", "discount")


def parse_edit_requests(sheet: DataFrame) -> DataFrame:
    """Parse a sheet with `EDIT_SHEET_SCHEMA`, deduplicating to one row per record and field.

    `id` is the numeric record id. `fault` is any validation error detectable from the sheet alone.
    """
    cells = conform_to_schema(
        sheet.select(EDIT_SHEET_SCHEMA.names), EDIT_SHEET_SCHEMA
    ).replace("", None)
    parsed_id = _parse_cell("record_id", ID)
    normalized_value = _normalize_cell("new_value")
    is_valid_value = when(
        col("new_value").isNull(), ~col("field").isin(*_REQUIRED_FIELDS)
    )
    parsed = cells.select(
        "table_name",
        coalesce(parsed_id.cast(TEXT), "record_id").alias("record_id"),
        "field",
        parsed_id.alias("id"),
        coalesce(_normalize_cell("expected"), "expected").alias("expected"),
        coalesce(normalized_value, "new_value", lit("")).alias("value"),
        is_valid_value.otherwise(normalized_value.isNotNull()).alias("is_readable"),
    )
    is_editable = _qualified_field_name().isin(
        [name for name, _ in _iter_editable_field_types()]
    )
    validation_error = (
        when(~coalesce(is_editable, lit(False)), "not_editable")
        .when(~bool_and("is_readable"), "bad_value")
        .when(F.min("value") != F.max("value"), "conflicting")
    )
    return parsed.groupBy(*EDIT_KEY, "id").agg(
        count("*").alias("sheet_rows"),
        nullif(F.max("value"), lit("")).alias("new_value"),
        array(F.min("expected"), F.max("expected")).alias("expected"),
        validation_error.alias("fault"),
    )


def get_requested_fields(requests: DataFrame) -> dict[str, list[str]]:
    """Return the editable fields referenced by any request, keyed by table."""
    editable_name = when(
        _qualified_field_name().isin(
            [name for name, _ in _iter_editable_field_types()]
        ),
        _qualified_field_name(),
    )
    (requested,) = requests.agg(collect_set(editable_name)).first()
    return {
        t: [f for f in editable_fields(t) if f"{t}.{f}" in requested]
        for t in ALWAYS_EDITABLE_FIELDS
    }


def get_current_values(
    table: str, records: DataFrame, moves: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `fields` (default: all editable) to `(table_name, id, field, old_value, is_locked)`."""
    is_open = is_open_draft()
    if table == "move_lines":
        drafts = moves.filter(is_open).selectExpr("id AS move_id")
        records, is_open = with_match_flag(records, drafts, "move_id", "is_open"), col(
            "is_open"
        )
    field_structs = (
        struct(
            lit(field).alias("field"),
            nullif(col(field).cast(TEXT), lit("")).alias("old_value"),
            (lit(False) if field in ALWAYS_EDITABLE_FIELDS[table] else ~is_open).alias(
                "is_locked"
            ),
        )
        for field in fields or editable_fields(table)
    )
    return records.select(
        lit(table).alias("table_name"), "id", inline(array(*field_structs))
    )


def validate_edit_requests(requests: DataFrame, current_values: DataFrame) -> DataFrame:
    """Validate each row of `parse_edit_requests` independently, adding `old_value` and `outcome`."""
    is_stale = exists(
        "expected", lambda expected: expected != coalesce("old_value", lit(""))
    )
    outcome = (
        when(col("fault").isNotNull(), col("fault"))
        .when(col("is_locked").isNull(), "record_missing")
        .when(equal_null("old_value", "new_value"), "unchanged")
        .when(col("is_locked"), "locked")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    return requests.join(current_values, ["table_name", "id", "field"], "left").select(
        *EDIT_KEY, "sheet_rows", "old_value", "new_value", outcome.alias("outcome")
    )


def hold_back_partial_updates(outcomes: DataFrame) -> DataFrame:
    """Change `updated` to `held_back` if any other edit to the same record was rejected."""
    rejected = outcomes.filter(~col("outcome").isin("updated", "unchanged"))
    flagged = with_match_flag(
        outcomes, rejected, ["table_name", "record_id"], "is_refused"
    )
    held_back = when((col("outcome") == "updated") & col("is_refused"), "held_back")
    return flagged.withColumn("outcome", coalesce(held_back, "outcome")).select(
        outcomes.columns
    )


def get_accepted_edits(outcomes: DataFrame, table: str) -> DataFrame:
    """Return `(id, edits)` per updated record of `table`, where `edits` maps field to new value."""
    updated = outcomes.filter(
        (col("table_name") == table) & (col("outcome") == "updated")
    )
    edits = map_from_entries(collect_list(struct("field", "new_value"))).alias("edits")
    return updated.groupBy(col("record_id").try_cast(ID).alias("id")).agg(edits)


def apply_edits(records: DataFrame, table: str, accepted: DataFrame) -> DataFrame:
    """Apply the output of `get_accepted_edits` to `records`, leaving other fields unchanged."""
    edits = col("edits")
    schema = SOURCE_TABLES[table]

    def resolve_value(field: str) -> Column:
        new_value = edits[field].cast(schema[field].dataType)
        return when(map_contains_key(edits, field), new_value).otherwise(col(field))

    updates = {field: resolve_value(field) for field in editable_fields(table)}
    return (
        records.join(accepted, "id", "left")
        .withColumns(updates)
        .select(records.columns)
    )


def editable_fields(table: str) -> tuple[str, ...]:
    """Return the fields of `table` that an edit sheet may update."""
    return ALWAYS_EDITABLE_FIELDS[table] + DRAFT_ONLY_FIELDS.get(table, ())


def _iter_editable_field_types() -> Iterator[tuple[str, DataType]]:
    for table in ALWAYS_EDITABLE_FIELDS:
        for field in editable_fields(table):
            yield f"{table}.{field}", SOURCE_TABLES[table][field].dataType


def _qualified_field_name() -> Column:
    return concat("table_name", lit("."), "field")


def _normalize_cell(column: str) -> Column:
    """Normalize a cell to the canonical string for its target field's type, or null if invalid."""
    names_by_type: dict[DataType, list[str]] = {}
    for name, data_type in _iter_editable_field_types():
        names_by_type.setdefault(data_type, []).append(name)
    return coalesce(
        *(
            when(
                _qualified_field_name().isin(names),
                _parse_cell(column, data_type).cast(TEXT),
            )
            for data_type, names in names_by_type.items()
        )
    )


def _parse_cell(column: str, data_type: DataType) -> Column:
    """Parse a cell strictly. A plain cast would round `1.005` and accept `2024` as a date."""
    text = col(column)
    if data_type == TEXT:
        return text
    if data_type == DATE:
        iso_date = when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast(DATE))
        return coalesce(iso_date, parse_day_first(column))
    fraction_pattern = (
        rf"(\.\d{{1,{data_type.scale}}}0*)?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return when(text.rlike(rf"^[+-]?\d+{fraction_pattern}\z"), text.try_cast(data_type))
