"""Diff two snapshots of the books into the ERP commands that transform one into the other.

A command is `(entity, action, record_id, parent_id, changes)`. Its action is `write`, `unlink` or
`create`, and `changes` is an array of `(field, old_value, new_value)` with string values. A `write`
includes only the fields that differ.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cuadre.corrections.edits import editable_fields
from cuadre.functions.text import format_id_list, parse_id_list
from cuadre.operators.joins import union_all
from cuadre.operators.lineage import stage
from cuadre.sources.books import Books

# The fields that the correction jobs change, by entity.
CORRECTED_FIELDS_BY_ENTITY = {
    "order": ("invoice_ids", "invoice_count"),
    "picking": ("state",),
    "order_line": ("qty_delivered",),
    "move": ("invoice_date", "invoice_payment_term_id", "usage"),
    "move_line": ("date", "date_maturity"),
}


class _EntitySpec(NamedTuple):
    """An entity's table name, parent id column and array columns of nested records."""

    table: str
    parent: str | None = None
    nested: tuple[str, ...] = ()


_ENTITIES = {
    "order": _EntitySpec("sale_orders", nested=("pickings",)),
    "order_line": _EntitySpec("order_lines", parent="order_id"),
    "move": _EntitySpec("moves", nested=("edi_records",)),
    "move_line": _EntitySpec("move_lines", parent="move_id"),
}

_DERIVED_FIELDS = {
    "move": ("amount_untaxed", "amount_total"),
    "move_line": ("account_name", "balance"),
}
# The corrected fields, plus those changed by edit sheets and recomputed totals.
EDITED_FIELDS_BY_ENTITY = CORRECTED_FIELDS_BY_ENTITY | {
    entity: tuple(
        dict.fromkeys(
            CORRECTED_FIELDS_BY_ENTITY[entity]
            + editable_fields(spec.table)
            + _DERIVED_FIELDS.get(entity, ())
        )
    )
    for entity, spec in _ENTITIES.items()
}


def build_erp_commands(
    old: Books,
    new: Books,
    fields: Mapping[str, Sequence[str]] = CORRECTED_FIELDS_BY_ENTITY,
) -> DataFrame:
    """Build one command per record that was deleted, inserted or updated in any of its `fields`.

    If `new` is layered on top of `old`, only the id ranges written since `old` are read.
    """
    if unknown := fields.keys() - CORRECTED_FIELDS_BY_ENTITY.keys():
        raise ValueError(
            f"unknown entities {sorted(unknown)}; choose from {list(CORRECTED_FIELDS_BY_ENTITY)}"
        )
    return union_all(
        commands
        for entity in _ENTITIES
        for commands in _build_table_commands(entity, old, new, fields)
    )


def _build_table_commands(
    entity: str, old: Books, new: Books, fields: Mapping[str, Sequence[str]]
) -> Iterator[DataFrame]:
    spec = _ENTITIES[entity]
    compared_fields = fields.get(entity, ())
    ranges = new.ranges_changed_since(old, spec.table)
    before, after = (
        _normalize_id_lists(books.read_ranges(spec.table, ranges))
        for books in (old, new)
    )
    parent_id = col(spec.parent) if spec.parent else lit(None).cast("long")
    record = struct(parent_id.alias("parent_id"), *compared_fields, *spec.nested)
    pairs = stage(
        before.select("id", record.alias("old"))
        .join(after.select("id", record.alias("new")), "id", "full")
        .filter(~equal_null("old", "new"))
        .withColumn("parent_id", coalesce("new.parent_id", "old.parent_id"))
    )
    yield _build_commands(entity, pairs.filter(col("old").isNotNull()), compared_fields)

    # Inserts need every column, but the diff only carries the compared ones.
    created_ids = pairs.filter(col("old").isNull()).select("id", "parent_id")
    if not created_ids.isEmpty():
        full_rows = after.drop(*spec.nested)
        records = full_rows.select("id", struct("*").alias("new")).join(
            created_ids, "id"
        )
        yield _build_commands(
            entity, _add_missing_side(records, "new"), full_rows.columns
        )
    if "pickings" in spec.nested:
        yield _build_commands(
            "picking", _match_pickings(pairs), fields.get("picking", ())
        )
    if "edi_records" in spec.nested:
        yield from _build_edi_replacement_commands(pairs)


def _normalize_id_lists(df: DataFrame) -> DataFrame:
    """Normalize `invoice_ids` so that formatting differences do not count as changes."""
    if "invoice_ids" not in df.columns:
        return df
    parsed = df.withColumn("invoice_ids", parse_id_list("invoice_ids"))
    return parsed.withColumn("invoice_ids", format_id_list("invoice_ids"))


def _build_commands(entity: str, pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build commands from `(id, parent_id, old, new)` rows. A null side means an absent record."""
    record_schema: StructType = pairs.schema["new"].dataType

    def serialize(side: str, field: str) -> Column:
        value = col(f"{side}.{field}")
        is_array = isinstance(record_schema[field].dataType, ArrayType)
        return (to_json(value) if is_array else value.cast("string")).alias(
            f"{side}_value"
        )

    entries = [
        struct(lit(f).alias("field"), serialize("old", f), serialize("new", f))
        for f in fields
    ]
    changes = array(*entries).cast(
        "array<struct<field:string,old_value:string,new_value:string>>"
    )
    is_new = col("old").isNull()
    action = (
        when(is_new, "create").when(col("new").isNull(), "unlink").otherwise("write")
    )

    def should_include(change: Column) -> Column:
        return (action != "write") | ~equal_null(change.old_value, change.new_value)

    return pairs.select(
        lit(entity).alias("entity"),
        action.alias("action"),
        when(~is_new, col("id")).alias("record_id"),
        "parent_id",
        F.filter(changes, should_include).alias("changes"),
    ).filter((col("action") != "write") | (size("changes") > 0))


def _add_missing_side(records: DataFrame, side: str) -> DataFrame:
    """Add the missing `old` or `new` column as a null with the same type as `side`."""
    other_side = "old" if side == "new" else "new"
    return records.withColumn(other_side, lit(None).cast(records.schema[side].dataType))


def _explode_nested_records(pairs: DataFrame, side: str, array_field: str) -> DataFrame:
    """Explode one side's `array_field` into `(parent_id, place, <side>, id)` rows."""
    exploded = pairs.select(
        col("id").alias("parent_id"),
        posexplode(f"{side}.{array_field}").alias("place", side),
    )
    return exploded.filter(col(side).isNotNull()).withColumn("id", col(f"{side}.id"))


def _match_pickings(pairs: DataFrame) -> DataFrame:
    """Join old and new pickings by id, matching duplicate ids in array order."""
    occurrence = row_number().over(
        Window.partitionBy("parent_id", "id").orderBy("place")
    )
    join_key = struct("parent_id", "id", occurrence.alias("occurrence")).alias("key")
    old, new = (
        _explode_nested_records(pairs, side, "pickings").select(join_key, side)
        for side in ("old", "new")
    )
    return old.join(new, "key", "full").select("key.parent_id", "key.id", "old", "new")


def _build_edi_replacement_commands(pairs: DataFrame) -> Iterator[DataFrame]:
    """Yield commands to delete and recreate changed EDI records, which are never updated."""
    old, new = (
        _explode_nested_records(pairs, side, "edi_records").drop("place")
        for side in ("old", "new")
    )
    fields = [name for name in new.schema["new"].dataType.names if name != "id"]
    yield _build_commands(
        "edi_record", _add_missing_side(old.exceptAll(new), "old"), fields
    )
    yield _build_commands(
        "edi_record", _add_missing_side(new.exceptAll(old), "new"), fields
    )
