"""Merge the ERP's change data capture (CDC) records into the order snapshot, field by field."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, bool_or, col, struct, when

from cuadre.functions.text import format_id_list
from cuadre.sources.erp_export import FIELD_COLUMNS, last_record_with_field


def compact_changes(records: DataFrame) -> DataFrame:
    """Compact change records to one row per `id`.

    `deleted` is true if any record was a delete, and `last` holds the latest update to each field.
    """
    latest = struct(
        *(last_record_with_field(field).alias(field) for field in FIELD_COLUMNS)
    )
    return records.groupBy("id").agg(
        bool_or("deleted").alias("deleted"), latest.alias("last")
    )


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of `compact_changes` into the snapshot and drop deleted ids."""
    new_values = {
        column: (field, col(f"last.{field}.{column}"))
        for field, columns in FIELD_COLUMNS.items()
        for column in columns
    }
    invoice_ids_col = "last.invoice_ids.invoice_ids"
    new_values["invoice_ids"] = ("invoice_ids", format_id_list(invoice_ids_col))
    new_values["invoice_count"] = ("invoice_ids", array_size(invoice_ids_col))
    merged_columns = {
        column: when(col(f"last.{field}").isNotNull(), value).otherwise(col(column))
        for column, (field, value) in new_values.items()
    }
    return (
        orders.join(changes, "id", "full")
        .filter(~col("deleted").eqNullSafe(True))
        .withColumns(merged_columns)
        .fillna(0, ["invoice_count"])
        .select(orders.columns)
    )
