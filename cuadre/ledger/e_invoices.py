"""Fiscal XML attachments and the e-invoice records that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct

from cuadre.functions.text import encode_base64, base_name
from cuadre.sources.shared_folder import SharedFolder

ATTACHMENTS = "attachments"

# Attachments of other ERP models can share the same ID, so `res_model` identifies those of a move.
MOVE_MODEL = "account.move"
# ID and name of the e-invoice format used for fiscal documents.
CFDI_FORMAT_ID = 2
CFDI_FORMAT = "CFDI (3.3)"


def own_attachments() -> Column:
    """Filter a move's attachments to those of `MOVE_MODEL`. Null gives an empty array."""
    return F.filter(
        coalesce_empty_array("attachments"),
        lambda attachment: attachment["res_model"] == MOVE_MODEL,
    )


def coalesce_empty_array(column: str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(column, array())


def attachment_entry() -> Column:
    """Build a struct for a move's `attachments` array from `attachment_id` and `path`."""
    return struct(
        col("attachment_id").alias("id"),
        base_name().alias("name"),
        lit(MOVE_MODEL).alias("res_model"),
    )


def sent_edi_record(record_id: Column) -> Column:
    """Build an `edi_records` struct that marks `attachment_id` as sent (already stamped)."""
    return struct(
        record_id.alias("id"),
        lit(CFDI_FORMAT_ID).cast("long").alias("edi_format_id"),
        lit(CFDI_FORMAT).alias("edi_format_name"),
        col("attachment_id"),
        lit("sent").alias("state"),
    )


def build_attachment_rows(file_refs: DataFrame, folder: SharedFolder) -> DataFrame:
    """Build `attachments` table rows from materialized `(move_id, attachment_id, path)` rows.

    This is the only place where file contents are read. They are Base64-encoded but never parsed.
    """
    files = folder.narrowed_to(file_refs).fetch(
        file_refs.select("move_id", "attachment_id", "path")
    )
    return files.select(
        col("attachment_id").alias("id"),
        base_name().alias("name"),
        lit(MOVE_MODEL).alias("res_model"),
        col("move_id").alias("res_id"),
        encode_base64("content").alias("datas"),
    )
