"""Backfill missing XML attachments and sent e-invoice (EDI) records on existing documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    exists,
    explode,
    lit,
    lower,
    sequence,
    size,
    transform,
    upper,
    when,
)

from cuadre.functions.erp import is_generic_customer
from cuadre.ledger.e_invoices import (
    CFDI_FORMAT,
    attachment_entry,
    coalesce_empty_array,
    own_attachments,
    sent_edi_record,
)
from cuadre.ledger.ids import LastIds
from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_row_number
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import Settings
from cuadre.sources.shared_folder import SharedFolder, build_fiscal_file_index

# The tax authority's usage code for sales with no fiscal effect, such as to the generic customer.
_GENERIC_USAGE = "S01"


def find_missing_files(moves: DataFrame, folder: SharedFolder) -> DataFrame:
    """Return an outcome per move with a UUID. The result is staged, so it is cheap to reuse.

    Only moves with no XML attachment are looked up in the file index, and only those rows have
    `path`, `attachments` and `edi_records` populated.
    """
    has_xml = exists(
        own_attachments(), lambda file: lower(file["name"]).endswith(".xml")
    )
    lacks_xml = col("lacks_xml")
    array_cols = (
        when(lacks_xml, col(name)).alias(name)
        for name in ("attachments", "edi_records")
    )
    stamped_moves = stage(
        moves.filter(col("cfdi_uuid").isNotNull())
        .withColumn("lacks_xml", ~has_xml.eqNullSafe(True))
        .select(
            col("id").alias("move_id"),
            upper("cfdi_uuid").alias("uuid"),
            lacks_xml,
            *array_cols
        )
    )
    without_xml = stamped_moves.filter(lacks_xml).drop("lacks_xml")
    files = KeyFilter(without_xml, "uuid").matching(build_fiscal_file_index(folder))
    outcome = when(col("path").isNull(), "file_missing").otherwise("attached")
    lookup_results = stage(
        skew_join(without_xml, files, "uuid", "left").withColumn("outcome", outcome)
    )
    already_attached = stamped_moves.filter(~lacks_xml).selectExpr(
        "move_id", "uuid", "'already_attached' AS outcome"
    )
    return lookup_results.unionByName(already_attached, allowMissingColumns=True)


def attach_files(to_attach: DataFrame, last_ids: LastIds) -> DataFrame:
    """Assign each move an `attachment_id`, and append the attachment and a sent EDI record."""
    ranked = with_row_number(to_attach, ["move_id"])
    edi_record = sent_edi_record(col("position") + last_ids.edi_record)
    return ranked.withColumn(
        "attachment_id", col("position") + last_ids.attachment
    ).withColumns(
        {
            "attachments": concat(
                coalesce_empty_array("attachments"), array(attachment_entry())
            ),
            "edi_records": concat(
                coalesce_empty_array("edi_records"), array(edi_record)
            ),
        }
    )


def find_stuck_records(listed_moves: DataFrame, settings: Settings) -> DataFrame:
    """Return an outcome per row of `get_listed_moves`.

    Repaired rows also include the change details and the non-CFDI EDI records to retain (`kept`).
    """

    def is_non_cfdi(record: Column) -> Column:
        return ~record["edi_format_name"].eqNullSafe(CFDI_FORMAT)

    listed_moves = listed_moves.withColumns(
        {
            "own": own_attachments(),
            "kept": F.filter(coalesce_empty_array("edi_records"), is_non_cfdi),
        }
    )
    replaced_count = size(coalesce_empty_array("edi_records")) - size("kept")
    outcome = (
        when(col("id").isNull(), "invoice_missing")
        .when(col("edi_state") == "sent", "already_sent")
        .when(size("own") == 0, "no_attachment")
        .when(replaced_count == 0, "no_edi_record")
        .otherwise("repaired")
    )
    details = {
        "attachment_id": array_min("own.id"),
        "replaced_records": replaced_count,
        "kept_records": size("kept"),
        "old_usage": col("usage"),
        "new_usage": when(is_generic_customer(settings), _GENERIC_USAGE).otherwise(
            col("usage")
        ),
        "kept": col("kept"),
    }
    is_repaired = col("outcome") == "repaired"
    return listed_moves.withColumn("outcome", outcome).select(
        "move_id",
        "outcome",
        *(when(is_repaired, value).alias(n) for n, value in details.items())
    )


def replace_records(to_repair: DataFrame, last_ids: LastIds) -> DataFrame:
    """Build `moves` updates that replace each stuck EDI record with a new one marked as sent."""
    record_no = explode(sequence(lit(1), "replaced_records")).alias("record_no")
    id_offsets = (
        with_row_number(
            to_repair.select("move_id", record_no), ["move_id", "record_no"]
        )
        .groupBy("move_id")
        .agg(sequence(F.min("position"), F.max("position")).alias("positions"))
    )
    new_records = transform(
        "positions", lambda position: sent_edi_record(position + last_ids.edi_record)
    )
    return to_repair.join(id_offsets, "move_id").select(
        col("move_id").alias("id"),
        concat("kept", new_records).alias("edi_records"),
        lit("sent").alias("edi_state"),
        col("new_usage").alias("usage"),
    )
