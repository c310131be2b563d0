"""Jobs that prepare data for the ERP: change sets, document pages, audit messages and batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline_outer,
    least,
    lit,
    struct,
)

from cuadre.corrections.differences import (
    CORRECTED_FIELDS_BY_ENTITY,
    build_erp_commands,
)
from cuadre.functions.amounts import first_tax
from cuadre.functions.erp import is_document
from cuadre.ledger.messages import MESSAGES, build_audit_messages, with_source_invoice
from cuadre.operators.joins import anti_join, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import (
    batch_number,
    collect_ordered_list,
    with_group_row_number,
)
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Append, Replace, open_output
from cuadre.sources.schemas import ERP_TABLES

ERP_COMMANDS = "erp_commands"


def export_erp_changes(
    spark: SparkSession,
    old_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    compared_fields: Mapping[str, Sequence[str]] = CORRECTED_FIELDS_BY_ENTITY,
) -> DataFrame:
    """Diff two snapshots of the books and export the updates, deletes and inserts for the ERP.

    Only the two snapshots are read, so it does not matter which jobs or lists made the changes.
    `compared_fields` lists the fields to diff per entity; by default, those that corrections
    change. The `erp_commands` table holds JSON lines, one per record with all its changed fields.

    An output folder is tied to one pair of snapshots. Reruns are idempotent. If either snapshot has
    changed, a `ValueError` is raised, since the folder's commands may already have reached the ERP.

    Returns one row per record and field. E-invoice records report only their `attachment_id`.
    """
    old_books = Books(spark, old_dir)
    new_books = Books(spark, data_dir)
    output = open_output(spark, out_dir)
    fingerprint = repr(
        (
            old_books.stamp(ERP_TABLES),
            new_books.stamp(ERP_TABLES),
            sorted(compared_fields.items()),
        )
    )
    if output.mark(ERP_COMMANDS) is None:
        write_options = {"format": "json", "options": {"ignoreNullFields": "false"}}
        write = Replace(
            build_erp_commands(old_books, new_books, compared_fields), **write_options
        )
        output.commit({ERP_COMMANDS: write}, {ERP_COMMANDS: fingerprint})
    elif output.mark(ERP_COMMANDS) != fingerprint:
        raise ValueError(
            f"{output.path} holds the changes of other books; write to a new folder"
        )
    field_changes = (
        output.read(ERP_COMMANDS).select("*", inline_outer("changes")).drop("changes")
    )
    return field_changes.filter(
        (col("entity") != "edi_record") | (col("field") == "attachment_id")
    )


def export_nested_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export invoices and credit notes as JSON lines, with their lines nested in pages.

    A page holds at most `settings.batch_size` lines, so that it fits in one request to the ERP. A
    document without lines has one empty page.
    """

    def build_pages(moves: DataFrame, lines: DataFrame) -> DataFrame:
        documents = moves.filter(is_document()).selectExpr("id AS move_id", "name")
        return documents.join(
            _paginate_lines(lines, settings.batch_size), "move_id", "left"
        )

    books = Books(spark, data_dir, out_dir)
    pages = books.with_lines("moves", build_pages).select(
        "move_id",
        *(
            coalesce(name, lit(1)).cast("int").alias(name)
            for name in ("page_no", "page_count")
        ),
        "name",
        coalesce("lines", array()).alias("lines"),
    )
    books.commit({"document_pages": Replace(pages, format="json")})
    return books["document_pages"]


def _paginate_lines(lines: DataFrame, page_size: int) -> DataFrame:
    """Split each move's on-document lines into pages, ranking lines only for multi-page moves."""
    line_columns = ["id", "product_id", "quantity", "price_unit", "tax_id"]
    lines = lines.filter("on_document").withColumn("tax_id", first_tax())
    lines = lines.select("move_id", "sequence", *line_columns)
    page_count = batch_number(count("*"), page_size).alias("page_count")
    multi_page_moves = stage(
        lines.groupBy("move_id").agg(page_count).filter(col("page_count") > 1)
    )

    single_page_lines = lines.join(
        multi_page_moves, "move_id", "left_anti"
    ).withColumns({"page_no": lit(1), "page_count": lit(1)})
    ranked = with_group_row_number(
        lines.join(multi_page_moves, "move_id"), ["move_id"], ["sequence", "id"]
    )
    multi_page_lines = ranked.withColumn(
        "page_no", batch_number("position", page_size)
    ).drop("position")
    return (
        single_page_lines.unionByName(multi_page_lines)
        .groupBy("move_id", "page_no", "page_count")
        .agg(
            collect_ordered_list(struct(*line_columns), ["sequence", "id"]).alias(
                "lines"
            )
        )
    )


def provenance_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit message for each invoice and credit note without one. Returns all messages."""
    books = Books(spark, data_dir, out_dir)
    moves = books["moves"]
    documents = moves.filter(is_document())
    if MESSAGES in books:
        ids_with_message = books[MESSAGES].selectExpr("move_id AS id")
        documents = anti_join(documents, ids_with_message, "id", skewed=False)
    books.commit(
        {MESSAGES: Append(build_audit_messages(with_source_invoice(documents, moves)))}
    )
    return books[MESSAGES]


def split_list_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each work list, in row order, into fixed-size batches; the last may be smaller."""
    batch_size = settings.batch_size
    entries = Books(spark, data_dir)["work_lists"].select("row_no", "list_name")
    list_lengths = entries.groupBy("list_name").agg(count("*").alias("length"))
    ranked = with_group_row_number(entries, ["list_name"], ["row_no"], "rank")
    batch_offset = (col("batch_no") - 1) * batch_size
    return (
        skew_join(ranked, list_lengths, "list_name")
        .withColumn("batch_no", batch_number("rank", batch_size))
        .select(
            "row_no",
            "list_name",
            "batch_no",
            (col("rank") - batch_offset).cast("int").alias("position"),
            least(col("length") - batch_offset, lit(batch_size))
            .cast("int")
            .alias("batch_size"),
        )
    )
