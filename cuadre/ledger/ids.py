"""High-water marks for the ERP's ID sequences."""

from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, when

from cuadre.functions.erp import document_number, is_invoice
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import union_all
from cuadre.settings import Settings
from cuadre.sources.books import Books
from cuadre.sources.schemas import SOURCE_TABLES


class LastIds(NamedTuple):
    """The highest value in use in each sequence, or 0 if the sequence is unused."""

    move: int
    attachment: int
    edi_record: int
    # The document number, not the ID, of the last invoice in the sales journal.
    sales_invoice: int
    line: int = 0


def get_last_ids(books: Books, settings: Settings, with_lines: bool = True) -> LastIds:
    """Return the highest value in use in each sequence.

    Each table is fully scanned once per run; later calls read only the rows committed since the
    previous call. Pass `with_lines=False` to skip `move_lines`, the largest table.
    """
    in_sales_series = is_invoice() & (col("journal_id") == settings.sales_journal_id)
    sequence_cols = {
        "moves": [
            col("id").alias("move"),
            array_max("attachments.id").alias("attachment"),
            array_max("edi_records.id").alias("edi_record"),
            when(in_sales_series, document_number()).alias("sales_invoice"),
        ]
    }
    if with_lines:
        # Include the move IDs of orphaned lines so that a new move does not inherit those lines.
        sequence_cols["move_lines"] = [
            col("id").alias("line"),
            col("move_id").alias("move"),
        ]
    commit_offsets, max_ids = books.once(
        ("last_ids", settings.sales_journal_id), lambda _: ({}, {})
    )
    unscanned_dfs = [
        conform_to_schema(df, SOURCE_TABLES[table]).select(columns)
        for table, columns in sequence_cols.items()
        for df in (
            books.committed(table, commit_offsets[table])
            if table in commit_offsets
            else [books[table]]
        )
    ]
    if unscanned_dfs:
        used_ids = union_all(unscanned_dfs)
        for name, value in zip(
            used_ids.columns, used_ids.agg(*map(F.max, used_ids.columns)).first()
        ):
            max_ids[name] = max(max_ids.get(name, 0), value or 0)
        commit_offsets.update(dict.fromkeys(sequence_cols, books.commit_count))
    return LastIds(**max_ids)
