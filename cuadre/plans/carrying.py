"""Reapply or revert corrections on a newer snapshot using a three-way merge."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import ArrayType

from cuadre.functions.erp import document_number
from cuadre.ledger.numbering import SERIES_KEY
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import with_match_flag, semi_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.merging import (
    ALREADY_APPLIED,
    APPLIED,
    diff_rows,
    merge_rows,
    apply_merges,
)
from cuadre.operators.sieves import KeyFilter
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.id_ranges import IdRanges
from cuadre.sources.schemas import (
    ERP_TABLES,
    ID,
    LINE_TABLES_BY_HEADER,
    TEXT,
    make_struct,
)

# A correction assumes the record's state at the time and may be invalid if these columns change.
_GUARD_COLUMNS = {"sale_orders": ("state",), "moves": ("state", "cfdi_uuid")}
# Up to this many ids, shuffling the rows is cheaper than scanning them a second time.
_SMALL_ID_COUNT = 10_000
_REPORT_SCHEMA = make_struct(
    table_name=TEXT,
    record_id=ID,
    header_id=ID,
    action=TEXT,
    fields=ArrayType(TEXT),
    conflicts=ArrayType(TEXT),
    outcome=TEXT,
)


def carry_over_corrections(
    spark: SparkSession,
    old_dir: str,
    corrected_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the diff between the old and corrected snapshots to a newer snapshot.

    Only corrected fields are updated, so other changes to a record are preserved. Returns one row
    per corrected order, move and line, with the first outcome that applies:

    - `record_missing`: the record to update no longer exists;
    - `already_applied`: the record already reflects the correction;
    - `conflict`: the fields in `conflicts` match neither the old nor the corrected value. A
      corrected header's state and a move's fiscal document are checked even if the correction
      does not change them;
    - `number_taken`: another move already has the number that the correction assigns;
    - `held_back`: the header or a line of the same order or move failed one of these checks.
      Each document is corrected atomically;
    - `applied`.

    Only partitions with an applied correction are rewritten. Raises `ValueError` if the corrected
    snapshot inserts or deletes a move: the ERP may have used that id since, so the invoicing and
    crediting jobs must be rerun instead.
    """
    changes = _diff_tables(Books(spark, old_dir), Books(spark, corrected_dir))
    books = Books(spark, data_dir, out_dir)
    return run_step(
        books, "carry_over_corrections", settings, plan_merge, changes=changes
    )


def undo_corrections(
    spark: SparkSession,
    old_dir: str,
    corrected_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Revert the diff between the old and corrected snapshots, preserving all later changes.

    `data_dir` holds the current snapshot. This is `carry_over_corrections` with the old and
    corrected snapshots swapped, and has the same outcomes. A move reverted to draft releases its
    number, which leaves a gap in the sequence if other moves were posted after it.
    """
    forward_changes = _diff_tables(Books(spark, old_dir), Books(spark, corrected_dir))
    changes = {
        table: df.toDF("id", "new", "old") for table, df in forward_changes.items()
    }
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "undo_corrections", settings, plan_merge, changes=changes)


def plan_merge(
    books: Books, settings: Settings, changes: dict[str, DataFrame]
) -> StepResult:
    """Apply each table's `diff_rows` output, skipping documents where any change fails to merge."""
    writes = {}
    reports = [conform_to_schema(books.spark.range(0), _REPORT_SCHEMA)]
    for header_table, (line_table, header_key) in LINE_TABLES_BY_HEADER.items():
        merges_by_table = {
            table: stage(_evaluate_changes(books, table, changes[table], key))
            for table, key in [(header_table, "id"), (line_table, header_key)]
            if not changes[table].isEmpty()
        }
        if not merges_by_table:
            continue
        outcomes = union_all(
            df.select("header_id", "outcome") for df in merges_by_table.values()
        )
        failed = outcomes.filter(~col("outcome").isin(APPLIED, ALREADY_APPLIED))
        for table, df in merges_by_table.items():
            resolved = _override_outcome(df, failed, "header_id", "held_back")
            applied = resolved.filter(has_outcome(APPLIED))
            writes[table] = books.rewrite(
                table, applied, partial(apply_merges, merges=applied)
            )
            report = resolved.withColumns(
                {"table_name": lit(table), "record_id": col("id")}
            )
            reports.append(conform_to_schema(report, _REPORT_SCHEMA))
    return StepResult(
        writes, union_all(reports), ["table_name", "record_id"], has_outcome(APPLIED)
    )


def _diff_tables(old: Books, corrected: Books) -> dict[str, DataFrame]:
    """Materialize `diff_rows` for each table, reading only the id ranges that may have changed."""
    changes = {}
    for table in ERP_TABLES:
        ranges = corrected.ranges_changed_since(old, table)
        before, after = (books.read_ranges(table, ranges) for books in (old, corrected))
        is_small = (
            ranges is not None and len(ranges.numbers) * ranges.width <= _SMALL_ID_COUNT
        )
        changes[table] = stage(diff_rows(before, after, is_small))
    if (
        move := changes["moves"]
        .filter("old IS NULL OR new IS NULL")
        .select("id")
        .first()
    ):
        raise ValueError(
            f"move {move.id} was created or deleted, which is not a correction"
        )
    return changes


def _evaluate_changes(
    books: Books, table: str, changes: DataFrame, header_key: str
) -> DataFrame:
    """Compute the merge outcome of each change, independently of the rest of its document."""
    current = books.read_ranges(
        table, IdRanges.touched_by(changes, books.output.ids_per_range)
    )
    merges = merge_rows(
        changes, KeyFilter(changes).candidates(current), _GUARD_COLUMNS.get(table, ())
    )
    if table == "moves":
        merges = _override_outcome(
            merges,
            _find_number_conflicts(books["moves"], changes),
            "id",
            "number_taken",
        )
    header_id = coalesce(f"new.{header_key}", f"old.{header_key}")
    return merges.withColumn("header_id", header_id).drop("old", "new", "now")


def _find_number_conflicts(moves: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `id` of each move whose new number is used by another move in the same series."""
    join_keys = [*SERIES_KEY, "number"]
    renamed = changes.filter("old.name != new.name").select("new.*")
    new_numbers = renamed.select("id", *SERIES_KEY, document_number().alias("number"))
    existing_numbers = (
        semi_join(moves.withColumn("number", document_number()), new_numbers, join_keys)
        .groupBy(join_keys)
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    )
    return new_numbers.join(existing_numbers, join_keys).filter(
        "lowest != id OR highest != id"
    )


def _override_outcome(
    merges: DataFrame, keys: DataFrame, on: str, outcome: str
) -> DataFrame:
    """Replace `APPLIED` with `outcome` for merges whose `on` column matches a row in `keys`."""
    flagged = with_match_flag(merges, keys, on, "overruled")
    new_outcome = when(col("overruled") & has_outcome(APPLIED), outcome).otherwise(
        col("outcome")
    )
    return flagged.withColumn("outcome", new_outcome).drop("overruled")
