"""Ad hoc field-level updates from an edit sheet, for fixes that need no dedicated job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuadre.corrections import edits
from cuadre.operators.joins import semi_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.sieves import KeyFilter
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.csv_files import read_csv
from cuadre.sources.id_ranges import IdRanges


def plan_edits(books: Books, settings: Settings, sheet: DataFrame) -> StepResult:
    """Validate `EDIT_SHEET_SCHEMA` rows against the books and apply the accepted edits."""
    requests = stage(edits.parse_edit_requests(sheet))
    current_values = union_all(
        edits.get_current_values(
            table,
            _read_requested_records(books, table, fields, requests),
            books["moves"],
            fields,
        )
        for table, fields in edits.get_requested_fields(requests).items()
    )
    report = stage(
        edits.hold_back_partial_updates(
            stage(edits.validate_edit_requests(requests, current_values))
        )
    )
    writes = {}
    for (table,) in (
        report.filter(has_outcome("updated")).select("table_name").distinct().collect()
    ):
        accepted = edits.get_accepted_edits(report, table)
        apply_accepted = partial(edits.apply_edits, table=table, accepted=accepted)
        writes[table] = books.rewrite(table, accepted, apply_accepted)
    return StepResult(writes, report, edits.EDIT_KEY, has_outcome("updated"))


def apply_edit_sheet(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update individual fields of orders, moves and their lines from CSV sheets, in one commit.

    The columns are `table_name,record_id,field,expected,new_value`. An empty `new_value` unsets the
    field. `expected` is the value the sheet's author last saw, and may be left empty. Dates are
    yyyy-MM-dd or d/M/yyyy. Only the partitions containing an updated record are rewritten.

    Returns a row per record and field, with the previous value and the first outcome that applies:

    - `not_editable`: the table or field is unknown, or is managed by a dedicated job;
    - `bad_value`: a value cannot be cast losslessly to the field's type, or is required but empty;
    - `conflicting`: the sheets give several values; the lexicographically greatest is reported;
    - `record_missing`;
    - `unchanged`: the field already has that value;
    - `locked`: the field appears on a fiscal document, and the move is not an unstamped draft;
    - `stale`: the current value does not match `expected`;
    - `held_back`: another edit to the record was rejected, and edits are atomic per record;
    - `updated`.

    After changing quantities, prices, discounts or dates, run `retotal_drafts`.
    """
    sheet = read_csv(spark, csv_dir, edits.EDIT_SHEET_SCHEMA, line_breaks=None)
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "apply_edit_sheet", settings, plan_edits, sheet=sheet)


def _read_requested_records(
    books: Books, table: str, fields: list[str], requests: DataFrame
) -> DataFrame:
    """Read the rows with an edit request for any of `fields`, scanning only their id ranges."""
    is_requested = (col("table_name") == table) & col("field").isin(fields)
    table_requests = requests.filter(is_requested & col("id").isNotNull())
    id_ranges = IdRanges.touched_by(table_requests, books.output.ids_per_range)
    records = KeyFilter(table_requests).candidates(books.read_ranges(table, id_ranges))
    return semi_join(records, table_requests, "id", skewed=False)
