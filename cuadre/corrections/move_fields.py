"""Corrections to the date, payment term, state and name of moves on a work list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    equal_null,
    inline,
    least,
    lit,
    ltrim,
    max_by,
    struct,
    when,
)

from cuadre.functions.erp import is_cost_line
from cuadre.functions.text import base_name
from cuadre.ledger.numbering import document_name, number_documents
from cuadre.operators.joins import skew_join
from cuadre.settings import Settings

CORRECTION_LISTS = ("redate", "payment_term", "real_date", "post")
CORRECTED_FIELDS = ("invoice_date", "invoice_payment_term_id", "state", "name")


def get_listed_moves(work_list: DataFrame, moves: DataFrame) -> DataFrame:
    """Deduplicate the work list by `move_id`, keeping the lowest `row_no`, and left join `moves`."""
    listed_ids = (
        work_list.filter(col("move_id").isNotNull())
        .groupBy("move_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    return listed_ids.join(moves, col("move_id") == col("id"), "left")


def draft_outcome(success_outcome: str) -> Column:
    """Return the outcome of a draft-only correction for a row of `get_listed_moves`."""
    return (
        when(col("id").isNull(), "invoice_missing")
        .when(col("state") != "draft", "not_draft")
        .otherwise(success_outcome)
    )


def correct_moves(
    moves: DataFrame,
    work_lists: DataFrame,
    list_names: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Apply the named correction lists in order, using a single join for all of them.

    Only the listed moves are returned. For each corrected field, `old_<field>` holds the original
    value and `<field>_set_by` holds the name of the last list that set it.
    """
    rules = _build_correction_rules(settings)
    if unknown := sorted(set(list_names) - set(rules)):
        raise ValueError(
            f"unknown correction lists {unknown}; choose from {CORRECTION_LISTS}"
        )
    requests = (
        work_lists.filter(col("list_name").isin(*list_names))
        .groupBy(col("move_id").alias("id"))
        .agg(
            _latest_real_date(),
            *(bool_or(col("list_name") == n).alias(f"on_{n}") for n in rules),
        )
    )
    if "post" in list_names:
        posted = post_drafts(
            work_lists.filter(col("list_name") == "post"), moves, settings
        )
        requests = requests.join(
            posted.selectExpr("move_id AS id", "number"), "id", "left"
        )
    corrected = moves.join(requests, "id").withColumns(
        {f"old_{field}": col(field) for field in CORRECTED_FIELDS}
        | {f"{field}_set_by": lit(None).cast("string") for field in CORRECTED_FIELDS}
    )
    for name in list_names:
        is_eligible, updates = rules[name]
        updates = updates | {f"{field}_set_by": lit(name) for field in updates}
        should_update = col(f"on_{name}") & is_eligible
        corrected = corrected.withColumns(
            {
                field: when(should_update, value).otherwise(col(field))
                for field, value in updates.items()
            }
        )
    return corrected


def _build_correction_rules(
    settings: Settings,
) -> dict[str, tuple[Column, dict[str, Column]]]:
    """Map each correction list to its eligibility condition and column updates."""
    is_draft = col("state") == "draft"
    immediate_term = {"invoice_payment_term_id": lit(settings.immediate_term_id)}
    real_date = col("real_date")
    return {
        "redate": (is_draft, immediate_term | {"invoice_date": lit(settings.run_date)}),
        "payment_term": (lit(True), immediate_term),
        "real_date": (
            real_date.isNotNull(),
            immediate_term | {"invoice_date": real_date},
        ),
        "post": (
            is_draft,
            {"state": lit("posted"), "name": document_name(settings.run_date)},
        ),
    }


def _latest_real_date() -> Column:
    """Aggregate to a move's last non-null `new_date` in the `real_date` list, by `row_no`."""
    has_real_date = (col("list_name") == "real_date") & col("new_date").isNotNull()
    return max_by("new_date", when(has_real_date, col("row_no"))).alias("real_date")


def build_move_changes(corrected: DataFrame) -> DataFrame:
    """Build `moves` updates for the rows that `correct_moves` changed."""
    is_unchanged = least(
        *(equal_null(f"old_{field}", field) for field in CORRECTED_FIELDS)
    )
    return corrected.filter(~is_unchanged).select("id", *CORRECTED_FIELDS)


def build_field_change_log(corrected: DataFrame) -> DataFrame:
    """Build one row per move and field changed by `correct_moves`, with both values as strings.

    A new name is logged as its sequence number only; `move_name` has the full name on every row.
    """
    sequence_number = ltrim(base_name("name"), lit("0"))
    field_structs = [
        struct(
            lit(field).alias("field"),
            col(f"old_{field}").cast("string").alias("old_value"),
            (sequence_number if field == "name" else col(field).cast("string")).alias(
                "new_value"
            ),
            col("name").alias("move_name"),
            col(f"{field}_set_by").alias("list_name"),
            equal_null(f"old_{field}", field).alias("is_same"),
        )
        for field in CORRECTED_FIELDS
    ]
    changes = corrected.select(
        col("id").alias("move_id"), inline(array(*field_structs))
    )
    return changes.filter(~col("is_same")).drop("is_same")


def cascade_dates(
    move_lines: DataFrame, corrected: DataFrame, settings: Settings
) -> DataFrame:
    """Propagate each `real_date` from `correct_moves` to the move's ledger lines.

    All lines are returned, with their original dates in `old_date` and `old_maturity`.
    """
    real_dates = corrected.selectExpr("id AS move_id", "real_date")
    is_exempt = is_cost_line(settings)
    return skew_join(move_lines, real_dates, "move_id", "left").withColumns(
        {
            "exempt": is_exempt,
            "old_date": col("date"),
            "old_maturity": col("date_maturity"),
            "date": coalesce(when(~is_exempt, col("real_date")), "date"),
            "date_maturity": coalesce("real_date", "date_maturity"),
        }
    )


def post_drafts(
    work_list: DataFrame, moves: DataFrame, settings: Settings
) -> DataFrame:
    """Return an outcome per listed move, numbering drafts within their series in list order."""
    listed_moves = get_listed_moves(work_list, moves).select(
        "move_id",
        draft_outcome("posted").alias("outcome"),
        "journal_id",
        "move_type",
        "name",
        "invoice_date",
        "row_no",
    )
    should_post = col("outcome") == "posted"
    order_by = ["row_no", "move_id"]
    numbered = number_documents(
        listed_moves.filter(should_post), moves, order_by, settings.run_date
    )
    return numbered.unionByName(
        listed_moves.filter(~should_post), allowMissingColumns=True
    ).select("move_id", "outcome", "journal_id", "move_type", "number", "name")
