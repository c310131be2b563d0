"""Credit refunds in two steps, with a review by the accountants in between."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cuadre.functions.amounts import coalesce_zero, total
from cuadre.ledger.documents import build_document_writes
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import filter_oldest_keys
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.refunds import saved
from cuadre.refunds.credit_notes import draft_credit_notes
from cuadre.refunds.rules import ALL_RULES, CREATED, Rule, evaluate_refunds
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Replace, open_output


def save_refund_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Save the refunds matched by the credit rules to the `refund_candidates` table for review.

    The rows are those of the `refund_candidates` report, plus the refunded units of partial refunds.
    The output folder is self-contained, so the books may be replaced during the review. To reject
    candidates, export the result as CSV, delete their rows and pass the file to
    `credit_saved_candidates`.
    """
    evaluation = evaluate_refunds(Books(spark, data_dir), rules, settings)
    output = open_output(spark, out_dir)
    output.commit(
        {
            saved.CANDIDATES_TABLE: Replace(
                saved.build_candidate_records(evaluation, rules)
            )
        }
    )
    return output.read(saved.CANDIDATES_TABLE)


def plan_saved_credits(
    books: Books, settings: Settings, candidates: DataFrame, rules: Sequence[Rule]
) -> StepResult:
    """Draft credit notes for the candidates that are still eligible, and report on all candidates."""
    outcomes = saved.reevaluate_candidates(books, candidates, rules)
    outcomes = stage(
        filter_oldest_keys(outcomes, "order_name", "refund_date", settings.trial_orders)
    )
    books = books.of_orders(outcomes.filter(has_outcome(CREATED)))
    notes = draft_credit_notes(
        books, outcomes, saved.get_credited_units(outcomes), rules, settings
    )
    note_totals = notes.headers.groupBy(
        "order_id", "rule", lit(CREATED).alias("outcome")
    ).agg(count("*").alias("note_count"), total("amount_total").alias("amount_total"))
    report = outcomes.join(note_totals, ["order_id", "rule", "outcome"], "left").select(
        "order_name",
        "rule",
        "invoice_id",
        "outcome",
        coalesce_zero("note_count", "long").alias("note_count"),
        coalesce_zero("amount_total").alias("amount_total"),
    )
    return StepResult(
        build_document_writes(books, notes),
        report,
        ["order_name"],
        has_outcome(CREATED),
    )


def credit_saved_candidates(
    spark: SparkSession,
    data_dir: str,
    candidates: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Credit saved refund candidates, revalidating each against the current books.

    `candidates` is the output folder of `save_refund_candidates`, or a CSV copy of its result. No
    feed is read, the saved outcomes are ignored, and rows are deduplicated. Each candidate gets the
    first outcome that applies:

    - `rule_not_run`: its rule is not in `rules`, or that rule's lists exclude the order;
    - `order_missing`: the order no longer exists or has a different name;
    - `invoice_missing`: the saved invoice no longer exists or, for a reversal, the order has no moves;
    - `not_in_invoice`: the global invoice does not reference the order;
    - `already_credited`: the order has an active credit note, or gets one from a lower-numbered rule;
    - `not_posted`, `not_stamped`: as in `credit_note_run`;
    - `line_missing`: the order no longer has a line for a refunded product;
    - `created`.

    Returns one row per candidate, with its credit note count and total amount.
    """
    books = Books(spark, data_dir, out_dir)
    candidates_df = saved.read_candidates(spark, candidates)
    options = {"candidates": candidates_df, "rules": rules}
    return run_step(
        books, "credit_saved_candidates", settings, plan_saved_credits, **options
    )
