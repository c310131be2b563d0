"""Commit a job's changes together with its report.

Every plan is idempotent: rerunning it on books that it has already updated changes nothing.
Completion markers therefore only save time; they are never needed for correctness.
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from cuadre.operators.joins import anti_join, semi_join
from cuadre.settings import Settings
from cuadre.sources.books import FEED_TABLES, Books
from cuadre.sources.output import Append, TableWrite
from cuadre.sources.shared_folder import shared_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """A step's pending writes and a report covering every input."""

    writes: dict[str, TableWrite]
    report: DataFrame
    # The report's key columns, which identify an input, and a predicate for rows that made a change.
    subject: list[str]
    acted: Column
    # Writes that must be committed before any of the others start, such as an audit log.
    write_ahead: dict[str, TableWrite] = field(default_factory=dict)


Plan = Callable[..., StepResult]


def run_step(
    books: Books, job: str, settings: Settings, plan: Plan, **options
) -> DataFrame:
    """Commit `plan(books, settings, **options)` with its report, and return that report.

    The report is stored in `reports/<job>`, partitioned by run date. Every run rereads its input.
    """
    _commit_step(books, job, settings, plan(books, settings, **options), "done")
    return _read_stored_report(books, job, settings)


def resume_step(
    books: Books, job: str, settings: Settings, plan: Plan, **options
) -> DataFrame:
    """Like `run_step`, but skip a completed step of a longer run unless a feed or list changed."""
    fingerprint = books.once(
        "feed_stamp", lambda full_books: _input_fingerprint(full_books, settings)
    )
    request_hash = hashlib.sha256(
        repr((job, settings, options, fingerprint)).encode()
    ).hexdigest()
    if books.output.mark(_marker_key(job, settings)) == request_hash:
        logger.info(
            "%s is already done in %s", _marker_key(job, settings), books.output.path
        )
    else:
        _commit_step(
            books, job, settings, plan(books, settings, **options), request_hash
        )
    return _read_stored_report(books, job, settings)


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching report rows with the given outcome."""
    return col("outcome") == outcome


def report_table_name(job: str) -> str:
    """Return the name of the table that holds a job's reports for all run dates."""
    return f"reports/{job}"


def _input_fingerprint(books: Books, settings: Settings) -> str:
    """Return a fingerprint of the feeds, the lists and the files in any configured shared folder."""
    fingerprint = books.stamp(FEED_TABLES)
    if settings.shared_folder is not None:
        listing = shared_folder(books, settings).listing
        fingerprint += str(
            listing.agg(bit_xor(xxhash64("path", "modified_at"))).first()[0]
        )
    return fingerprint


def _marker_key(job: str, settings: Settings) -> str:
    return f"{job}@{settings.run_date}"


def _commit_step(
    books: Books, job: str, settings: Settings, result: StepResult, marker_value: str
) -> None:
    """Commit a step's writes and report, and set the job's completion marker to `marker_value`."""
    marker_key = _marker_key(job, settings)
    report = result.report
    if result.write_ahead:
        books.commit(result.write_ahead)
    if books.output.mark(marker_key):
        report = _merge_earlier_actions(
            result, _read_stored_report(books, job, settings)
        )
    dated_report = report.withColumn("run_date", lit(settings.run_date))
    report_write = Append(
        dated_report, partition_by=("run_date",), slot=settings.run_date.isoformat()
    )
    books.commit(
        result.writes | {report_table_name(job): report_write},
        {marker_key: marker_value},
    )
    logger.info(
        "%s changed %s in %s", marker_key, ", ".join(result.writes), books.output.path
    )


def _read_stored_report(books: Books, job: str, settings: Settings) -> DataFrame:
    reports = books.output.read(report_table_name(job))
    return reports.filter(col("run_date") == settings.run_date).drop("run_date")


def _merge_earlier_actions(result: StepResult, previous_report: DataFrame) -> DataFrame:
    """Keep an earlier run's actions in the day's report, since a rerun finds them already applied."""
    previous_actions = anti_join(
        previous_report.filter(result.acted),
        result.report.filter(result.acted),
        result.subject,
    )
    retained_df = semi_join(previous_report, previous_actions, result.subject)
    current_df = anti_join(result.report, previous_actions, result.subject)
    return current_df.unionByName(retained_df).select(result.report.columns)
