"""Streaming jobs for fiscal documents and their files, tolerant of late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    sequence,
    upper,
    when,
)

from cuadre.functions.amounts import billable_units
from cuadre.functions.dates import month_index, seconds_between
from cuadre.functions.erp import awaits_invoice
from cuadre.operators.as_of import with_next_event
from cuadre.operators.joins import semi_join, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import first_per_key
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Append, OutputFolder, Replace, TableWrite, open_output
from cuadre.sources.schemas import ID, TEXT, TIME, make_struct
from cuadre.sources.shared_folder import filter_xml_files
from cuadre.streaming.runner import (
    LandingZone,
    run_available_now,
    get_latest_states,
    upsert_rows,
)

_COVERAGE_SCHEMA = make_struct(
    order_name=TEXT, document_count=ID, unit_count=ID, last_issued=TIME, status=TEXT
)
_ARRIVALS_SCHEMA = make_struct(
    path=TEXT, uuid=TEXT, issued_at=TIME, delay_seconds=ID, size=ID
)
_FILE_EVENTS_TABLE = "fiscal_file_sightings"


def follow_fiscal_unit_coverage(
    spark: SparkSession,
    data_dir: str,
    landing: LandingZone,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track which uninvoiced orders have enough fiscal documents for per-unit invoicing.

    An order's status is `waiting`, `ready` or `surplus` when its distinct document count is less
    than, equal to or greater than its billable unit count, respectively.
    """
    books = Books(spark, data_dir, out_dir)
    table = "fiscal_unit_coverage"
    documents = (
        landing.stream(spark, "fiscal_docs")
        .filter((col("series") == settings.per_unit_series) & col("folio").isNotNull())
        .withColumn("uuid", upper("uuid"))
    )
    # Deduplicate only for the count: a duplicate uuid may still have a later issue timestamp.
    distinct_documents = documents.select("folio", "uuid").dropDuplicates()
    folio_stats = (
        distinct_documents.unionByName(
            documents.select("folio", "issued_at"), allowMissingColumns=True
        )
        .groupBy("folio")
        .agg(
            count("uuid").alias("document_count"),
            F.max("issued_at").alias("last_issued"),
        )
    )
    status = (
        when(col("document_count") < col("unit_count"), "waiting")
        .when(col("document_count") == col("unit_count"), "ready")
        .otherwise("surplus")
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        orders = skew_join(
            _get_units_to_invoice(books), get_latest_states(pending, "folio"), "folio"
        )
        updates = orders.withColumn("status", status)
        return {
            table: Replace(
                upsert_rows(
                    books.output, table, _COVERAGE_SCHEMA, updates, "order_name"
                )
            )
        }

    return run_available_now(landing, books.output, table, folio_stats, merge)


def _get_units_to_invoice(books: Books) -> DataFrame:
    """Return each closed, uninvoiced order with its expected folio and billable unit count."""
    lines_by_order = books["order_lines"].groupBy(col("order_id").alias("id"))
    unit_counts = lines_by_order.agg(F.sum(billable_units()).alias("unit_count"))
    return (
        books["sale_orders"]
        .filter(awaits_invoice())
        .join(unit_counts, "id", "left")
        .selectExpr(
            "name AS order_name", "channel_order_reference AS folio", "unit_count"
        )
        .fillna(0, ["unit_count"])
    )


def follow_fiscal_file_arrivals(
    spark: SparkSession,
    landing: LandingZone,
    out_dir: str | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Match issued documents to the XML files that arrive within `within_days` days of issue.

    Either side may arrive first or arbitrarily late, so both are stored as compact events in a
    table partitioned by month: a uuid and timestamp, plus path and size for files. Each run reads
    only the partitions around its new events. A stream-stream join would instead pair every
    duplicate of a hot uuid with every file of that name.
    """
    output = open_output(spark, out_dir)
    table = "fiscal_file_arrivals"
    documents = landing.stream(spark, "fiscal_docs")
    issue_events = documents.selectExpr("upper(uuid) AS uuid", "issued_at AS time")
    file_events = filter_xml_files(landing.stream(spark, "folder_files")).selectExpr(
        "uuid", "modified_at AS time", "path", "octet_length(content) AS size"
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        new_events = pending.select(file_events.columns)
        matched = _match_files_to_issue_events(
            _union_with_stored_events(new_events, output, within_days), within_days
        )
        if table in output:
            # A file's existing match may be an issue event older than the partitions just read.
            matched = stage(matched.select(_ARRIVALS_SCHEMA.names))
            existing_matches = output.read(table).join(matched, "path", "left_semi")
            matched = first_per_key(
                matched.unionByName(existing_matches), ["path"], ["issued_at"]
            )
        events_by_month = new_events.withColumn("month", month_index("time")).hint(
            "rebalance", "month"
        )
        return {
            table: Replace(
                upsert_rows(output, table, _ARRIVALS_SCHEMA, matched, "path")
            ),
            _FILE_EVENTS_TABLE: Append(events_by_month, partition_by=("month",)),
        }

    events = file_events.unionByName(issue_events, allowMissingColumns=True)
    return run_available_now(landing, output, table, events, merge)


def _union_with_stored_events(
    new_events: DataFrame, output: OutputFolder, within_days: int
) -> DataFrame:
    """Union new events with stored events for the same uuids from nearby month partitions."""
    if _FILE_EVENTS_TABLE not in output:
        return new_events
    interval = make_dt_interval(lit(within_days))
    month_range = sequence(
        month_index(col("time") - interval), month_index(col("time") + interval)
    )
    # Safe to collect: the number of distinct months does not grow with the row count.
    months = [
        month
        for (month,) in new_events.select(explode(month_range)).distinct().collect()
    ]
    stored_events = (
        output.read(_FILE_EVENTS_TABLE).filter(col("month").isin(months)).drop("month")
    )
    return semi_join(stored_events, new_events, "uuid").unionByName(new_events)


def _match_files_to_issue_events(events: DataFrame, within_days: int) -> DataFrame:
    """Match each file to its uuid's earliest issue event (null path) in the lookback window."""
    file_events = events.filter(col("path").isNotNull()).withColumns(
        {
            "modified_at": col("time"),
            "time": col("time") - make_dt_interval(lit(within_days)),
        }
    )
    issue_events = events.filter(col("path").isNull())
    return (
        with_next_event(file_events, issue_events, "uuid", "time", "issued_at")
        .filter(col("issued_at") <= col("modified_at"))
        .withColumn("delay_seconds", seconds_between("issued_at", "modified_at"))
    )
