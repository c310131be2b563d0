"""Streaming job that tracks current order states from incoming ERP export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from cuadre.sources.erp_export import last_record_with_field, read_export_lines
from cuadre.sources.output import Replace, TableWrite, open_output
from cuadre.sources.schemas import ID, TEXT, TIME, make_struct
from cuadre.sources.shared_folder import FolderTable
from cuadre.streaming.runner import (
    DELETE_FLAG_COLUMN,
    LandingZone,
    run_available_now,
    get_latest_states,
    upsert_rows,
)

_STATES_SCHEMA = make_struct(id=ID, state=TEXT, last_write=TIME, record_count=ID)


def follow_order_states(
    spark: SparkSession, landing: LandingZone, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each order's latest state. Malformed lines are quarantined.

    Records are ordered by event time, so a late-arriving record never overwrites a newer one.
    A deleted id remains in the state store as a tombstone, so later records cannot restore it.
    """
    output = open_output(spark, out_dir)
    table = "order_states"
    lines = read_export_lines(
        FolderTable(landing.stream(spark, "folder_files")), ["state"]
    )
    states = (
        lines.filter("valid")
        .groupBy("id")
        .agg(
            last_record_with_field("state")["state"].alias("state"),
            F.max("write_date").alias("last_write"),
            count("*").alias("record_count"),
            bool_or("deleted").alias(DELETE_FLAG_COLUMN),
        )
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        return {
            table: Replace(
                upsert_rows(
                    output,
                    table,
                    _STATES_SCHEMA,
                    get_latest_states(pending, "id"),
                    "id",
                )
            )
        }

    malformed_lines = lines.filter(~col("valid")).select("path", "line_no", "raw")
    return run_available_now(
        landing, output, table, states, merge, rejected=malformed_lines
    )
