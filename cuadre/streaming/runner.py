"""Read a landing zone as a stream and run a job's streaming queries over all available data.

Running aggregates are held in Spark's state store. A micro-batch reads no stored tables: it only
appends its updated rows to a pending table. Once the stream has caught up, those rows are merged
into the target table, so the static joins and final write happen once per run, not once per batch.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cuadre.operators.changes import conform_to_schema
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import first_per_key
from cuadre.sources.output import Append, OutputFolder, Replace, TableWrite
from cuadre.sources.schemas import SOURCE_TABLES

# Set this column to true on a row to delete its key from the table.
DELETE_FLAG_COLUMN = "_delete"

_BATCH_ID_COLUMN = "_batch"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, with one subdirectory per table."""

    path: str
    files_per_batch: int = 1000
    # Cannot be changed after a stream's first start. Defaults to the shuffle partition count.
    state_partitions: int | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""
        return (
            spark.readStream.schema(SOURCE_TABLES[table])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(f"{self.path}/{table}")
        )


def quarantine_path(output: OutputFolder, table: str) -> str:
    """Return the path of the plain Parquet directory that holds a table's rejected rows."""
    return f"{output.path}/quarantine/{table}"


def run_available_now(
    landing: LandingZone,
    output: OutputFolder,
    table: str,
    stream: DataFrame,
    merge: Callable[[DataFrame], dict[str, TableWrite]],
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Run `stream` on all data that arrived since the last run and return the updated `table`.

    `merge` receives the pending micro-batch rows and returns the writes to commit exactly once.
    `rejected` rows are written to the table's quarantine by Spark's file sink, also exactly once.
    """
    pending_table = f"{table}_pending"
    merged_marker = f"{table}_merged"
    writer = stream.writeStream.outputMode("update").foreachBatch(
        partial(set_aside, output, pending_table)
    )
    writers = {table: writer}
    if rejected is not None:
        quarantine_writer = rejected.writeStream.option(
            "path", quarantine_path(output, table)
        )
        writers[f"{table}_quarantine"] = quarantine_writer.format("parquet")
    _run(landing, output, writers)

    if table not in output or output.mark(pending_table) != output.mark(merged_marker):
        empty_df = conform_to_schema(output.spark.range(0), stream.schema).withColumn(
            _BATCH_ID_COLUMN, lit(0)
        )
        pending_df = output.read(pending_table) if pending_table in output else empty_df
        output.commit(
            merge(pending_df) | {pending_table: Replace(empty_df)},
            {merged_marker: output.mark(pending_table)},
        )
    return output.read(table)


def set_aside(
    output: OutputFolder, pending: str, batch: DataFrame, batch_id: int
) -> None:
    """Append a batch to the pending table idempotently: a replay overwrites the earlier write."""
    batch_with_id = batch.withColumn(_BATCH_ID_COLUMN, lit(batch_id))
    output.commit(
        {pending: Append(batch_with_id, slot=f"batch {batch_id}")}, {pending: batch_id}
    )


def get_latest_states(pending: DataFrame, key: str) -> DataFrame:
    """Return each key's streaming aggregate from the latest batch that updated it."""
    return first_per_key(pending, [key], [-col(_BATCH_ID_COLUMN)])


def upsert_rows(
    output: OutputFolder, table: str, schema: StructType, updates: DataFrame, key: str
) -> DataFrame:
    """Return the stored table, if any, with `updates` upserted by `key` and flagged keys deleted."""
    if table in output:
        updates = stage(updates)
    upserts = conform_to_schema(
        (
            updates.filter(~col(DELETE_FLAG_COLUMN))
            if DELETE_FLAG_COLUMN in updates.columns
            else updates
        ),
        schema,
    )
    if table not in output:
        return upserts
    return upserts.unionByName(output.read(table).join(updates, key, "left_anti"))


def _run(
    landing: LandingZone, output: OutputFolder, writers: dict[str, DataStreamWriter]
) -> None:
    queries = []
    try:
        with _override_state_partitions(output.spark, landing.state_partitions):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{output.path}/_streams/{name}"
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_state_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Override shuffle partitions on the session, since streams inherit it and have no such option."""
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_count)
