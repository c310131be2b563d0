"""Materialize intermediate results to the shared folder so that they survive executor loss."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cuadre.session import make_scratch_path, get_shared_dir

# By default Parquet checks row group size only every 100 rows, and readers load whole row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
# Cleanup callbacks to run when this thread exits its innermost `temporary_stages` block.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, large_rows: bool = False, path: str | None = None
) -> DataFrame:
    """Write `df` as Parquet, to the new folder `path` if one is given, and read it back.

    Unlike a checkpoint, a staged table has a known size. Use it for change sets: Spark broadcasts
    a small one, which avoids shuffling the large target table. Set `large_rows` for rows of
    megabytes each, so that writers and readers hold only a few in memory at a time.
    """
    spark = df.sparkSession
    if not path:
        path = make_scratch_path(spark, "stage")
        if stack := _cleanup_stack.get():
            stack.callback(_delete_staged_table, spark, path)
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables this thread stages inside the block when it exits, even on failure.

    Results needed after the block must be written elsewhere before it exits. Tables staged with an
    explicit `path` are never deleted.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stage_sequentially(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` to `df` in order, staging each result as the input to the next step.

    Once a result is written, the previous result and the step's own staged tables are deleted. At
    most two results exist at a time, and only the last one is kept.
    """
    spark, previous_path = df.sparkSession, None
    for step in steps:
        path = make_scratch_path(spark, "stage")
        with temporary_stages():
            df = stage(step(df), path=path)
        if previous_path:
            _delete_staged_table(spark, previous_path)
        previous_path = path
    return df


def _delete_staged_table(spark: SparkSession, path: str) -> None:
    """Delete a staged table. Only call this with scratch paths generated by this module."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)
