"""Collect read, shuffle and write metrics for a block of code from Spark's event log."""

import json
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from cuadre.session import get_shared_dir
from cuadre.sources.files import Folder


@dataclass
class IOMetrics:
    """Row counts and shuffle bytes collected by `capture_io_metrics`.

    `rows_by_table` counts rows output by file scans, keyed by snapshot table name (None for other
    files). `rows_written` counts rows written by commits, keyed by table name.
    """

    rows_by_table: Counter = field(default_factory=Counter)
    rows_written: Counter = field(default_factory=Counter)
    shuffled_bytes: int = 0

    @property
    def rows_read(self) -> int:
        return self.rows_by_table.total()


@contextmanager
def capture_io_metrics(spark: SparkSession) -> Iterator[IOMetrics]:
    """Log Spark events while the block runs, and populate the yielded metrics when it exits."""
    io_metrics = IOMetrics()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "metered", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield io_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    lines = (
        line
        for log in log_dir.rglob("*metered")
        if log.is_file()
        for line in log.open()
    )
    scanned_tables, written_tables = {}, {}
    for event in map(json.loads, lines):
        for node, accumulator_id in _iter_output_row_metrics(
            event.get("sparkPlanInfo")
        ):
            if node["nodeName"].startswith("Scan parquet"):
                scan_match = re.search(r"/(\w+)\.parquet", node["metadata"]["Location"])
                scanned_tables[accumulator_id] = scan_match and scan_match[1]
            elif write_match := re.search(
                r"RelationCommand .*/(\w+)/commit=", node["simpleString"]
            ):
                written_tables[accumulator_id] = write_match[1]
        for accumulator_id, row_count in event.get("accumUpdates", []):
            if accumulator_id in written_tables:
                io_metrics.rows_written[written_tables[accumulator_id]] += row_count
        if task_metrics := event.get("Task Metrics"):
            io_metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
        for accumulator in event.get("Task Info", {}).get("Accumulables", []):
            if accumulator["ID"] in scanned_tables:
                io_metrics.rows_by_table[scanned_tables[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


def list_staged_tables(spark: SparkSession) -> set[str]:
    """Return the names of the staged tables in the session's shared directory."""
    names = Folder(spark, get_shared_dir(spark)).names_in(".")
    return {name for name in names if name.startswith("stage-")}


def _iter_output_row_metrics(plan: dict | None) -> Iterator[tuple[dict, int]]:
    if plan:
        for metric in plan["metrics"]:
            if metric["name"] == "number of output rows":
                yield plan, metric["accumulatorId"]
        for child in plan["children"]:
            yield from _iter_output_row_metrics(child)
