"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so their state is unbounded and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, which the default 100-class codegen cache would keep recompiling.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `config`."""
    builder = SparkSession.builder.appName("cuadre").config(
        map=RECOMMENDED_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, even if it adds a shuffle, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cuadre-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
