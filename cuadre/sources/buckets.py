"""Parquet tables bucketed and sorted by a key, read through the session catalog.

Bucketing metadata exists only in the catalog, which may not outlive the session. Each read
therefore registers the directory as an external table if it is not already registered.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucket key and count. Tables with equal counts join on their keys without a shuffle."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to a new directory, one sorted file per bucket."""
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        writer.sortBy(self.key).saveAsTable(_catalog_name(path), "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory created by `write` as a bucketed table."""
        table_name = _catalog_name(path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(table_name)


def _catalog_name(path: str) -> str:
    return f"cuadre_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
