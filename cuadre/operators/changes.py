"""Apply change sets to table snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Update the snapshot rows that match on `key` with the columns in `changes`, including nulls.

    `changes` must have one row per key. Keys missing from the snapshot are ignored.
    """
    update_cols = [column for column in changes.columns if column != key]
    updates = changes.select(key, struct(*update_cols).alias("_new"))
    has_update = col("_new").isNotNull()
    values = {
        c: when(has_update, col(f"_new.{c}")).otherwise(col(c)) for c in update_cols
    }
    return (
        snapshot.join(updates, key, "left").withColumns(values).select(snapshot.columns)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )
