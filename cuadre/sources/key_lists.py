"""Read the accountants' work lists and validate them before any job uses them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import anti_join, union_all
from cuadre.operators.ranking import with_row_number
from cuadre.sources.books import Books
from cuadre.sources.csv_files import read_csv, read_header
from cuadre.sources.schemas import TEXT, WORK_LISTS_SCHEMA, SchemaError, make_struct

_KEY_COLUMNS = ("so_name", "folio", "move_id", "picking_id")


def read_sheet(
    spark: SparkSession, path: str, list_name: str, after_row: int
) -> DataFrame:
    """Read one list as `work_lists` rows, numbered in file order starting after `after_row`.

    The CSV header must contain at least one of the expected columns. Other columns are ignored.
    """
    column_types = {
        f.name: f.dataType
        for f in WORK_LISTS_SCHEMA
        if f.name not in ("row_no", "list_name")
    }
    header = read_header(spark, path)
    if not column_types.keys() & header:
        raise SchemaError(f"{path} has none of the columns {', '.join(column_types)}")
    csv_df = read_csv(
        spark,
        path,
        make_struct(**{name: column_types.get(name, TEXT) for name in header}),
    )
    csv_df = csv_df.select(
        *(column_types.keys() & header),
        "source_file",
        monotonically_increasing_id().alias("line"),
    )
    numbered_df = with_row_number(csv_df, ["source_file", "line"]).withColumns(
        {"row_no": col("position") + after_row, "list_name": lit(list_name)}
    )
    return conform_to_schema(numbered_df, WORK_LISTS_SCHEMA)


def validate_key_lists(work_lists: DataFrame, books: Books) -> DataFrame:
    """Return invalid rows with the first `status` that applies: `blank`, `repeated`, `unknown`."""
    dedup_columns = [column for column in work_lists.columns if column != "row_no"]
    first_rows = (
        work_lists.groupBy(*dedup_columns)
        .agg(F.min("row_no").alias("row_no"))
        .select("row_no")
    )
    unknown_keys = anti_join(
        _unpivot_keys(work_lists), _get_known_keys(books), ["cell", "key"]
    )
    status = (
        when(
            coalesce(*(col(column).cast("string") for column in _KEY_COLUMNS)).isNull(),
            "blank",
        )
        .when(col("is_first").isNull(), "repeated")
        .when(col("is_unknown"), "unknown")
    )
    return (
        work_lists.join(first_rows.withColumn("is_first", lit(True)), "row_no", "left")
        .join(
            unknown_keys.selectExpr("row_no", "true AS is_unknown").distinct(),
            "row_no",
            "left",
        )
        .select(*work_lists.columns, status.alias("status"))
        .filter(col("status").isNotNull())
    )


def _unpivot_keys(work_lists: DataFrame) -> DataFrame:
    """Return `(row_no, cell, key)` per non-null key. Most keys are null and never reach a join."""
    string_keys = work_lists.select(
        "row_no", *(col(column).cast("string") for column in _KEY_COLUMNS)
    )
    return string_keys.unpivot("row_no", list(_KEY_COLUMNS), "cell", "key").dropna(
        subset="key"
    )


def _get_known_keys(books: Books) -> DataFrame:
    orders = books["sale_orders"]
    keys_by_column = {
        "so_name": orders.select("name"),
        "folio": books["fiscal_docs"].select("folio"),
        "move_id": books["moves"].select("id"),
        "picking_id": orders.select(explode("pickings.id")),
    }
    return union_all(
        keys.toDF("key").select(lit(column).alias("cell"), col("key").cast("string"))
        for column, keys in keys_by_column.items()
    )
