"""Data quality checks to run on the source tables before a job relies on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    to_json,
    upper,
)

from cuadre.functions.text import parse_id_list
from cuadre.operators.joins import anti_join, skew_join, union_all
from cuadre.sources.books import Books
from cuadre.sources.output import Replace
from cuadre.sources.schemas import LINE_TABLES_BY_HEADER, SOURCE_TABLES

FAILURES_TABLE = "quality_failures"


def source_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count broken references, mismatched totals and feed rows that the rules would drop.

    Raises `SchemaError` if a table lacks a declared column or type. Failing rows are written to the
    `quality_failures` table as JSON, partitioned by check.
    """
    books = Books(spark, data_dir, out_dir)
    checks = _find_failing_rows(books)
    books.check_schemas([*checks, "products", "move_lines"])
    failures = union_all(
        failed_df.select(
            lit(table).alias("table_name"),
            to_json(struct(*SOURCE_TABLES[table].names)).alias("row"),
            lit(check_name).alias("check_name"),
        )
        for table, table_checks in checks.items()
        for check_name, failed_df in table_checks.items()
    )
    books.commit({FAILURES_TABLE: Replace(failures, partition_by=("check_name",))})

    checked_counts = union_all(
        books[table]
        .agg(count("*").alias("checked"))
        .select(explode(lit(list(table_checks))).alias("check_name"), "checked")
        for table, table_checks in checks.items()
    )
    failed_counts = (
        books[FAILURES_TABLE].groupBy("check_name").agg(count("*").alias("failed"))
    )
    return checked_counts.join(failed_counts, "check_name", "left").fillna(
        0, ["failed"]
    )


def _find_failing_rows(books: Books) -> dict[str, dict[str, DataFrame]]:
    """Return the failing rows, keyed by table name and then by check name."""
    orders = books["sale_orders"]
    lines = books["order_lines"]
    market_orders = books["market_orders"]
    sku_products = books["products"].filter(col("default_code").isNotNull())
    order_totals = _with_line_sum(books, "sale_orders", "price_total")
    balances = _with_line_sum(books, "moves", "balance")
    has_count_mismatch = col("invoice_count") != size(parse_id_list("invoice_ids"))
    product_lines = lines.filter(col("product_id").isNotNull())
    order_names = orders.selectExpr("name AS order_name")
    return {
        "sale_orders": {
            "order_total": order_totals.filter(col("amount_total") != col("line_sum")),
            "order_invoices": orders.filter(has_count_mismatch),
            "order_twice": _find_duplicates(orders, col("channel_order_id")),
        },
        "order_lines": {
            "line_sku": anti_join(
                product_lines, sku_products.selectExpr("id AS product_id"), "product_id"
            )
        },
        "moves": {"move_balance": balances.filter(col("line_sum") != 0)},
        "payments": {
            "payment_order": anti_join(books["payments"], market_orders, "order_id")
        },
        "market_orders": {
            "market_pack": market_orders.filter(col("pack_id").isNull()),
            "market_twice": _find_duplicates(market_orders, col("order_id")),
        },
        "fiscal_docs": {
            "fiscal_twice": _find_duplicates(books["fiscal_docs"], upper("uuid"))
        },
        "order_xref": {
            "xref_order": anti_join(books["order_xref"], order_names, "order_name")
        },
    }


def _with_line_sum(books: Books, table: str, amount_col: str) -> DataFrame:
    _, foreign_key = LINE_TABLES_BY_HEADER[table]

    def join_line_sums(headers: DataFrame, lines: DataFrame) -> DataFrame:
        sums = lines.groupBy(col(foreign_key).alias("id")).agg(
            F.sum(amount_col).alias("line_sum")
        )
        return headers.join(sums, "id", "left")

    return books.with_lines(table, join_line_sums).withColumn(
        "line_sum", coalesce("line_sum", lit(0))
    )


def _find_duplicates(df: DataFrame, key: Column) -> DataFrame:
    """Return all rows whose non-null key occurs more than once."""
    keyed_df = df.withColumn("key", key)
    duplicate_keys = keyed_df.groupBy("key").count().filter(col("count") > 1)
    return skew_join(keyed_df, duplicate_keys, "key", "left_semi")
