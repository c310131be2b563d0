"""Reports on the source refund feeds, before reconciliation with the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide, when

from cuadre.functions.amounts import MONEY, divide_half_up, total
from cuadre.operators.joins import anti_join, with_match_flag
from cuadre.refunds.feeds import (
    PAYMENTS,
    REFUND_GROUP_KEYS,
    SETTLEMENTS,
    market_refund_group_keys,
    filter_refunded_payments,
    read_refunded_settlements,
    get_sku_refunds,
    with_refund_keys,
)
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books


def settlement_refunds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the period's settlement refunds per marketplace order, including unmatched orders."""
    refunds = read_refunded_settlements(Books(spark, data_dir), settings.period)
    return refunds.groupBy("order_id").agg(
        count("*").alias("row_count"),
        total("refund").alias("refund"),
        F.min("refund_date").alias("first_date"),
        F.max("refund_date").alias("last_date"),
    )


def payment_refunds_by_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the period's refunds per marketplace order or pack and SKU, with the implied units."""
    refunded_amount = col("refunded_amt")
    listed_price = col("listed_price")
    return get_sku_refunds(Books(spark, data_dir), settings.period).select(
        *REFUND_GROUP_KEYS,
        "sku_id",
        "last_modified",
        "paid_amt",
        "refunded_amt",
        "shipping_amt",
        try_divide(refunded_amount.cast("double"), listed_price.cast("double")).alias(
            "ratio"
        ),
        divide_half_up(refunded_amount, listed_price, places=0)
        .cast("long")
        .alias("units"),
    )


def refunds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid and refunded amounts of refunded payments per marketplace order and status."""
    return (
        filter_refunded_payments(Books(spark, data_dir)["payments"])
        .groupBy("order_id", "status_detail", "pay_status")
        .agg(
            count("*").alias("payment_count"),
            total("paid_amt").alias("paid_amt"),
            total("refunded_amt").alias("refunded_amt"),
        )
    )


def feed_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace orders whose refund the credit rules overstate because of duplicate rows.

    `clean_refund` counts each distinct payment once. `joined_refund` counts every payment row once
    per marketplace row, as the rules do; it is derived from row counts, without the fan-out join.
    """
    books = Books(spark, data_dir)
    payments = filter_refunded_payments(books["payments"])
    payment_totals = (
        payments.groupBy(payments.columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("payment_rows"),
            count("*").alias("distinct_payments"),
            total("refunded_amt").alias("clean_refund"),
            total(col("refunded_amt") * col("count")).alias("reported_refund"),
        )
    )
    market_row_counts = (
        books["market_orders"]
        .groupBy("order_id")
        .agg(count("pack_id").alias("market_rows"))
    )
    joined_refund = (col("reported_refund") * col("market_rows")).cast(MONEY)
    return (
        payment_totals.join(market_row_counts, "order_id")
        .filter(joined_refund > col("clean_refund"))
        .select(
            "order_id",
            "payment_rows",
            "distinct_payments",
            "market_rows",
            "clean_refund",
            joined_refund.alias("joined_refund"),
            (joined_refund - col("clean_refund")).cast(MONEY).alias("inflation"),
        )
    )


def orphan_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds of any date that match no sale order, with the reason the lookup failed."""
    books = Books(spark, data_dir)
    order_keys = with_refund_keys(books["sale_orders"])

    def aggregate_by_order(df: DataFrame, feed: str, amount_col: str) -> DataFrame:
        return df.groupBy(lit(feed).alias("feed"), "order_id").agg(
            count("*").alias("row_count"), total(amount_col).alias("refunded")
        )

    market_orders = books["market_orders"].select(
        "order_id", "pack_id", *market_refund_group_keys()
    )
    match_status = (
        with_match_flag(market_orders, order_keys, REFUND_GROUP_KEYS, "reaches")
        .groupBy("order_id")
        .agg(bool_or("reaches").alias("reaches"), count("pack_id").alias("known_packs"))
    )
    reason = (
        when(col("known_packs").isNull(), "no_market_order")
        .when(col("known_packs") == 0, "null_pack")
        .otherwise("no_sale_order")
    )
    payments = aggregate_by_order(
        filter_refunded_payments(books["payments"]), PAYMENTS, "refunded_amt"
    )
    orphan_payments = (
        payments.join(match_status, "order_id", "left")
        .filter(~col("reaches").eqNullSafe(True))
        .select(*payments.columns, reason.alias("reason"))
    )

    settlement_rows = read_refunded_settlements(books).filter(
        col("order_id").isNotNull()
    )
    known_order_ids = books["sale_orders"].selectExpr("channel_order_id AS order_id")
    settlements = aggregate_by_order(settlement_rows, SETTLEMENTS, "refund")
    orphan_settlements = anti_join(
        settlements, known_order_ids, "order_id", skewed=False
    )
    return orphan_payments.unionByName(
        orphan_settlements.withColumn("reason", lit("no_sale_order"))
    )
