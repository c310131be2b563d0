"""Read the two refund feeds and match their rows to sale orders.

The payment feed reports payments per marketplace order. A marketplace order is either standalone
or part of a pack, and the ERP imports each standalone order or pack as one sale order. The
settlement feed reports signed amounts per marketplace order. Both are aggregated by
`(level, refund_key)` before they are joined to the orders, so every join here is many-to-one.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from cuadre.functions.amounts import MONEY, total
from cuadre.functions.dates import day_of, in_period, parse_day_first, year_month
from cuadre.functions.erp import first_invoice_id
from cuadre.operators.joins import semi_join, skew_join, union_all
from cuadre.settings import Period
from cuadre.sources.books import Books

PAYMENTS = "payments"
SETTLEMENTS = "settlements"
FEEDS = (PAYMENTS, SETTLEMENTS)

# The feed's sentinel for "not in a pack". A null pack is unknown and belongs to no group.
NO_PACK = "None"
MODIFIED_COLUMN = "payment_date_last_modified"
REFUND_GROUP_KEYS = ["level", "refund_key"]
# Partition columns: the month (yyyymm) for both feeds, and a flag that separates refunds from
# the far more numerous other payments.
MONTH_COLUMN = "ym"
REFUNDED_COLUMN = "refunded"

_PAYMENT_AMOUNT_COLUMNS = ("paid_amt", "refunded_amt", "shipping_amt")


def filter_refunded_payments(
    payments: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return payments with a positive refund, optionally only those last modified in `period`."""
    refunded = payments.filter(col("refunded_amt") > 0)
    return refunded.filter(in_period(MODIFIED_COLUMN, period)) if period else refunded


def partition_payments(payments: DataFrame) -> DataFrame:
    """Add the partition columns `REFUNDED_COLUMN` (1 or 0) and `MONTH_COLUMN`, and rebalance."""
    refunded_flag = when(col("refunded_amt") > 0, 1).otherwise(0)
    keyed = payments.withColumns(
        {REFUNDED_COLUMN: refunded_flag, MONTH_COLUMN: year_month(MODIFIED_COLUMN)}
    )
    return keyed.hint("rebalance", REFUNDED_COLUMN, MONTH_COLUMN)


def read_refunded_payments(books: Books, period: Period | None = None) -> DataFrame:
    """Read refunded payments, pruning partitions of data written with `partition_payments`."""

    def prune_partitions(df: DataFrame) -> DataFrame:
        if MONTH_COLUMN not in df.columns:
            return df
        return df.filter(
            (col(REFUNDED_COLUMN) == 1) & _month_partition_filter(period)
        ).drop(REFUNDED_COLUMN, MONTH_COLUMN)

    return filter_refunded_payments(
        union_all(map(prune_partitions, books.pieces(PAYMENTS))), period
    )


def _month_partition_filter(period: Period | None) -> Column:
    if period is None:
        return lit(True)
    return col(MONTH_COLUMN).between(
        *(day.year * 100 + day.month for day in (period.start, period.end))
    )


def market_refund_group_keys() -> list[Column]:
    """Return a marketplace order's `level` and `refund_key`: its pack, or itself if standalone."""
    is_standalone = col("pack_id") == NO_PACK
    return [
        when(is_standalone, "order").otherwise("pack").alias("level"),
        when(is_standalone, col("order_id"))
        .otherwise(col("pack_id"))
        .alias("refund_key"),
    ]


def aggregate_payment_groups(
    payments: DataFrame, market_orders: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate payments by standalone marketplace order or pack, and by `extra_keys`.

    A payment counts once for each row that `market_orders` has for its order. Payments are
    pre-aggregated per order, which gives the same totals without a many-to-many join.
    """
    return roll_up_order_totals(
        aggregate_payments_per_order(payments), market_orders, *extra_keys
    )


def aggregate_payments_per_order(payments: DataFrame) -> DataFrame:
    """Return the payment count, total amounts and last modified time per marketplace order."""
    return payments.groupBy("order_id").agg(
        count("*").alias("row_count"),
        *(total(amount).alias(amount) for amount in _PAYMENT_AMOUNT_COLUMNS),
        F.max(MODIFIED_COLUMN).alias("last_modified"),
    )


def roll_up_order_totals(
    order_totals: DataFrame, market_orders: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up `aggregate_payments_per_order` output by standalone order or pack and `extra_keys`."""
    return (
        skew_join(
            market_orders.filter(col("pack_id").isNotNull()), order_totals, "order_id"
        )
        .groupBy(*market_refund_group_keys(), *extra_keys)
        .agg(
            *payment_rollup_aggregates(),
            F.sum(col("sku_unit_price") * col("row_count")).alias("listed_price"),
        )
    )


def payment_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll payment subtotals up to a coarser grain."""
    return [
        F.sum("row_count").alias("row_count"),
        *(total(amount).alias(amount) for amount in _PAYMENT_AMOUNT_COLUMNS),
        F.max("last_modified").alias("last_modified"),
    ]


def parse_settlements(settlements: DataFrame) -> DataFrame:
    """Add `refund_date` (null if unparseable) and the signed `refund` amount."""
    refund = (col("fees") - col("total")).cast(MONEY)
    return settlements.withColumns(
        {"refund_date": parse_day_first("date_text"), "refund": refund}
    )


def partition_settlements(parsed: DataFrame) -> DataFrame:
    """Add the partition column `MONTH_COLUMN` to parsed settlements, and rebalance."""
    return parsed.withColumn(MONTH_COLUMN, year_month("refund_date")).hint(
        "rebalance", MONTH_COLUMN
    )


def read_refunded_settlements(books: Books, period: Period | None = None) -> DataFrame:
    """Read the settlements that refund a buyer. Amounts returned to the seller are not netted.

    Data written with `partition_settlements` is pruned to the period's months and not parsed again.
    """

    def prune_or_parse(df: DataFrame) -> DataFrame:
        df = (
            df.filter(_month_partition_filter(period))
            if MONTH_COLUMN in df.columns
            else parse_settlements(df)
        )
        return df.select("order_id", "refund_date", "refund")

    refunded = union_all(map(prune_or_parse, books.pieces(SETTLEMENTS))).filter(
        col("refund") > 0
    )
    return refunded.filter(in_period("refund_date", period)) if period else refunded


def with_refund_keys(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per `(level, refund_key)` that a feed may report it under."""

    def build_key(level: str, value: Column) -> Column:
        return struct(lit(level).alias("level"), value.alias("refund_key"))

    order_key = build_key("order", col("channel_order_id"))
    pack_key = build_key("pack", nullif(col("pack_id"), lit(NO_PACK)))
    return orders.select("*", inline(array(order_key, pack_key))).filter(
        col("refund_key").isNotNull()
    )


def get_sku_refunds(books: Books, period: Period) -> DataFrame:
    """Return the period's payment refunds per standalone marketplace order or pack and SKU."""
    payments = read_refunded_payments(books, period)
    return aggregate_payment_groups(payments, books["market_orders"], "sku_id")


def get_order_refunds(
    books: Books,
    period: Period,
    feeds: Collection[str] = FEEDS,
    sku_refunds: DataFrame | None = None,
) -> DataFrame:
    """Return one row per sale order and feed that refunded it in the period.

    `gross` is the refund and `net` the refund less the buyer's shipping. Each comes from the match
    on the order's marketplace id, falling back to its pack if null. `level` and `refund_key`
    identify the source group of `gross`. Pass `sku_refunds` to reuse a `get_sku_refunds` result.
    """
    feed_refunds = []
    if PAYMENTS in feeds:
        feed_refunds.append(_get_payment_refunds(books, period, sku_refunds))
    if SETTLEMENTS in feeds:
        feed_refunds.append(_get_settlement_refunds(books, period))
    orders = books["sale_orders"].selectExpr(
        "id AS order_id",
        "name AS order_name",
        "amount_total AS order_total",
        "team_id AS order_team_id",
        "team_name AS order_team_name",
        "channel_order_reference AS marketplace_reference",
        "channel_order_id",
        "pack_id",
        "invoice_ids",
        "invoice_count",
    )
    is_order_level = col("level") == "order"

    def prefer_order_level(column: str) -> Column:
        return coalesce(F.max(when(is_order_level, col(column))), F.max(column)).alias(
            column
        )

    has_order_refund = col("has_own_refund")
    derived_columns = {
        "level": when(has_order_refund, "order").otherwise("pack"),
        "refund_key": when(has_order_refund, col("channel_order_id")).otherwise(
            col("pack_id")
        ),
        "first_invoice_id": first_invoice_id(),
    }
    return (
        skew_join(with_refund_keys(orders), union_all(feed_refunds), REFUND_GROUP_KEYS)
        .groupBy(*orders.columns, "feed")
        .agg(
            bool_or(is_order_level).alias("has_own_refund"),
            *map(prefer_order_level, ["gross", "net", "refund_date"]),
        )
        .withColumns(derived_columns)
        .drop("has_own_refund", "channel_order_id", "pack_id", "invoice_ids")
    )


def _get_payment_refunds(
    books: Books, period: Period, sku_refunds: DataFrame | None
) -> DataFrame:
    if sku_refunds is None:
        payments = read_refunded_payments(books, period)
        groups = aggregate_payment_groups(payments, books["market_orders"])
    else:
        groups = sku_refunds.groupBy(*REFUND_GROUP_KEYS).agg(
            *payment_rollup_aggregates()
        )
    return groups.select(
        lit(PAYMENTS).alias("feed"),
        *REFUND_GROUP_KEYS,
        col("refunded_amt").alias("gross"),
        (col("refunded_amt") - col("shipping_amt")).cast(MONEY).alias("net"),
        day_of("last_modified").alias("refund_date"),
    )


def _get_settlement_refunds(books: Books, period: Period) -> DataFrame:
    return (
        read_refunded_settlements(books, period)
        .groupBy(col("order_id").alias("refund_key"))
        .agg(total("refund").alias("gross"), F.max("refund_date").alias("refund_date"))
        .withColumns(
            {"feed": lit(SETTLEMENTS), "level": lit("order"), "net": col("gross")}
        )
    )


def get_refunded_keys(books: Books, period: Period | None = None) -> DataFrame:
    """Return every `(level, refund_key)` with a refund in either feed. May contain duplicates."""
    payment_order_ids = read_refunded_payments(books, period).select("order_id")
    settlement_order_ids = read_refunded_settlements(books, period).select("order_id")
    pack_ids = semi_join(books["market_orders"], payment_order_ids, "order_id").select(
        "pack_id"
    )
    return union_all(
        ids.toDF("refund_key").withColumn("level", lit(level))
        for level, ids in [
            ("order", payment_order_ids),
            ("order", settlement_order_ids),
            ("pack", pack_ids),
        ]
    )


def get_refunded_order_ids(books: Books) -> DataFrame:
    """Return the `id` of every order ever refunded in either feed. An id may appear twice."""
    keyed_orders = with_refund_keys(books["sale_orders"])
    return semi_join(keyed_orders, get_refunded_keys(books), REFUND_GROUP_KEYS).select(
        "id"
    )
