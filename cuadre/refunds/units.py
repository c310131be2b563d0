"""Infer how many whole units of an order's products a partial refund covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct

from cuadre.functions.amounts import (
    MONEY,
    QUANTITY,
    divide_half_up,
    exceeds,
    total,
    is_valid_unit_count,
)
from cuadre.functions.erp import is_goods
from cuadre.operators.joins import skew_join
from cuadre.refunds.feeds import PAYMENTS, REFUND_GROUP_KEYS, SETTLEMENTS
from cuadre.settings import Settings
from cuadre.sources.books import Books


def _is_partial(settings: Settings) -> Column:
    """Check that the order total exceeds both the gross and net refund beyond the tolerance."""
    tolerance = settings.tolerance
    return exceeds("order_total", "gross", tolerance) & exceeds(
        "order_total", "net", tolerance
    )


def aggregate_order_products(
    lines: DataFrame, settings: Settings, *order_columns: str
) -> DataFrame:
    """Aggregate order lines by order and product, excluding text lines and shipping.

    Returns the `ordered` quantity, its `price_total`, the `unit_price` with tax (a ratio of sums,
    null for zero quantity) and the product's first line. `order_columns` are passed through.
    """
    unit_price = divide_half_up(col("price_total"), col("ordered"))
    return (
        lines.filter(is_goods(settings))
        .groupBy("order_id", "product_id", *order_columns)
        .agg(
            total("product_qty", QUANTITY).alias("ordered"),
            total("price_total").alias("price_total"),
            F.min(struct("sequence", "id"))["id"].alias("order_line_id"),
        )
        .withColumn("unit_price", unit_price.cast(MONEY))
    )


def get_partially_refunded_products(
    books: Books, refunds: DataFrame, settings: Settings
) -> DataFrame:
    """Return `aggregate_order_products` for the partially refunded orders, once per feed."""
    order_columns = ["order_name", "feed", "gross", *REFUND_GROUP_KEYS]
    partial_refunds = refunds.filter(_is_partial(settings)).select(
        "order_id", *order_columns
    )
    lines = skew_join(
        books["order_lines"].drop("order_name"), partial_refunds, "order_id"
    )
    return aggregate_order_products(lines, settings, *order_columns)


def infer_payment_refund_units(
    books: Books, products: DataFrame, sku_refunds: DataFrame, settings: Settings
) -> DataFrame:
    """Infer each product's refunded units from the payment feed's refund for its SKU."""
    skus = books["products"].selectExpr("id AS product_id", "default_code AS sku_id")
    sku_products = products.filter(col("feed") == PAYMENTS).join(skus, "product_id")
    quantity = divide_half_up(col("refunded_amt"), col("unit_price"))
    return _filter_whole_units(
        skew_join(sku_products, sku_refunds, [*REFUND_GROUP_KEYS, "sku_id"]),
        quantity,
        settings,
    )


def infer_settlement_refund_units(products: DataFrame, settings: Settings) -> DataFrame:
    """Infer refunded units for single-product orders only, as the settlement feed has no SKU."""
    single_product_orders = (
        products.filter(col("feed") == SETTLEMENTS)
        .groupBy("order_id")
        .agg(count("*").alias("products"), first(struct("*")).alias("product"))
        .filter(col("products") == 1)
        .select("product.*", col("product.gross").alias("refunded_amt"))
    )
    quantity = divide_half_up(col("gross") * col("ordered"), col("price_total"))
    return _filter_whole_units(single_product_orders, quantity, settings)


def _filter_whole_units(
    products: DataFrame, quantity: Column, settings: Settings
) -> DataFrame:
    return (
        products.withColumn("quantity", quantity)
        .filter(is_valid_unit_count("quantity", settings.max_refund_units))
        .select(
            "order_id",
            "order_name",
            "feed",
            "product_id",
            "order_line_id",
            "refunded_amt",
            "unit_price",
            col("quantity").cast("int"),
        )
    )
