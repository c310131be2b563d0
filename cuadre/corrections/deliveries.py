"""Corrections for delivered quantities and stock pickings that the warehouse never reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    posexplode,
    transform,
    upper,
    when,
)

from cuadre.functions.amounts import QUANTITY, total
from cuadre.functions.dates import in_period, start_of_day
from cuadre.functions.erp import is_goods
from cuadre.operators.joins import semi_join
from cuadre.operators.ranking import first_per_key
from cuadre.settings import Settings


def is_undelivered(settings: Settings) -> Column:
    """Match order lines for goods with a positive ordered quantity and nothing delivered."""
    return (
        is_goods(settings) & (col("product_uom_qty") > 0) & (col("qty_delivered") == 0)
    )


def is_closed_in_period(settings: Settings) -> Column:
    """Match closed orders created in the period, whose goods should already have shipped."""
    return (col("state") == "done") & in_period("create_date", settings.period)


def find_undelivered_orders(
    orders: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Find the period's closed orders with undelivered goods and no return or unfinished picking."""

    def is_unfinished_or_return(picking: Column) -> Column:
        is_return = upper(picking["name"]).contains("/RET/")
        return (picking["state"] != "done") | ((picking["state"] == "done") & is_return)

    candidate_orders = orders.filter(
        is_closed_in_period(settings)
        & ~coalesce(exists("pickings", is_unfinished_or_return), lit(False))
    )
    undelivered_totals = (
        lines.filter(is_undelivered(settings))
        .groupBy("order_id")
        .agg(
            count("*").alias("undelivered_lines"),
            total("product_uom_qty", QUANTITY).alias("undelivered_qty"),
        )
    )
    order_names = candidate_orders.selectExpr("id AS order_id", "name AS order_name")
    return order_names.join(undelivered_totals, "order_id")


def build_before_images(
    orders: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Build an audit log row with the pre-update values of each line of `orders`."""
    line_values = lines.drop("name", "order_name").withColumnRenamed("id", "order_line")
    return line_values.join(
        orders.withColumnRenamed("id", "order_id"), "order_id"
    ).select(
        "order_id",
        "name",
        "state",
        "product_id",
        "product_name",
        "product_uom_qty",
        "qty_delivered",
        "qty_invoiced",
        "price_unit",
        "price_subtotal",
        "partner_id",
        "partner_name",
        "date_order",
        "order_line",
        start_of_day(settings.run_date).alias("date_modified"),
    )


def build_full_delivery_changes(before_images: DataFrame) -> DataFrame:
    """Build `order_lines` updates that mark the lines in `before_images` as fully delivered."""
    return before_images.selectExpr(
        "order_line AS id", "product_uom_qty AS qty_delivered"
    )


def find_pickings(work_list: DataFrame, orders: DataFrame) -> DataFrame:
    """Return an outcome per listed picking, with its `order_id` and array index (`place`)."""
    listed_ids = work_list.select("picking_id").dropna().distinct()
    pickings = orders.select(
        col("id").alias("order_id"),
        col("name").alias("order_name"),
        posexplode("pickings").alias("place", "picking"),
    ).withColumn("picking_id", col("picking.id"))
    matched = semi_join(pickings, listed_ids, "picking_id")
    deduplicated = first_per_key(matched, ["picking_id"], ["order_id", "place"])
    state = col("picking.state")
    outcome = (
        when(col("order_id").isNull(), "picking_missing")
        .when(state == "done", "already_done")
        .when(state == "cancel", "cancelled")
        .otherwise("validated")
    )
    return listed_ids.join(deduplicated, "picking_id", "left").select(
        "picking_id",
        outcome.alias("outcome"),
        "order_name",
        col("picking.name").alias("picking_name"),
        state.alias("old_state"),
        when(outcome == "validated", "done").otherwise(state).alias("new_state"),
        "order_id",
        "place",
    )


def mark_pickings_done(orders: DataFrame, validated: DataFrame) -> DataFrame:
    """Return `orders` with the picking at each validated `(order_id, place)` marked as done."""
    indices_by_order = validated.groupBy(col("order_id").alias("id")).agg(
        collect_list("place").alias("places")
    )

    def mark_done(picking: Column, index: Column) -> Column:
        done_picking = picking.withField("state", lit("done"))
        return when(array_contains("places", index), done_picking).otherwise(picking)

    joined = orders.join(indices_by_order, "id", "left")
    return joined.withColumn("pickings", transform("pickings", mark_done)).select(
        orders.columns
    )
