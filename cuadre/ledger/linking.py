"""Link documents to the orders that they bill or credit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_set,
    size,
    sort_array,
)

from cuadre.functions.text import format_id_list, parse_id_list


def append_invoice_ids(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(id, name, old_ids, new_ids)` for each order with an `(order_id, move_id)` in `links`.

    New IDs are appended in ascending order, because the credit rules treat an order's first ID as
    the invoice that billed it. IDs are deduplicated.
    """
    move_ids_by_order = links.groupBy(col("order_id").alias("id")).agg(
        sort_array(collect_set("move_id")).alias("listed")
    )
    return (
        orders.join(move_ids_by_order, "id")
        .withColumn(
            "old_ids", array_distinct(array_compact(parse_id_list("invoice_ids")))
        )
        .select(
            "id", "name", "old_ids", array_union("old_ids", "listed").alias("new_ids")
        )
    )


def build_link_changes(linked_orders: DataFrame) -> DataFrame:
    """Build `sale_orders` updates to invoice IDs and counts from `append_invoice_ids` output."""
    return linked_orders.select(
        "id",
        format_id_list("new_ids").alias("invoice_ids"),
        size("new_ids").alias("invoice_count"),
    )
