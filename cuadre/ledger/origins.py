"""Build and parse `invoice_origin`, the comma-separated names of the orders an invoice bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    octet_length,
    raise_error,
    when,
)

from cuadre.functions.text import split_names
from cuadre.operators.ranking import batch_number, collect_ordered_list

_SEPARATOR = ", "
_NAMES_PER_CHUNK = 10_000
# Spark rows are limited to 2 GB, and an audit message row contains the list several times.
_MAX_ORIGIN_BYTES = 1 << 28
_TOO_MANY_ORDERS_ERROR = (
    "one invoice cannot name this many orders; bill them with invoice_global_batches"
)


def build_invoice_origins(orders: DataFrame) -> DataFrame:
    """Return `(move_id, invoice_origin)`, concatenating each move's `order_name`s in `place` order.

    Chunks of the list are sorted and concatenated in parallel, so the final task only has to
    combine them. A list too large for a Spark value fails the job; it is never truncated.
    """
    joined_names = array_join(collect_ordered_list("order_name", ["place"]), _SEPARATOR)
    chunks = orders.groupBy(
        "move_id", batch_number("place", _NAMES_PER_CHUNK).alias("piece_no")
    )
    total_bytes = F.sum(octet_length("piece")).over(Window.partitionBy("move_id"))
    validated = when(total_bytes <= _MAX_ORIGIN_BYTES, col("piece")).otherwise(
        raise_error(_TOO_MANY_ORDERS_ERROR)
    )
    return (
        chunks.agg(joined_names.alias("piece"))
        .withColumn("piece", validated)
        .groupBy("move_id")
        .agg(
            array_join(collect_ordered_list("piece", ["piece_no"]), _SEPARATOR).alias(
                "invoice_origin"
            )
        )
    )


def explode_invoice_origins(moves: DataFrame) -> DataFrame:
    """Return one `(invoice_id, order_name)` row per order reference in `moves`, including duplicates.

    The list is exploded up front, so the long string is never shuffled in a join.
    """
    order_name = explode(split_names("invoice_origin"))
    return moves.select(col("id").alias("invoice_id"), order_name.alias("order_name"))
