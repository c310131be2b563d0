"""Estimate the period-end reserve for future refunds using the chain-ladder method."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, product, sequence, try_divide

from cuadre.functions.amounts import total
from cuadre.functions.dates import start_of_day, month_index, year_month
from cuadre.operators.lineage import checkpoint
from cuadre.refunds.feeds import MODIFIED_COLUMN, filter_refunded_payments
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books


def refund_reserve_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each order month's ultimate refunds from the development of older months.

    `age` is the number of months to the end of the period. The development factor from one lag to
    the next is estimated from the months old enough to have reached it; `factor` is the product of
    a month's remaining development factors.
    """
    triangle = checkpoint(refund_triangle(Books(spark, data_dir), settings))
    monthly_totals = triangle.groupBy("ym", "age").agg(
        total("refunded").alias("refunded")
    )
    lag_grid = monthly_totals.select(
        "ym", explode(sequence(lit(0), "age")).alias("lag")
    )
    cumulative_window = Window.partitionBy("ym").orderBy("lag")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    growth = try_divide(F.sum("after").cast("double"), F.sum("before").cast("double"))
    lag_factors = (
        lag_grid.join(triangle, ["ym", "lag"], "left")
        .select(
            "lag",
            F.sum("refunded").over(preceding_window).alias("before"),
            F.sum("refunded").over(cumulative_window).alias("after"),
        )
        .groupBy("lag")
        .agg(growth.alias("growth"))
        .filter(col("growth") > 1)
    )
    cumulative_factors = (
        lag_factors.select(
            "growth", explode(sequence(lit(0), col("lag") - 1)).alias("age")
        )
        .groupBy("age")
        .agg(product("growth").alias("factor"))
    )
    return (
        monthly_totals.join(cumulative_factors, "age", "left")
        .fillna(1.0, ["factor"])
        .select("ym", "age", "refunded", "factor")
        .withColumn("projected", col("refunded") * col("factor"))
    )


def refund_triangle(books: Books, settings: Settings) -> DataFrame:
    """Aggregate refunds through period end by order month `ym` and `lag` in calendar months.

    Orders and payments are both pre-aggregated by month, so a marketplace id that is repeated on
    both sides of the join yields at most one row per pair of months.
    """
    cutoff = start_of_day(settings.period.end + timedelta(days=1))
    monthly_refunds = (
        filter_refunded_payments(books["payments"])
        .filter(col(MODIFIED_COLUMN) < cutoff)
        .withColumnRenamed("order_id", "channel_order_id")
        .groupBy("channel_order_id", month_index(MODIFIED_COLUMN).alias("paid_in"))
        .agg(total("refunded_amt").alias("amount"))
    )
    monthly_orders = (
        books["sale_orders"]
        .groupBy(
            "channel_order_id",
            year_month("date_order").alias("ym"),
            month_index("date_order").alias("ordered_in"),
        )
        .count()
    )
    age = month_index(lit(settings.period.end)) - col("ordered_in")
    lag = col("paid_in") - col("ordered_in")
    return (
        monthly_orders.join(monthly_refunds, "channel_order_id")
        .filter(lag >= 0)
        .groupBy("ym", age.alias("age"), lag.alias("lag"))
        .agg(total(col("amount") * col("count")).alias("refunded"))
    )
