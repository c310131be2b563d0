"""Reports on sets too large to materialize, using error-bounded sketches or k-th selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from cuadre.functions.dates import seconds_between, year_month
from cuadre.functions.erp import is_confirmed
from cuadre.operators.joins import semi_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_running_total
from cuadre.operators.selection import kth_smallest
from cuadre.refunds.feeds import MODIFIED_COLUMN, filter_refunded_payments
from cuadre.sources.books import Books

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch of this size has an error below 0.1% of the total item count.
_TRACKED_SKUS = 4096
_PERCENTILES = {"max_delay": 100, "p50": 50, "p90": 90, "p99": 99}


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per team and month, per team, per month and overall.

    Orders are scanned once into a HyperLogLog sketch per team and month; rollups merge sketches.
    """
    monthly_sketches = (
        Books(spark, data_dir)["sale_orders"]
        .filter(is_confirmed() & col("partner_id").isNotNull())
        .groupBy("team_id", year_month("date_order").alias("ym"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("partner_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    grouping_levels = lit(["team_month", "team", "month", "all"])
    return (
        monthly_sketches.cube("team_id", "ym")
        .agg(
            grouping_levels[grouping_id().cast("int")].alias("level"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "team_id", "ym", "order_count", "buyers")
    )


def approx_frequent_refunded_skus(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the SKUs that account for at least `min_share` of the refunded marketplace orders.

    Counts come from a frequent-items sketch. The threshold is set 25% below `min_share`, so that
    the sketch's error cannot cause false negatives.
    """
    books = Books(spark, data_dir)
    orders_with_sku = books["market_orders"].filter(col("sku_id").isNotNull())
    refunded_orders = semi_join(
        orders_with_sku, filter_refunded_payments(books["payments"]), "order_id"
    )
    share_threshold = 0.75 * min_share
    top_skus = call_function(
        "approx_top_k", "sku_id", lit(int(2 / min_share)), lit(_TRACKED_SKUS)
    )
    return (
        refunded_orders.select("order_id", "sku_id")
        .distinct()
        .agg(top_skus.alias("top"), count("*").alias("total_pairs"))
        .select(inline("top").alias("sku_id", "refunded_orders"), "total_pairs")
        .filter(col("refunded_orders") >= share_threshold * col("total_pairs"))
    )


def approx_refund_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the order-to-refund delay, in seconds, per order month.

    A refund counts for every earlier order with the same marketplace id. If many orders and many
    refunds share an id, there are too many pairs to materialize. Each order's delays form a sorted
    sequence, so exact percentiles are computed by k-th selection over those sequences instead.
    """
    books = Books(spark, data_dir)
    timeline = stage(
        _build_order_refund_timeline(
            books["sale_orders"], filter_refunded_payments(books["payments"])
        )
    )
    is_refund = col("is_refund") == 1
    refunds = timeline.filter(is_refund).selectExpr(
        "key", "later AS rank", "time AS refunded_at"
    )
    orders = timeline.filter(~is_refund & (col("later") > 0) & col("time").isNotNull())
    orders = orders.withColumn("ym", year_month("time"))
    # Safe to broadcast: there is only one row per calendar month.
    monthly_counts = broadcast(
        orders.groupBy("ym").agg(F.sum("later").alias("refund_count"))
    )
    sequences = (
        orders.join(monthly_counts, "ym")
        .withColumn("percent", explode(lit(list(_PERCENTILES.values()))))
        .withColumns(
            {"size": col("later"), "k": expr("(refund_count * percent + 99) div 100")}
        )
    )

    def with_delay_at(df: DataFrame, index: Column, output_col: str) -> DataFrame:
        joined = df.withColumn("rank", col("later") - index).join(
            refunds, ["key", "rank"]
        )
        return joined.select(
            *df.columns, seconds_between("time", "refunded_at").alias(output_col)
        )

    percentile_columns = (
        F.max(when(col("percent") == percent, col("value"))).alias(name)
        for name, percent in _PERCENTILES.items()
    )
    percentiles = kth_smallest(
        sequences, ["ym", "refund_count", "percent"], with_delay_at
    )
    return percentiles.groupBy("ym", "refund_count").agg(*percentile_columns)


def _build_order_refund_timeline(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union orders and refunds, with a running refund count per marketplace id (`key`).

    The count, `later`, runs from latest to earliest. For a refund it is the rank; for an order it
    is the number of subsequent refunds.
    """
    refunds = refunds.filter(col(MODIFIED_COLUMN).isNotNull()).select(
        col("order_id").alias("key"),
        col(MODIFIED_COLUMN).alias("time"),
        lit(1).alias("is_refund"),
        monotonically_increasing_id().alias("id"),
    )
    orders = orders.selectExpr(
        "channel_order_id AS key", "date_order AS time", "0 AS is_refund", "id"
    )
    return with_running_total(
        semi_join(orders, refunds, "key").unionByName(refunds),
        ["key"],
        [desc("time"), desc("is_refund"), "id"],
        col("is_refund"),
        "later",
    )
