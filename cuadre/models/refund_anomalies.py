"""Anomaly scoring for refunds, so that outliers can be reviewed before they are credited.

Each signal is scored by its surprisal: the negative log of the fraction of the feed's refunds that
are at least as extreme. Surprisals can be summed without weights, and a signal that is common in a
feed, such as refunds without a return, contributes little to that feed's scores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    exists,
    floor,
    inline,
    lit,
    log,
    log1p,
    nullif,
    struct,
    try_divide,
    upper,
    when,
)

from cuadre.functions.dates import day_of
from cuadre.functions.erp import is_goods
from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import checkpoint
from cuadre.refunds.feeds import get_order_refunds
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books

# Signals are bucketed in log steps of about 1%, so each has at most a few thousand levels.
_LEVELS_PER_LOG = 100
_LEVEL_SENTINEL = 2**31 - 1
# Pseudo-count added to the denominator of a buyer's refund rate to smooth small samples.
_PRIOR_ORDERS = 3


def refund_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the period's refunded orders, per feed, on four signals.

    The signals are the refund's share of the order total, its delay, the refund rate of the buyer's
    other orders, and whether delivered goods were never returned. `score` is the sum of the four
    surprisals, and `main_signal` names the largest.
    """
    refunds = checkpoint(_compute_refund_signals(Books(spark, data_dir), settings))
    signal_exprs = {
        # A refund on a zero-value order, or dated before its order, is null here (most extreme).
        "amount": when(col("refund_share") >= 0, col("refund_share") * 100),
        "delay": when(col("delay_days") >= 0, col("delay_days")),
        "buyer": col("buyer_refund_share") * 100,
        "no_return": col("missing_return").cast("int"),
    }
    bucketed_signals = [
        struct(lit(name).alias("signal"), _uncapped_log_level(expr).alias("level"))
        for name, expr in signal_exprs.items()
    ]
    signals = refunds.select("order_name", "feed", inline(array(*bucketed_signals)))
    scores = (
        signals.join(
            broadcast(_compute_surprisal(signals)), ["feed", "signal", "level"]
        )
        .groupBy("order_name", "feed")
        .agg(
            *(
                F.max(when(col("signal") == name, col("surprise"))).alias(
                    f"{name}_surprise"
                )
                for name in signal_exprs
            ),
            F.max(struct("surprise", "signal"))["signal"].alias("main_signal"),
        )
        .withColumn("score", sum(col(f"{name}_surprise") for name in signal_exprs))
    )
    return refunds.join(scores, ["order_name", "feed"])


def _uncapped_log_level(value: Column) -> Column:
    """Bucket a value on an uncapped log scale. Null maps to a sentinel above all other levels."""
    return coalesce(floor(log1p(value) * _LEVELS_PER_LOG), lit(_LEVEL_SENTINEL))


def _compute_surprisal(signals: DataFrame) -> DataFrame:
    """Compute surprisal per feed, signal and level. The result stays small as refunds grow."""
    signal_window = Window.partitionBy("feed", "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("level")))
    return (
        signals.groupBy("feed", "signal", "level")
        .count()
        .withColumn("surprise", log(F.sum("count").over(signal_window) / tail_count))
    )


def _compute_refund_signals(books: Books, settings: Settings) -> DataFrame:
    """Return one row per refunded order and feed, with the raw value of each signal."""

    def is_completed_return(picking: Column) -> Column:
        return (picking["state"] == "done") & upper(picking["name"]).contains("/RET/")

    # The generic customer id is shared by many buyers, so it is excluded from buyer history.
    buyer = nullif(col("partner_id"), lit(settings.generic_partner_id))
    orders = books["sale_orders"].select(
        col("id").alias("order_id"),
        buyer.alias("buyer"),
        "date_order",
        exists("pickings", is_completed_return).eqNullSafe(True).alias("returned"),
    )
    refunds = checkpoint(
        get_order_refunds(books, settings.period).join(orders, "order_id")
    )
    history = (
        refunds.groupBy("buyer")
        .agg((count_distinct("order_id") - 1).alias("other_refunds"))
        .join(
            orders.groupBy("buyer").agg((count("*") - 1).alias("other_orders")), "buyer"
        )
    )
    delivered = (
        books["order_lines"]
        .filter(is_goods(settings) & (col("qty_delivered") > 0))
        .selectExpr("order_id", "true AS delivered")
        .distinct()
    )
    buyer_refund_rate = col("other_refunds") / (col("other_orders") + _PRIOR_ORDERS)
    return (
        skew_join(refunds, history, "buyer", "left")
        .join(delivered, "order_id", "left")
        .select(
            "order_name",
            "feed",
            col("gross").alias("refund"),
            try_divide(col("gross").cast("double"), "order_total").alias(
                "refund_share"
            ),
            datediff("refund_date", day_of("date_order")).alias("delay_days"),
            coalesce(buyer_refund_rate, lit(0.0)).alias("buyer_refund_share"),
            (col("delivered").isNotNull() & ~col("returned")).alias("missing_return"),
        )
    )
