"""Streaming jobs that incrementally update refund metrics from the payment and settlement feeds.

Rows can arrive weeks late and must still be counted, so no watermarks are used. State is kept per
marketplace order, day or distinct payment, and Spark pre-aggregates each batch before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from cuadre.functions.amounts import is_at_tolerance, matches, coalesce_zero, total
from cuadre.functions.dates import day_of
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import stage
from cuadre.refunds.feeds import (
    MODIFIED_COLUMN,
    roll_up_order_totals,
    parse_settlements,
    filter_refunded_payments,
    aggregate_payments_per_order,
)
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Replace, TableWrite, open_output
from cuadre.sources.schemas import DATE, ID, MONEY, TEXT, TIME, make_struct
from cuadre.streaming.runner import (
    LandingZone,
    run_available_now,
    get_latest_states,
    upsert_rows,
)

_TOTALS_SCHEMA = make_struct(
    level=TEXT,
    refund_key=TEXT,
    row_count=ID,
    paid_amt=MONEY,
    refunded_amt=MONEY,
    shipping_amt=MONEY,
    last_modified=TIME,
)
_WINDOWS_SCHEMA = make_struct(
    window_start=DATE, payment_count=ID, refund_count=ID, paid=MONEY, refunded=MONEY
)
_STATUSES_SCHEMA = make_struct(
    order_name=TEXT, refund=MONEY, first_date=DATE, last_date=DATE, status=TEXT
)


def follow_payment_refund_totals(
    spark: SparkSession, data_dir: str, landing: LandingZone, out_dir: str | None = None
) -> DataFrame:
    """Maintain refund totals per marketplace order and pack as payments arrive.

    The stream aggregates per marketplace order. The totals are joined to `market_orders` only after
    it has caught up, which avoids a many-to-many join on hot order ids in each micro-batch.
    """
    books = Books(spark, data_dir, out_dir)
    table = "payment_refund_totals"
    order_totals_table = "payment_refunds_by_order"
    totals = aggregate_payments_per_order(
        filter_refunded_payments(landing.stream(spark, "payments"))
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        updates = get_latest_states(pending, "order_id")
        order_totals = stage(
            upsert_rows(
                books.output, order_totals_table, totals.schema, updates, "order_id"
            )
        )
        rollup = conform_to_schema(
            roll_up_order_totals(order_totals, books["market_orders"]), _TOTALS_SCHEMA
        )
        return {order_totals_table: Replace(order_totals), table: Replace(rollup)}

    return run_available_now(landing, books.output, table, totals, merge)


def follow_weekly_refund_windows(
    spark: SparkSession, landing: LandingZone, out_dir: str | None = None
) -> DataFrame:
    """Aggregate payments and refunds over seven-day windows that slide by one day.

    Duplicate rows are counted once. Rows with a null timestamp are quarantined.
    """
    output = open_output(spark, out_dir)
    table = "weekly_refund_windows"
    payments = landing.stream(spark, "payments")
    has_timestamp = col(MODIFIED_COLUMN).isNotNull()
    is_refunded = col("refunded_amt") > 0
    windows = (
        payments.filter(has_timestamp)
        .dropDuplicates()
        .groupBy(window(MODIFIED_COLUMN, "7 days", "1 day"))
        .agg(
            count("*").alias("payment_count"),
            count_if(is_refunded).alias("refund_count"),
            coalesce_zero(F.sum("paid_amt")).alias("paid"),
            coalesce_zero(F.sum(when(is_refunded, col("refunded_amt")))).alias(
                "refunded"
            ),
        )
        .withColumn("window_start", day_of("window.start"))
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        updates = get_latest_states(pending, "window_start")
        return {
            table: Replace(
                upsert_rows(output, table, _WINDOWS_SCHEMA, updates, "window_start")
            )
        }

    return run_available_now(
        landing, output, table, windows, merge, rejected=payments.filter(~has_timestamp)
    )


def follow_settlement_refund_status(
    spark: SparkSession,
    data_dir: str,
    landing: LandingZone,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each order's refund status (partial, full, borderline or over) as settlements arrive.

    Rows with an invalid date or a missing amount are quarantined.
    """
    books = Books(spark, data_dir, out_dir)
    table = "settlement_refund_status"
    settlements = parse_settlements(landing.stream(spark, "settlements"))
    is_valid = col("refund_date").isNotNull() & col("refund").isNotNull()
    refunds = (
        settlements.filter(is_valid & (col("refund") > 0) & col("order_id").isNotNull())
        .groupBy(col("order_id").alias("channel_order_id"))
        .agg(
            total("refund").alias("refund"),
            F.min("refund_date").alias("first_date"),
            F.max("refund_date").alias("last_date"),
        )
    )
    status = (
        when(matches("refund", "amount_total", settings.tolerance), "full")
        .when(
            is_at_tolerance("refund", "amount_total", settings.tolerance), "borderline"
        )
        .when(col("refund") < col("amount_total"), "partial")
        .otherwise("over")
    )

    def merge(pending: DataFrame) -> dict[str, TableWrite]:
        join_key = "channel_order_id"
        orders = books["sale_orders"].selectExpr(
            join_key, "name AS order_name", "amount_total"
        )
        updates = skew_join(
            orders, get_latest_states(pending, join_key), join_key
        ).withColumn("status", status)
        return {
            table: Replace(
                upsert_rows(
                    books.output, table, _STATUSES_SCHEMA, updates, "order_name"
                )
            )
        }

    return run_available_now(
        landing,
        books.output,
        table,
        refunds,
        merge,
        rejected=settlements.filter(~is_valid),
    )
