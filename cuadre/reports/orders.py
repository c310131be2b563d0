"""Reports on sale orders: prices, deliveries, the billing backlog and clusters of linked orders."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cuadre.corrections.deliveries import find_undelivered_orders
from cuadre.functions.amounts import QUANTITY, coalesce_zero, total
from cuadre.functions.dates import day_of, year_month
from cuadre.functions.erp import is_confirmed, is_credit_note, is_invoice, is_posted
from cuadre.functions.text import parse_id_list
from cuadre.invoicing.eligibility import (
    get_channel_documents,
    get_channel_shipments,
    get_marketplace_ids,
    find_uninvoiced_shipments,
)
from cuadre.operators.graphs import connected_components
from cuadre.operators.joins import anti_join, skew_join
from cuadre.operators.lineage import checkpoint
from cuadre.operators.ranking import top_per_group, with_group_row_number
from cuadre.refunds.feeds import NO_PACK
from cuadre.refunds.units import aggregate_order_products
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books


def sku_unit_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the tax-inclusive unit price of each product in each order."""
    books = Books(spark, data_dir)
    prices = aggregate_order_products(books["order_lines"], settings)
    single_product_flags = prices.groupBy("order_id").agg(
        (count("*") == 1).alias("single_product")
    )
    product_codes = books["products"].selectExpr("id AS product_id", "default_code")
    return (
        skew_join(prices, single_product_flags, "order_id")
        .join(product_codes, "product_id", "left")
        .selectExpr(
            "order_id",
            "product_id",
            "default_code",
            "ordered AS quantity",
            "unit_price",
            "single_product",
        )
    )


def undelivered_done_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find closed orders with undelivered lines not explained by a return or open transfer."""
    books = Books(spark, data_dir)
    return books.with_lines(
        "sale_orders", partial(find_undelivered_orders, settings=settings)
    )


def oldest_uninvoiced_shipments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    per_team: int = 10,
) -> DataFrame:
    """Return the `per_team` earliest-shipped uninvoiced orders for each sales team."""
    books = Books(spark, data_dir)
    uninvoiced = find_uninvoiced_shipments(books, books["order_xref"])
    return top_per_group(
        uninvoiced, ["team_id"], ["shipped_at", "order_name"], per_team
    ).select(
        "team_id",
        "position",
        "order_name",
        "shipped_at",
        "amount_total",
        datediff(lit(settings.run_date), day_of("shipped_at")).alias("days_waiting"),
    )


def orders_without_fiscal_doc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the per-unit marketplace's orders that are not covered by a fiscal document.

    Orders are ranked oldest first within each shipping month. A document covers an order's
    shipments in its issue month and the following month.
    """
    books = Books(spark, data_dir)
    issue_date = day_of("issued_at")
    covered_months = explode(
        array(year_month(issue_date), year_month(add_months(issue_date, 1)))
    )
    documents = get_channel_documents(books, settings)
    coverage = documents.select(
        "marketplace_order_id", covered_months.alias("out_ym")
    ).distinct()
    covered_orders = skew_join(
        get_marketplace_ids(books), coverage, "marketplace_order_id"
    )
    shipped_orders = (
        get_channel_shipments(books, settings)
        .filter(col("out_ym").isNotNull())
        .groupBy("out_ym", "order_name")
        .agg(F.min("out_timestamp_local").alias("shipped_at"))
    )
    uncovered_orders = anti_join(
        shipped_orders, covered_orders, ["out_ym", "order_name"], skewed=False
    )
    oldest_first = [asc_nulls_last("shipped_at"), "order_name"]
    return with_group_row_number(uncovered_orders, ["out_ym"], oldest_first)


def order_line_billing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines that are overbilled or underbilled by posted documents."""

    def get_posted_lines(moves: DataFrame, lines: DataFrame) -> DataFrame:
        posted_moves = moves.filter(is_posted()).selectExpr(
            "id AS move_id", "move_type"
        )
        order_line_id = explode(array_distinct("sale_line_ids")).alias("id")
        document_lines = lines.filter("on_document").select(
            "move_id", "quantity", order_line_id
        )
        return document_lines.join(posted_moves, "move_id")

    books = Books(spark, data_dir)
    billed_quantities = (
        books.with_lines("moves", get_posted_lines)
        .groupBy("id")
        .agg(
            F.sum(when(is_invoice(), col("quantity"))).alias("invoiced"),
            F.sum(when(is_credit_note(), col("quantity"))).alias("credited"),
            count_distinct(when(is_invoice(), col("move_id"))).alias("invoice_count"),
        )
    )
    max_billable_qty = greatest("product_uom_qty", "qty_delivered")
    finding = when(
        col("invoiced") - col("credited") > max_billable_qty, "overbilled"
    ).when(col("invoiced") < col("qty_delivered"), "underbilled")
    return (
        books["order_lines"]
        .filter(col("product_id").isNotNull())
        .join(billed_quantities, "id", "left")
        .select(
            col("id").alias("order_line_id"),
            "order_id",
            "product_uom_qty",
            "qty_delivered",
            coalesce_zero("invoiced", QUANTITY).alias("invoiced"),
            coalesce_zero("credited", QUANTITY).alias("credited"),
            coalesce_zero("invoice_count", "long").alias("invoice_count"),
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def unbilled_backlog_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the daily count and amount of confirmed orders awaiting an invoice, per team.

    Dates run from the start of the period to the day before the run date. An order enters the
    backlog on its order date and exits on the date of its first posted invoice. Only those two
    events are aggregated, so the running sums operate on one row per team and day.
    """
    books = Books(spark, data_dir)
    first_day = lit(settings.period.start)
    last_day = lit(settings.run_date - timedelta(days=1))
    orders = books["sale_orders"].filter(is_confirmed())
    posted_invoices = books["moves"].filter(is_invoice() & is_posted())
    invoice_dates = posted_invoices.selectExpr("id AS move_id", "invoice_date")
    first_invoice_dates = (
        orders.select("id", explode(parse_id_list("invoice_ids")).alias("move_id"))
        .join(invoice_dates, "move_id")
        .groupBy("id")
        .agg(F.min("invoice_date").alias("billed_on"))
    )

    def build_event(day: Column, delta: int) -> Column:
        return struct(day.alias("day"), lit(delta).alias("step"))

    entry_date = greatest(day_of("date_order"), first_day)
    exit_date = when(col("billed_on").isNotNull(), greatest("billed_on", entry_date))
    events = orders.join(first_invoice_dates, "id", "left").select(
        "team_id",
        "amount_total",
        inline(array(build_event(entry_date, 1), build_event(exit_date, -1))),
    )
    teams = orders.select("team_id").distinct()
    date_spine = teams.withColumn("day", explode(sequence(first_day, last_day)))
    running_window = Window.partitionBy("team_id").orderBy("day")
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .filter(col("day").between(first_day, last_day))
        .groupBy("team_id", "day")
        .agg(
            F.sum("step").alias("orders"),
            total(col("step") * col("amount_total")).alias("amount"),
        )
        .select(
            "team_id",
            "day",
            coalesce_zero(F.sum("orders").over(running_window), "long").alias(
                "waiting_orders"
            ),
            coalesce_zero(F.sum("amount").over(running_window)).alias("waiting_amount"),
        )
    )


def billing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the orders that must be reconciled together into connected components.

    Orders are linked, directly or transitively, by a shared marketplace id, pack or document. Each
    order gets an edge only to the lowest order id per key, so a key with n orders yields n edges.
    """
    orders = Books(spark, data_dir)["sale_orders"]

    def build_link_key(column: str) -> Column:
        return when(~col(column).isin("", NO_PACK), concat(lit(f"{column}:"), column))

    document_ids = parse_id_list("invoice_ids").cast("array<string>")
    link_key = explode(
        concat(
            array(build_link_key("channel_order_id"), build_link_key("pack_id")),
            document_ids,
        )
    )
    order_keys = orders.select(col("id").alias("a"), link_key.alias("tie")).filter(
        col("tie").isNotNull()
    )
    id_bounds = order_keys.groupBy("tie").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    edges = skew_join(order_keys, id_bounds.filter(col("b") < col("highest")), "tie")

    components = connected_components(edges).withColumnRenamed("node", "id")
    cluster_members = checkpoint(
        orders.join(components, "id", "left").selectExpr(
            "id AS order_id", "coalesce(root, id) AS cluster_id", "amount_total"
        )
    )
    cluster_totals = cluster_members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), total("amount_total").alias("cluster_amount")
    )
    return skew_join(cluster_members, cluster_totals, "cluster_id").select(
        "order_id", "cluster_id", "cluster_size", "cluster_amount"
    )
