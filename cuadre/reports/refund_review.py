"""Reports that compare each order's refunds with its credit notes, for accounting review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from cuadre.functions.amounts import MONEY, is_at_tolerance, matches, total
from cuadre.functions.erp import (
    first_invoice_id,
    has_reversal_name,
    is_confirmed,
    is_generic_customer,
    is_goods,
    is_active_credit_note,
)
from cuadre.operators.joins import with_match_flag, semi_join, skew_join
from cuadre.operators.lineage import checkpoint
from cuadre.operators.ranking import with_group_row_number
from cuadre.refunds.feeds import (
    PAYMENTS,
    SETTLEMENTS,
    get_order_refunds,
    get_refunded_order_ids,
    filter_refunded_payments,
    get_sku_refunds,
)
from cuadre.refunds.rules import ALL_RULES, evaluate_refunds
from cuadre.refunds.units import (
    get_partially_refunded_products,
    infer_payment_refund_units,
)
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books

# Inclusive upper bound of each ageing bucket, in days; anything older goes in `_OLDEST_BUCKET`.
_AGE_BUCKETS = {"0-60": 60, "61-90": 90, "91-180": 180}
_OLDEST_BUCKET = "181+"


def _get_credit_flags(moves: DataFrame) -> DataFrame:
    """Flag orders with a move named as a reversal (`has_rinv`) or an active note (`has_note`).

    Orders with neither are omitted.
    """
    return (
        moves.filter(has_reversal_name() | is_active_credit_note())
        .groupBy(col("invoice_origin").alias("order_name"))
        .agg(
            bool_or(has_reversal_name()).alias("has_rinv"),
            bool_or(is_active_credit_note()).alias("has_note"),
        )
    )


def _get_refunds_with_credit_flags(books: Books, settings: Settings) -> DataFrame:
    refunds = get_order_refunds(books, settings.period)
    flagged_refunds = refunds.join(
        _get_credit_flags(books["moves"]), "order_name", "left"
    )
    return flagged_refunds.fillna(False, ["has_rinv", "has_note"])


def _exclude_reversed_orders(orders: DataFrame, moves: DataFrame) -> DataFrame:
    return orders.join(
        _get_credit_flags(moves).filter("has_rinv"), "order_name", "left_anti"
    )


def order_refund_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's refund per feed, gross and net of shipping, with both credit flags."""
    return _get_refunds_with_credit_flags(Books(spark, data_dir), settings).select(
        "order_name",
        "feed",
        col("level").alias("matched_by"),
        "gross",
        "net",
        "refund_date",
        "has_rinv",
        "has_note",
    )


def uncredited_refund_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bucket refunds with no active credit note by age at the run date, per feed and team.

    `blocked` counts those permanently excluded from the credit jobs by a cancelled reversal.
    """
    age_days = datediff(lit(settings.run_date), "refund_date")
    buckets = (
        when(age_days <= max_days, label) for label, max_days in _AGE_BUCKETS.items()
    )
    return (
        _get_refunds_with_credit_flags(Books(spark, data_dir), settings)
        .filter(~col("has_note"))
        .groupBy(
            "feed",
            col("order_team_id").alias("team_id"),
            coalesce(*buckets, lit(_OLDEST_BUCKET)).alias("bucket"),
        )
        .agg(
            count("*").alias("order_count"),
            total("gross").alias("refunded"),
            F.min("refund_date").alias("oldest"),
            count_if("has_rinv").alias("blocked"),
        )
    )


def partial_payment_refunds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer whole units per product from the payment feed's partial refunds of uncredited orders."""
    books = Books(spark, data_dir)
    sku_refunds = checkpoint(get_sku_refunds(books, settings.period))
    refunds = get_order_refunds(books, settings.period, [PAYMENTS], sku_refunds)
    products = get_partially_refunded_products(
        books, _exclude_reversed_orders(refunds, books["moves"]), settings
    )
    return infer_payment_refund_units(books, products, sku_refunds, settings).select(
        "order_name", "product_id", "refunded_amt", "unit_price", "quantity"
    )


def unmatched_refunds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List uncredited refunds that match no credit rule, with a reason, for manual review."""
    cases = evaluate_refunds(Books(spark, data_dir), ALL_RULES, settings).cases
    # An order has one case per feed; a rule match on either case excludes the whole order.
    has_rule_match = bool_or(size("verdicts") > 0).over(Window.partitionBy("order_id"))
    uncredited_cases = cases.filter(~col("has_note")).withColumn(
        "picked_up", has_rule_match
    )

    def compare_gross_or_net(predicate) -> Column:
        tolerance = settings.tolerance
        return predicate("gross", "order_total", tolerance) | predicate(
            "net", "order_total", tolerance
        )

    reason = (
        when(col("invoice_count") < 1, "not_invoiced")
        .when(compare_gross_or_net(matches), "invoice_mismatch")
        .when(compare_gross_or_net(is_at_tolerance), "borderline")
        .when(col("gross") > col("order_total"), "over_refunded")
        .otherwise("unexplained_partial")
    )
    return uncredited_cases.filter(~col("picked_up")).select(
        "order_name",
        "feed",
        "gross",
        col("order_total").alias("amount_total"),
        reason.alias("reason"),
    )


def global_invoice_refunded_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the orders on fiscally issued global invoices that had a refund and no reversal."""
    books = Books(spark, data_dir)
    moves = books["moves"]
    global_invoices = moves.filter(is_generic_customer(settings)).selectExpr(
        "id AS invoice_id", "name AS invoice_name", "upper(cfdi_uuid) AS uuid"
    )
    issued_invoices = semi_join(
        global_invoices, books["fiscal_docs"].selectExpr("upper(uuid) AS uuid"), "uuid"
    )
    refunds = (
        filter_refunded_payments(books["payments"])
        .groupBy(col("order_id").alias("channel_order_id"))
        .agg(
            count("*").alias("payment_count"),
            total("refunded_amt").alias("refunded_amt"),
        )
    )
    orders = books["sale_orders"].select(
        col("name").alias("order_name"), "channel_order_id", "invoice_ids"
    )
    refunded_orders = (
        skew_join(orders, refunds, "channel_order_id")
        .withColumn("invoice_id", first_invoice_id())
        .join(issued_invoices, "invoice_id")
    )
    return _exclude_reversed_orders(refunded_orders, moves).select(
        "order_name", "invoice_id", "invoice_name", "payment_count", "refunded_amt"
    )


def overcredited_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders with multiple active credit notes, or credited for more than the order total."""
    books = Books(spark, data_dir)
    credit_notes = books["moves"].filter(is_active_credit_note())
    orders = books["sale_orders"].selectExpr(
        "name AS order_name", "amount_total AS order_total"
    )
    has_multiple_notes = size("note_ids") > 1
    is_overcredited = col("excess") > settings.tolerance
    finding = (
        when(~is_overcredited, "several_notes")
        .when(~has_multiple_notes, "over_credited")
        .otherwise("both")
    )
    return (
        credit_notes.join(orders, col("invoice_origin") == col("order_name"))
        .groupBy("order_name", "order_total")
        .agg(
            sort_array(collect_list("id")).alias("note_ids"),
            total("amount_total").alias("credited"),
        )
        .withColumn("excess", (col("credited") - col("order_total")).cast(MONEY))
        .filter(has_multiple_notes | is_overcredited)
        .select(
            "order_name", "note_ids", "credited", "excess", finding.alias("finding")
        )
    )


def credit_refund_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find refunded orders whose active credit notes do not add up to the refunded amount.

    The notes may match the period's refunds with or without shipping. An order with a note is
    never credited again, so a later or larger refund would otherwise go unnoticed.
    """
    books = Books(spark, data_dir)
    refund_totals = (
        get_order_refunds(books, settings.period)
        .groupBy("order_name")
        .agg(
            total("gross").alias("gross"), total(coalesce("net", "gross")).alias("net")
        )
    )
    credit_totals = (
        books["moves"]
        .filter(is_active_credit_note())
        .groupBy(col("invoice_origin").alias("order_name"))
        .agg(count("*").alias("note_count"), total("amount_total").alias("credited"))
    )
    return (
        refund_totals.join(credit_totals, "order_name")
        .filter(~matches("credited", "gross", settings.tolerance))
        .filter(~matches("credited", "net", settings.tolerance))
        .withColumn("uncredited", (col("gross") - col("credited")).cast(MONEY))
    )


def product_refund_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank products within their category by the share of their confirmed orders with a refund."""
    books = Books(spark, data_dir)
    confirmed_order_ids = books["sale_orders"].filter(is_confirmed()).select("id")
    orders = with_match_flag(
        confirmed_order_ids,
        get_refunded_order_ids(books),
        "id",
        "refunded",
        skewed=False,
    )
    goods_lines = books["order_lines"].filter(is_goods(settings))
    order_products = goods_lines.select("order_id", "product_id").distinct()
    refund_rates = (
        skew_join(
            order_products, orders.withColumnRenamed("id", "order_id"), "order_id"
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            count_if("refunded").alias("refunded_orders"),
        )
        .join(
            books["products"].selectExpr("id AS product_id", "category"), "product_id"
        )
        .select("product_id", "category", "order_count", "refunded_orders")
        .withColumn("refund_rate", col("refunded_orders") / col("order_count"))
    )
    highest_rate_first = [desc("refund_rate"), desc("order_count"), "product_id"]
    ranked = with_group_row_number(refund_rates, ["category"], highest_rate_first)
    return ranked.withColumn("position", col("position").cast("int"))


def refund_unit_combinations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest quantities of one or two products that add up to a partial settlement refund.

    The credit rules skip these orders because they have multiple products and the feed does not
    identify any. `gap` is the residual amount, and `choices` counts the order's suggestions.
    """
    books = Books(spark, data_dir)
    refunds = get_order_refunds(books, settings.period, [SETTLEMENTS])
    products = checkpoint(get_partially_refunded_products(books, refunds, settings))
    multi_product_orders = (
        products.groupBy("order_name").count().filter(col("count") > 1)
    )
    candidates = _enumerate_refund_quantities(
        skew_join(products, multi_product_orders, "order_name"), settings
    )

    candidates_a = candidates.selectExpr(
        "order_name",
        "product_id AS product_a",
        "units AS units_a",
        "gross - value AS gap",
    )
    candidates_b = candidates.selectExpr(
        "order_name", "product_id AS product_b", "units AS units_b", "value"
    )
    # The second candidate matches only if its value is close to the first one's residual, so use a
    # band join, with bands one tolerance wide, instead of a cross join within each order.
    gap_band = floor(col("gap") / settings.tolerance).cast("long")
    value_band = floor(col("value") / settings.tolerance).cast("long")
    candidate_pairs = (
        candidates_a.withColumn("band", explode(sequence(gap_band - 1, gap_band + 1)))
        .join(candidates_b.withColumn("band", value_band), ["order_name", "band"])
        .filter(col("product_a") < col("product_b"))
        .withColumn("gap", col("gap") - col("value"))
    )
    suggestions = checkpoint(
        candidates_a.withColumn("units_b", lit(0))
        .unionByName(candidate_pairs, allowMissingColumns=True)
        .filter(F.abs("gap") < settings.tolerance)
        .select("order_name", "product_a", "units_a", "product_b", "units_b", "gap")
    )
    suggestion_counts = suggestions.groupBy("order_name").agg(
        count("*").alias("choices")
    )
    return skew_join(suggestions, suggestion_counts, "order_name").withColumn(
        "gap", col("gap").cast(MONEY)
    )


def _enumerate_refund_quantities(products: DataFrame, settings: Settings) -> DataFrame:
    """Explode each product into one row per possible refund quantity (`units`), with its `value`."""
    max_units = least(floor("ordered"), lit(settings.max_refund_units)).cast("int")
    return (
        products.filter(col("ordered") >= 1)
        .withColumn("units", explode(sequence(lit(1), max_units)))
        .withColumn("value", col("units") * col("unit_price"))
    )
