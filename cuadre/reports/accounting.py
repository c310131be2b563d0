"""Ledger reports: totals, numbering, balances and the audit sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from cuadre.functions.amounts import MONEY, differs, matches, coalesce_zero
from cuadre.functions.dates import spanish_month, year_month
from cuadre.functions.erp import (
    account_code,
    document_number,
    is_credit_note,
    is_document,
    is_generic_customer,
    is_invoice,
    is_posted,
)
from cuadre.functions.text import parse_id_list
from cuadre.ledger.numbering import SERIES_KEY
from cuadre.ledger.origins import explode_invoice_origins
from cuadre.ledger.totals import price_lines, aggregate_line_totals, with_tax_day
from cuadre.operators.ranking import top_per_group, with_group_row_number
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books


def document_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute each invoice and credit note from its document lines and check the header total.

    Only a line's first tax applies. If `settings.tax_rates` is set, the rate is the one in effect
    on the document's date or, for a credit note, on the date of the invoice that it reverses.
    """
    books = Books(spark, data_dir)

    def join_line_totals(moves: DataFrame, lines: DataFrame) -> DataFrame:
        documents = moves.filter(is_document())
        document_lines = lines.filter("on_document")
        if settings.tax_rates is not None:
            dated_documents = with_tax_day(documents, books["moves"], settings)
            document_lines = document_lines.join(
                dated_documents.selectExpr("id AS move_id", "tax_day"), "move_id"
            )
        line_totals = aggregate_line_totals(
            price_lines(document_lines, settings, "tax_day")
        )
        headers = documents.selectExpr("id AS move_id", "amount_total AS stated")
        return headers.join(line_totals, "move_id", "left")

    verdict = (
        when(matches("amount_total", "stated", settings.tolerance), "matches")
        .when(differs("amount_total", "stated", settings.tolerance), "differs")
        .otherwise("borderline")
    )
    total_columns = {"line_count": coalesce_zero("line_count", "long")} | {
        amount: coalesce_zero(amount)
        for amount in ("amount_untaxed", "amount_tax", "amount_total")
    }
    recomputed = books.with_lines("moves", join_line_totals).withColumns(total_columns)
    return recomputed.select("move_id", *total_columns, verdict.alias("verdict"))


def monthly_billing_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum posted invoices, credit notes and net tax per month and team, for the tax return."""

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column))))

    def sum_net(column: str) -> Column:
        return sum_if(column, is_invoice()) - sum_if(column, is_credit_note())

    metrics = {
        "invoices": count_if(is_invoice()),
        "credit_notes": count_if(is_credit_note()),
        "invoiced": sum_if("amount_total", is_invoice()),
        "generic_invoiced": sum_if(
            "amount_total", is_invoice() & is_generic_customer(settings)
        ),
        "credited": sum_if("amount_total", is_credit_note()),
        "net_untaxed": sum_net("amount_untaxed").cast(MONEY),
        "net_tax": (sum_net("amount_total") - sum_net("amount_untaxed")).cast(MONEY),
    }
    return (
        Books(spark, data_dir)["moves"]
        .filter(is_document() & is_posted() & col("invoice_date").isNotNull())
        .groupBy(year_month("invoice_date").alias("ym"), "team_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("ym", "team_id", spanish_month("ym").alias("month_name"), *metrics)
    )


def account_month_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly trial balance of posted moves, by ledger line date."""

    def aggregate_posted_moves(moves: DataFrame, lines: DataFrame) -> DataFrame:
        account_month = [
            account_code().alias("account_code"),
            year_month("date").alias("ym"),
        ]
        return (
            lines.filter(col("account_name").isNotNull())
            .groupBy(*account_month, "move_id")
            .agg(
                count("*").alias("lines"),
                F.sum(when(col("balance") > 0, col("balance"))).alias("debit"),
                F.sum(when(col("balance") < 0, -col("balance"))).alias("credit"),
            )
            .join(moves.filter(is_posted()).selectExpr("id AS move_id"), "move_id")
        )

    # Each window partition is small: one row per month of an account.
    cumulative_window = Window.partitionBy("account_code").orderBy("ym")
    closing_balance = F.sum(col("debit") - col("credit")).over(cumulative_window)
    return (
        Books(spark, data_dir)
        .with_lines("moves", aggregate_posted_moves)
        .groupBy("account_code", "ym")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("move_count"),
            coalesce_zero(F.sum("debit")).alias("debit"),
            coalesce_zero(F.sum("credit")).alias("credit"),
        )
        .withColumn("closing_balance", closing_balance.cast(MONEY))
    )


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each series of document numbers.

    This is a gaps-and-islands search. Each used number n emits boundaries n and n + 1. These cancel
    out within a consecutive run, so only the few boundaries at the ends of runs need sorting.
    """
    number_counts = (
        Books(spark, data_dir)["moves"]
        .groupBy(*SERIES_KEY, document_number().alias("number"))
        .count()
        .filter(col("number").isNotNull())
    )
    duplicates = number_counts.filter(col("count") > 1).selectExpr(
        *SERIES_KEY,
        "number AS first_number",
        "number AS last_number",
        "'repeat' AS kind",
        "count AS size",
    )
    boundaries = (
        number_counts.select(
            *SERIES_KEY, explode(array("number", col("number") + 1)).alias("edge")
        )
        .groupBy(*SERIES_KEY, "edge")
        .count()
        .filter(col("count") == 1)
    )
    # Boundaries 2 and 3 enclose the first gap, 4 and 5 the second; the first and last are unpaired.
    gaps = (
        with_group_row_number(boundaries, SERIES_KEY, ["edge"])
        .groupBy(*SERIES_KEY, shiftright("position", 1))
        .agg(
            F.min("edge").alias("first_number"),
            (F.max("edge") - 1).alias("last_number"),
        )
        .selectExpr("*", "'gap' AS kind", "last_number - first_number + 1 AS size")
        .filter(col("size") > 0)
    )
    return duplicates.unionByName(gaps.select(duplicates.columns))


def global_invoice_membership(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the orders listed on generic-customer invoices with the orders linked to them."""
    books = Books(spark, data_dir)
    invoices = books["moves"].filter(is_invoice() & is_generic_customer(settings))
    orders = books["sale_orders"].withColumnRenamed("name", "order_name")
    key_columns = ["invoice_id", "order_name"]
    order_links = (
        orders.withColumn("invoice_id", explode(parse_id_list("invoice_ids")))
        .join(invoices.selectExpr("id AS invoice_id"), "invoice_id", "left_semi")
        .select(key_columns)
    )
    references = order_links.withColumn("is_link", lit(True)).unionByName(
        explode_invoice_origins(invoices).withColumn("is_link", lit(False))
    )
    status = (
        when(col("times_named") == 0, "not_named")
        .when(col("linked"), "ok")
        .when(col("order_exists"), "not_linked")
        .otherwise("order_missing")
    )
    return (
        references.groupBy(*key_columns)
        .agg(
            count_if(~col("is_link")).cast("int").alias("times_named"),
            bool_or("is_link").alias("linked"),
        )
        .join(
            orders.selectExpr("order_name", "true AS order_exists"),
            "order_name",
            "left",
        )
        .select(*key_columns, "times_named", status.alias("status"))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of posted moves, stratified by journal, type and month.

    The moves with the lowest seeded hash of their id are selected, so the sample does not depend on
    partitioning or row order. `weight` is the number of moves that each sampled move represents.
    """
    moves = (
        Books(spark, data_dir)["moves"]
        .filter(is_posted() & col("invoice_date").isNotNull())
        .select(
            col("id").alias("move_id"),
            *SERIES_KEY,
            year_month("invoice_date").alias("ym"),
        )
    )
    stratum_keys = [*SERIES_KEY, "ym"]
    stratum_sizes = moves.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    hashed_moves = moves.withColumn("lot", xxhash64(lit(seed), "move_id"))
    sample = top_per_group(hashed_moves, stratum_keys, ["lot", "move_id"], per_stratum)
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(stratum_sizes, stratum_keys).select(
        *moves.columns, "stratum_size", weight.alias("weight")
    )
