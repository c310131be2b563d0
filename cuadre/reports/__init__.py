"""Read-only reports. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from cuadre.reports.accounting import (
    account_month_balances,
    audit_sample,
    document_number_gaps,
    document_totals,
    global_invoice_membership,
    monthly_billing_summary,
)
from cuadre.reports.estimates import (
    approx_frequent_refunded_skus,
    approx_monthly_buyers,
    approx_refund_delay_percentiles,
)
from cuadre.reports.fiscal import (
    fiscal_docs_per_order,
    fiscal_file_check,
    fiscal_ledger_reconciliation,
    fiscal_relation_chains,
    invoice_date_drift,
    near_folio_matches,
)
from cuadre.reports.note_review import credit_note_review
from cuadre.reports.orders import (
    billing_clusters,
    oldest_uninvoiced_shipments,
    order_line_billing_balance,
    orders_without_fiscal_doc,
    sku_unit_prices,
    unbilled_backlog_daily,
    undelivered_done_orders,
)
from cuadre.reports.payment_review import payment_billing_reconciliation
from cuadre.reports.refund_feeds import (
    feed_repeat_inflation,
    orphan_refunds,
    payment_refunds_by_sku,
    refunds_by_status,
    settlement_refunds,
)
from cuadre.reports.refund_review import (
    credit_refund_mismatches,
    global_invoice_refunded_orders,
    order_refund_totals,
    overcredited_orders,
    partial_payment_refunds,
    product_refund_rates,
    refund_unit_combinations,
    uncredited_refund_ageing,
    unmatched_refunds,
)
from cuadre.reports.work_ahead import (
    fiscal_invoice_worklist,
    refund_candidates,
    saved_candidate_changes,
    stuck_e_invoices,
)

__all__ = [
    "account_month_balances",
    "approx_frequent_refunded_skus",
    "approx_monthly_buyers",
    "approx_refund_delay_percentiles",
    "audit_sample",
    "billing_clusters",
    "credit_note_review",
    "credit_refund_mismatches",
    "document_number_gaps",
    "document_totals",
    "feed_repeat_inflation",
    "fiscal_docs_per_order",
    "fiscal_file_check",
    "fiscal_invoice_worklist",
    "fiscal_ledger_reconciliation",
    "fiscal_relation_chains",
    "global_invoice_membership",
    "global_invoice_refunded_orders",
    "invoice_date_drift",
    "monthly_billing_summary",
    "near_folio_matches",
    "oldest_uninvoiced_shipments",
    "order_line_billing_balance",
    "order_refund_totals",
    "orders_without_fiscal_doc",
    "orphan_refunds",
    "overcredited_orders",
    "partial_payment_refunds",
    "payment_billing_reconciliation",
    "payment_refunds_by_sku",
    "product_refund_rates",
    "refund_candidates",
    "refund_unit_combinations",
    "refunds_by_status",
    "saved_candidate_changes",
    "settlement_refunds",
    "sku_unit_prices",
    "stuck_e_invoices",
    "unbilled_backlog_daily",
    "uncredited_refund_ageing",
    "undelivered_done_orders",
    "unmatched_refunds",
]
