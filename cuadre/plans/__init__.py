"""Restartable jobs that write tables.

Each job takes a SparkSession, the input data directory and an optional output directory, and
returns its result read back from the written output. The `plan_*` functions contain the
transformation logic, so jobs can be chained in one output directory, as in `month_end_close`.
"""

from cuadre.plans.arranging import arrange_books
from cuadre.plans.billing import (
    invoice_global,
    invoice_global_batches,
    invoice_per_order,
    invoice_per_sku,
    invoice_per_unit,
    reinvoice_per_unit,
)
from cuadre.plans.carrying import carry_over_corrections, undo_corrections
from cuadre.plans.close import month_end_close
from cuadre.plans.correcting import (
    attach_fiscal_files,
    cascade_invoice_date,
    correction_run,
    fix_undelivered_orders,
    link_documents,
    post_documents,
    redate_drafts,
    repair_edi_records,
    set_payment_term,
    sync_delivered_qty,
    validate_pickings,
)
from cuadre.plans.crediting import (
    credit_full_global_payments,
    credit_full_global_settlements,
    credit_full_individual_payments,
    credit_full_individual_settlements,
    credit_global_second_profile,
    credit_note_run,
    credit_partial_global_payments,
    credit_partial_global_settlements,
    credit_partial_individual_payments,
    credit_partial_individual_settlements,
)
from cuadre.plans.editing import apply_edit_sheet
from cuadre.plans.erp_documents import load_erp_documents
from cuadre.plans.exporting import (
    export_erp_changes,
    export_nested_documents,
    provenance_messages,
    split_list_batches,
)
from cuadre.plans.file_catalog import catalog_fiscal_files
from cuadre.plans.intake import settlement_intake_run
from cuadre.plans.quality import source_quality_report
from cuadre.plans.retotalling import retotal_drafts
from cuadre.plans.reviewed_credits import (
    credit_saved_candidates,
    save_refund_candidates,
)
from cuadre.plans.sheet_billing import invoice_run
from cuadre.plans.tax_return import tax_return_by_rate

__all__ = [
    "apply_edit_sheet",
    "arrange_books",
    "attach_fiscal_files",
    "carry_over_corrections",
    "cascade_invoice_date",
    "catalog_fiscal_files",
    "correction_run",
    "credit_full_global_payments",
    "credit_full_global_settlements",
    "credit_full_individual_payments",
    "credit_full_individual_settlements",
    "credit_global_second_profile",
    "credit_note_run",
    "credit_partial_global_payments",
    "credit_partial_global_settlements",
    "credit_partial_individual_payments",
    "credit_partial_individual_settlements",
    "credit_saved_candidates",
    "export_erp_changes",
    "export_nested_documents",
    "fix_undelivered_orders",
    "invoice_global",
    "invoice_global_batches",
    "invoice_per_order",
    "invoice_per_sku",
    "invoice_per_unit",
    "invoice_run",
    "link_documents",
    "load_erp_documents",
    "month_end_close",
    "post_documents",
    "provenance_messages",
    "redate_drafts",
    "reinvoice_per_unit",
    "repair_edi_records",
    "retotal_drafts",
    "save_refund_candidates",
    "set_payment_term",
    "settlement_intake_run",
    "source_quality_report",
    "split_list_batches",
    "sync_delivered_qty",
    "tax_return_by_rate",
    "undo_corrections",
    "validate_pickings",
]
