"""Column predicates and expressions for the ERP's codes and naming conventions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    substring_index,
    upper,
)

from cuadre.functions.text import contains_ci, parse_id_list
from cuadre.settings import Settings

INVOICE = "out_invoice"
CREDIT_NOTE = "out_refund"


def is_document() -> Column:
    """Check whether the move is an invoice or a credit note, rather than a manual entry."""
    return col("move_type").isin(INVOICE, CREDIT_NOTE)


def is_invoice() -> Column:
    """Check whether the move is an invoice, in any state."""
    return col("move_type") == INVOICE


def is_credit_note() -> Column:
    """Check whether the move is a credit note, in any state."""
    return col("move_type") == CREDIT_NOTE


def is_posted() -> Column:
    """Check whether the move is posted to the ledger."""
    return col("state") == "posted"


def is_open_draft() -> Column:
    """The move may still change: it is a draft, and no fiscal document has been issued for it."""
    return (col("state") == "draft") & col("cfdi_uuid").isNull()


def is_active_credit_note() -> Column:
    """Check whether the move is a non-cancelled credit note, including drafts."""
    return is_credit_note() & (col("state") != "cancel")


def has_reversal_name() -> Column:
    """Check whether the move was ever posted as a credit note; its name survives cancellation."""
    return contains_ci("name", "RINV")


def is_generic_customer(settings: Settings) -> Column:
    """Check whether the move is billed to the generic customer. Null if `partner_name` is null."""
    return upper("partner_name") == settings.generic_customer.upper()


def document_number() -> Column:
    """Extract the 1 to 18 digits after the last slash of a move's name. Null if there is no match."""
    return regexp_extract("name", r"/(\d{1,18})\z", 1).try_cast("long")


def is_confirmed() -> Column:
    """Check whether the order is confirmed by the buyer and not cancelled."""
    return col("state").isin("sale", "done")


def awaits_invoice() -> Column:
    """Check whether the order is closed and has never been invoiced."""
    return (col("state") == "done") & (col("invoice_count") < 1)


def first_invoice_id() -> Column:
    """Return the order's first linked move ID, which is assumed to be the invoice that billed it."""
    return get(parse_id_list("invoice_ids"), 0)


def is_goods(settings: Settings) -> Column:
    """Check whether the line is a product line, rather than a text line or shipping charge."""
    return col("product_id") != settings.shipping_product_id


def account_code() -> Column:
    """Extract a ledger line's account code: the account name up to the first space."""
    return substring_index("account_name", " ", 1)


def is_cost_line(settings: Settings) -> Column:
    """Check whether the ledger line is on a cost account. Never null.

    Cost lines use the shipment date rather than the invoice date.
    """
    return coalesce(account_code().isin(*settings.accounts.cost_codes), lit(False))
