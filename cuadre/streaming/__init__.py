"""Structured Streaming jobs that incrementally update a stored table from a landing folder.

Each call processes the available data and returns the table. Calling it again with the same
`out_dir` resumes from the Spark checkpoint there, without losing or duplicating rows.
"""

from cuadre.streaming.fiscal_streams import (
    follow_fiscal_file_arrivals,
    follow_fiscal_unit_coverage,
)
from cuadre.streaming.order_streams import follow_order_states
from cuadre.streaming.refund_streams import (
    follow_payment_refund_totals,
    follow_settlement_refund_status,
    follow_weekly_refund_windows,
)

__all__ = [
    "follow_fiscal_file_arrivals",
    "follow_fiscal_unit_coverage",
    "follow_order_states",
    "follow_payment_refund_totals",
    "follow_settlement_refund_status",
    "follow_weekly_refund_windows",
]
