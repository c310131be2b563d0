"""Invoicing, refund reconciliation and ledger corrections for marketplace sellers, on Spark."""

from cuadre.settings import Period, Settings

__all__ = ["Period", "Settings"]
