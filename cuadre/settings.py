"""The business parameters of a run: dates, tolerances, accounts and ERP ids."""

import tomllib
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both `start` and `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )


@dataclass(frozen=True)
class LedgerAccounts:
    """The ledger accounts that new documents are posted to, formatted as `<code> <label>`."""

    revenue: str = "401.01.01 Ingresos"
    returns: str = "402.01.01 Devueltos"
    tax: str = "209.01.01 Impuesto"
    receivable: str = "105.01.01 Cobros pendientes"
    # Goods in transit and cost of sales are tied to the shipment, so they keep their posting date.
    cost_codes: tuple[str, ...] = ("107.05.01", "501-001-001")


@dataclass(frozen=True)
class Settings:
    """All job inputs other than tables. Jobs never read the system clock."""

    run_date: date = date(2024, 3, 1)
    # Refunds and fiscal documents outside this period are left for another accounting close.
    period: Period = Period(date(2023, 1, 1), date(2024, 1, 31))

    # Two amounts match when they differ by less than this.
    tolerance: Decimal = Decimal("1.00")
    # Lines whose first tax is `vat_id` are taxed at `vat_rate`; all other taxes are zero-rated.
    vat_id: int = 1
    vat_rate: Decimal = Decimal("0.16")
    # Path to CSV files of `tax_id,percent,first_day,last_day` that override the rates above.
    tax_rates: str | None = None
    # A partial refund is credited automatically only up to this many units of a product.
    max_refund_units: int = 20
    # The shipping charge is sold as a product but is never delivered or returned.
    shipping_product_id: int = 1

    # Global invoices are billed to this customer.
    generic_customer: str = "PÚBLICO EN GENERAL"
    generic_partner_id: int = 7
    # The marketplace that issues one fiscal document per unit, and the series it uses.
    per_unit_channel: str = "bodrexa"
    per_unit_series: str = "PGA"
    # Optional allowlists: folios for per-unit invoicing, marketplace ids for bridge invoicing.
    per_unit_list: str | None = None
    bridge_list: str | None = None

    # Directory to read XML files and exports from, instead of the `folder_files` table.
    shared_folder: str | None = None

    sales_journal_id: int = 1
    company_id: int = 1
    partner_bank_id: int = 1
    immediate_term_id: int = 1
    accounts: LedgerAccounts = LedgerAccounts()

    # Orders per global invoice in a sweep, rows per work-list batch and lines per exported page.
    batch_size: int = 1000
    # For trial runs, limit jobs that create documents to this many orders, oldest first.
    trial_orders: int | None = None

    def __post_init__(self) -> None:
        for name in ("max_refund_units", "batch_size", "tolerance"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")


DEFAULT_SETTINGS = Settings()


def read_settings(path: str | Path) -> Settings:
    """Load TOML settings, with `period` and `accounts` as tables. Omitted settings use defaults."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    if "period" in config:
        config["period"] = Period(**config["period"])
    if "accounts" in config:
        cost_codes = tuple(
            config["accounts"].pop("cost_codes", LedgerAccounts.cost_codes)
        )
        config["accounts"] = LedgerAccounts(**config["accounts"], cost_codes=cost_codes)
    return Settings(**config)
