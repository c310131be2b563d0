"""Exact decimal arithmetic for money and quantities. Half-up rounding breaks ties away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    try_divide,
    try_mod,
    when,
)

from cuadre.settings import Settings

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,4)"


def total(amount: Column | str, data_type: str = MONEY) -> Column:
    """Sum the amounts, ignoring nulls. Return null if all values are null."""
    return F.sum(amount).cast(data_type)


def coalesce_zero(amount: Column | str, data_type: str = MONEY) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0)).cast(data_type)


def matches(left: str, right: str, tolerance: Decimal) -> Column:
    """Check whether the amounts differ by less than `tolerance`."""
    return F.abs(col(left) - col(right)) < tolerance


def differs(left: str, right: str, tolerance: Decimal) -> Column:
    """Check whether the amounts differ by more than `tolerance`."""
    return F.abs(col(left) - col(right)) > tolerance


def is_at_tolerance(left: str, right: str, tolerance: Decimal) -> Column:
    """Check for a difference of exactly `tolerance`, where `matches` and `differs` are both false."""
    return F.abs(col(left) - col(right)) == tolerance


def exceeds(left: str, right: str, tolerance: Decimal) -> Column:
    """Check whether `left` exceeds `right` by more than `tolerance`."""
    return col(left) - col(right) > tolerance


def divide_half_up(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide and round the exact quotient once, half up. Return null for a zero divisor.

    Spark rounds a high-precision decimal quotient to six places, and double rounding can be off by
    a cent. Subtracting the remainder first makes the division exact.
    """
    wide_type = "decimal(32,6)"
    dividend = dividend.cast(wide_type)
    divisor = divisor.cast(wide_type)
    numerator = F.abs(dividend) * Decimal(2 * 10**places) + F.abs(divisor)
    denominator = F.abs(divisor) * Decimal(2)
    unscaled = try_divide(numerator - try_mod(numerator, denominator), denominator)
    scale_factor = Decimal(1).scaleb(-places)
    return unscaled * when((dividend < 0) == (divisor < 0), scale_factor).otherwise(
        -scale_factor
    )


def line_net(quantity: str, price_unit: str, discount: str) -> Column:
    """Compute quantity times price, less the percentage discount, rounded half up to cents."""
    undiscounted = (col(quantity) * col(price_unit)).cast("decimal(26,6)")
    return (undiscounted * ((Decimal(100) - col(discount)) * Decimal("0.01"))).cast(
        MONEY
    )


def first_tax(tax_ids: str = "tax_ids") -> Column:
    """Return a line's first tax ID, or null if it has none. Only the first tax applies."""
    return get(tax_ids, 0)


def line_tax(net: str, settings: Settings) -> Column:
    """Compute the tax on a line's rounded net amount, rounded half up to cents."""
    return coalesce_zero(
        when(first_tax() == settings.vat_id, col(net) * settings.vat_rate)
    )


def percent_of(amount: str, percent: str) -> Column:
    """Compute `percent` percent of `amount`, rounded half up to cents. Nulls propagate."""
    return (col(amount) * col(percent) * Decimal("0.01")).cast(MONEY)


def net_of_tax(amount: str, quantity: str, rate: Column | Decimal) -> Column:
    """Compute the pre-tax unit price from the tax-inclusive `amount` for `quantity` units."""
    return divide_half_up(col(amount), col(quantity) * (1 + rate)).cast(MONEY)


def is_valid_unit_count(quantity: str, max_units: int) -> Column:
    """Check whether the quantity is an integer between 1 and `max_units`, inclusive."""
    return col(quantity).between(1, max_units) & (col(quantity) == floor(quantity))


def billable_units(
    delivered: str = "qty_delivered", ordered: str = "product_uom_qty"
) -> Column:
    """Return the delivered units, falling back to the ordered units if delivered rounds to 0.

    Quantities are rounded half to even, and the result is never negative.
    """
    units = when(bround(delivered) != 0, bround(delivered)).otherwise(bround(ordered))
    return greatest(units.cast("long"), lit(0))
