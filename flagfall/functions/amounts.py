"""Exact arithmetic on amounts stored as doubles.

Floating-point sums depend on summation order, and therefore on partitioning. To avoid this, amounts
are converted to cents, summed as integers and converted back only at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.quoting import quote_identifier
from flagfall.schemas import CHARGE_COLUMNS


def nan_to_null(name: str) -> Column:
    """Replace NaN with null so that it does not propagate through max and sum aggregations."""
    return F.expr(f"nanvl({quote_identifier(name)}, NULL)")


def to_hundredths(name: str) -> Column:
    """Convert to integer hundredths (e.g. cents), rounding half away from zero; NaN gives null."""
    value = quote_identifier(name)
    # Adding a signed 0.5 and truncating avoids the decimal that round() allocates for every row.
    return F.expr(f"CAST(nanvl({value}, NULL) * 100 + signum({value}) / 2 AS BIGINT)")


def to_hundredths_double(name: str) -> Column:
    """Return ``to_hundredths`` as a double to compare values of any magnitude. Exact up to 9e13."""
    value = f"nanvl({quote_identifier(name)}, NULL)"
    # Clamp so that the scaled values and their differences cannot overflow to infinity.
    clamped = f"IF(abs({value}) > 1e300, signum({value}) * 1e300, {value})"
    scaled = F.expr(f"{clamped} * 100 + signum({value}) / 2")
    return scaled - scaled % 1


def from_hundredths(value: Column | str) -> Column:
    """Convert integer hundredths back to a double in the original unit."""
    return (F.col(value) if isinstance(value, str) else value) / 100


def residual_cents(
    columns: Collection[str], to_cents: Callable[[str], Column] = to_hundredths
) -> Column:
    """Return the total minus the charges in ``columns``, in cents. Missing charges count as 0."""
    charges = [
        F.coalesce(to_cents(name), F.lit(0))
        for name in CHARGE_COLUMNS
        if name in columns
    ]
    return to_cents("total_amount") - sum(charges)


def sum_cents(name: str) -> Column:
    """Sum a column in cents, ignoring null and NaN. The result is null if no values remain."""
    return F.sum(to_hundredths(name))


def sum_amount(name: str) -> Column:
    """Return ``sum_cents`` converted back to an amount and aliased to the input column name."""
    return from_hundredths(sum_cents(name)).alias(name)
