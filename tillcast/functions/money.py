"""Monetary arithmetic on doubles that is independent of row order.

Amounts are summed in cents. Whole cents are integers, which doubles add exactly up to about 9e13
currency units, so a sum is the same regardless of partitioning or task retries. This keeps ranks,
ties and model inputs deterministic across runs while retaining the speed of doubles.
Fractional cents are preserved, not rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, try_divide, when


def nan_to_null(amount: Column) -> Column:
    """Replace NaN in ``amount`` with null."""
    return nanvl(amount, lit(None))


def _to_cents(amount: Column) -> Column:
    scaled = amount * 100
    rounded = rint(scaled)
    return when(rounded / 100 == amount, rounded).otherwise(scaled)


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null, non-NaN amounts in rows matching ``where``, defaulting to 0."""
    cents = nan_to_null(_to_cents(col(amount) if isinstance(amount, str) else amount))
    total = F.sum(cents if where is None else when(where, cents))
    return coalesce(total / 100, lit(0.0))


def money_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, or 0 for a zero or null count. Equal ratios give equal doubles."""
    return coalesce(try_divide(_to_cents(total), count * 100.0), lit(0.0))


def round_to_cents(amount: Column) -> Column:
    """Round to cents, half away from zero, after removing float error that could mask a tie."""
    return F.round(F.round(amount, 8), 2)
