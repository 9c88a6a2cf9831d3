"""Exact monetary arithmetic. Amounts are decimals in tables and integer cents in ordered folds, never doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(38,2)"


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, money_type: str = TOTAL_TYPE) -> Column:
    return (cents * lit(Decimal("0.01"))).cast(money_type)


def total(amount: Column | str) -> Column:
    """Sum ``amount`` as ``TOTAL_TYPE``, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def is_positive(amount: Column) -> Column:
    """Return whether ``amount`` is greater than zero. A null amount yields false rather than null."""
    return amount.isNotNull() & (amount > 0)
