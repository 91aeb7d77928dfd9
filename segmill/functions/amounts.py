"""Column expressions for amounts, transaction types and derived metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def abs_amount(value: Column) -> Column:
    """Return the absolute value, since source signs are unreliable. NaN and infinities become null."""
    abs_value = F.abs(value)
    return F.when(abs_value < math.inf, abs_value)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_withdrawal(withdrawal_types: Sequence[str]) -> Column:
    """Check whether ``ttype`` exactly matches a withdrawal type. False for a null type."""
    return (
        is_true(F.col("ttype").isin(*withdrawal_types))
        if withdrawal_types
        else F.lit(False)
    )


def is_cash_out(max_value: float, withdrawal_types: Sequence[str]) -> Column:
    """Check whether the row is a withdrawal no larger than the sign-up bonus limit, ``max_value``."""
    return is_withdrawal(withdrawal_types) & is_true(F.col("amount") <= max_value)


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return coalesce_zero(F.try_divide(numerator, denominator))
