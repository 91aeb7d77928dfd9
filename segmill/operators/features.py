"""Recency, daily frequency and daily value features.

*Activity* is a table with ``aid``, ``max_tdate``, ``frequency`` and ``sum_value``. *Tenure* is the number of
days since ``adate``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true
from segmill.functions.times import days_since

_REQUIRED_COLUMNS = ("adate", "max_tdate", "sum_value")


def _tenure(as_of: datetime | Column) -> Column:
    return days_since(F.col("adate"), as_of)


def attach_activation(activity: DataFrame, active_accounts: DataFrame) -> DataFrame:
    """Join activity to active accounts to add ``adate``, dropping rows with a null timestamp or amount."""
    return activity.join(active_accounts, "aid").dropna(subset=_REQUIRED_COLUMNS)


def has_features(as_of: datetime | Column) -> Column:
    """Return whether all three features can be computed. Daily rates require at least one full day of tenure."""
    return (
        is_true(_tenure(as_of) >= 1)
        & F.col("max_tdate").isNotNull()
        & F.col("sum_value").isNotNull()
    )


def recency_days(activity: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``recency``: days since the last transaction, negative if it is dated after ``as_of``."""
    return activity.withColumn("recency", days_since(F.col("max_tdate"), as_of))


def daily_frequency(activity: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``mfrequency``: transactions per day of tenure."""
    return activity.withColumn("mfrequency", F.try_divide("frequency", _tenure(as_of)))


def daily_value(activity: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``mvalue``: volume per day of tenure."""
    return activity.withColumn("mvalue", F.try_divide("sum_value", _tenure(as_of)))


def with_features(activity: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add all three features. They are valid only where ``has_features`` is true."""
    return daily_value(daily_frequency(recency_days(activity, as_of), as_of), as_of)


def get_scorable_features(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to rows where all three features can be computed, and add the feature columns."""
    return with_features(activity.filter(has_features(as_of)), as_of)
