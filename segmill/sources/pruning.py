"""Pushdown filters for partition pruning and for skipping files and pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_FILTER_VALUES = 1000
# Parquet checks pages against each value of an IN list up to this size, but only the min/max range of a longer one.
_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 20


def build_pushdown_filter(keys_df: DataFrame, *columns: str) -> Column:
    """Build a literal predicate on numeric or temporal ``columns`` that matches every null-free key in ``keys_df``.

    Unlike a join, it is pushed down to the file scan. It uses IN lists for few keys and min/max ranges otherwise.
    """
    keys = keys_df.select(*columns).dropna()

    def to_literal(name: str, value: str) -> str:
        return f"CAST('{value}' AS {keys.schema[name].dataType.simpleString()})"

    key_rows = (
        keys.distinct()
        .select(*(F.col(name).cast("string") for name in columns))
        .take(_MAX_FILTER_VALUES + 1)
    )
    if not key_rows:
        return F.lit(False)
    if len(key_rows) <= _MAX_FILTER_VALUES:
        predicates = (
            _build_in_predicate(
                name, sorted({to_literal(name, row[name]) for row in key_rows})
            )
            for name in columns
        )
    else:
        bounds = keys.agg(
            *(
                F.array(F.min(name), F.max(name)).cast("array<string>")
                for name in columns
            )
        ).first()
        ranges = (
            (name, to_literal(name, low), to_literal(name, high))
            for name, (low, high) in zip(columns, bounds)
        )
        predicates = (
            f"`{name}` BETWEEN {low} AND {high}" for name, low, high in ranges
        )
    return F.expr(" AND ".join(predicates))


def _build_in_predicate(column: str, literals: list[str]) -> str:
    chunk_size = (
        _IN_LIST_SIZE
        if len(literals) <= _IN_LIST_SIZE * _MAX_IN_LISTS
        else len(literals)
    )
    in_lists = (
        ", ".join(literals[start : start + chunk_size])
        for start in range(0, len(literals), chunk_size)
    )
    return "(" + " OR ".join(f"`{column}` IN ({values})" for values in in_lists) + ")"
