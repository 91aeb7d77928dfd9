"""Column expressions for strings and arrays. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(coalesce_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def eval_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine``, in log2(size) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array, scan_step)

    return eval_once(values, scan)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a config table inlined in the query plan. ``schema`` has the form ``name: string, size: int``."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )
