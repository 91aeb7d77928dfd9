"""Interoperability with pandas-on-Spark DataFrames."""

import sys
from typing import TYPE_CHECKING, Union

from pyspark.sql import DataFrame

if TYPE_CHECKING:
    import pyspark.pandas

Frame = Union[DataFrame, "pyspark.pandas.DataFrame"]


def is_pandas_on_spark(df: Frame) -> bool:
    """Return whether ``df`` is a pandas-on-Spark DataFrame.

    Checking ``sys.modules`` avoids a slow import: if ``df`` is one, its module is already loaded.
    """
    module = sys.modules.get("pyspark.pandas.frame")
    return isinstance(df, getattr(module, "DataFrame", ()))


def to_spark_dataframe(df: Frame) -> DataFrame:
    """Convert ``df`` to a Spark DataFrame, dropping any index. The input is not modified."""
    return df.to_spark() if is_pandas_on_spark(df) else df
