"""Map any purchase or event table to the ledger schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import abs_amount
from segmill.functions.times import utc_column


@dataclass(frozen=True)
class LedgerMapping:
    """The source column name for each of the four ledger columns."""

    aid: str
    tdate: str
    value: str
    ttype: str

    def read(self, source: DataFrame) -> DataFrame:
        """Project ``source`` to the ledger columns, with absolute amounts in double precision."""
        return source.select(
            F.col(self.aid).cast("long").alias("aid"),
            utc_column(source, self.tdate).alias("tdate"),
            abs_amount(F.col(self.value).cast("double")).alias("amount"),
            F.col(self.ttype).cast("string").alias("ttype"),
        )
