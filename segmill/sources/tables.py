"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from segmill.sources.files import SharedPath
from segmill.sources.schemas import CHANGES_SCHEMA, FEED_SCHEMA


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class Wallet:
    """A wallet's tables, stored as ``<name>.parquet`` in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("wallet_accounts")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("wallet_transactions")

    def feed_stream(self) -> DataFrame:
        """Stream the transactions posted since the ledger snapshot."""
        return read_stream(self.spark, self.path("transaction_feed"), FEED_SCHEMA)

    def change_stream(self) -> DataFrame:
        """Stream the changes made since the accounts snapshot."""
        return read_stream(self.spark, self.path("account_changes"), CHANGES_SCHEMA)
