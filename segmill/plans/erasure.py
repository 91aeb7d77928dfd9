"""Physical erasure of deleted accounts from stored data files."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.times import month_start, utc_column
from segmill.operators.joins import prefilter_by_keys, prefiltered_anti_join
from segmill.plans.incremental import get_latest_changes
from segmill.sources.batches import list_partition_values
from segmill.sources.files import SharedPath, TemporaryFolder
from segmill.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_local_relation,
)

_MONTH_COLUMN = "store_month"
_COUNT_COLUMNS = ("erased_rows", "erased_accounts", "kept_rows", "kept_accounts")


def get_deleted_accounts(changes: DataFrame) -> DataFrame:
    """Return a materialized table of each ``aid`` whose latest change is a delete. Reinserted ids are excluded."""
    return materialize(get_latest_changes(changes).filter("removed").select("aid"))


class ErasableStore:
    """Stores rows with an ``aid``, partitioned by the month of ``time_col``. Null times get their own partition.

    An erasure is copy-on-write: it writes the affected months' remaining rows as a new version, commits it with a
    receipt file, and only then deletes those months' old files. Other months are not rewritten. If interrupted,
    readers see either the old or the new state, and a rerun completes it. Only one job may use a store at a time.

    The store deletes files only within the scratch folder it created, and shares that folder's lifetime.
    It cannot be opened on an existing table.
    """

    def __init__(self, df: DataFrame, time_col: str) -> None:
        if _MONTH_COLUMN in df.columns:
            raise ValueError(f"the column name {_MONTH_COLUMN} is reserved")
        self._spark = df.sparkSession
        self._columns = df.columns
        self._folder = TemporaryFolder(self._spark, create_scratch_folder(self._spark))
        with_month = df.withColumn(
            _MONTH_COLUMN,
            F.coalesce(
                month_start(utc_column(df, time_col)).cast("string"), F.lit("none")
            ),
        )
        self._schema = with_month.schema
        self._write(with_month.hint("rebalance", _MONTH_COLUMN), 0)

    @property
    def path(self) -> str:
        return self._folder.path

    def read(self) -> DataFrame:
        return self._current().select(*self._columns)

    def erase(self, accounts: DataFrame) -> None:
        """Delete every row whose ``aid`` is in ``accounts``, which is read several times. Null ids are retained."""
        df, aids = self._current(), accounts.select("aid")
        matched = (
            prefilter_by_keys(df, aids, ["aid"])
            .groupBy(_MONTH_COLUMN, "aid")
            .count()
            .join(aids, "aid", "left_semi")
        )
        monthly_counts = matched.groupBy(_MONTH_COLUMN).agg(
            F.sum("count"), F.count("*")
        )
        receipt = {month: counts for month, *counts in monthly_counts.collect()}
        if receipt:
            version = self._versions()[-1] + 1
            self._write(
                prefiltered_anti_join(
                    df.filter(F.col(_MONTH_COLUMN).isin(*receipt)), aids, ["aid"]
                ),
                version,
            )
            self._receipt(version).write_text(json.dumps(receipt))
        self._remove_superseded()

    def report(self) -> DataFrame:
        """Return the erased and remaining row and account counts for each ``month`` that ever had rows."""
        receipt_rows = [
            (month, *counts)
            for receipt in self._receipts().values()
            for month, counts in receipt.items()
        ]
        erased = create_local_relation(
            self._spark,
            receipt_rows,
            f"{_MONTH_COLUMN} string, erased_rows bigint, erased_accounts bigint",
        )
        by_month = self._current().groupBy(_MONTH_COLUMN)
        remaining = by_month.agg(
            F.count("*").alias("kept_rows"),
            F.count_distinct("aid").alias("kept_accounts"),
        )
        return (
            erased.unionByName(remaining, allowMissingColumns=True)
            .groupBy(F.col(_MONTH_COLUMN).try_cast("date").alias("month"))
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .fillna(0)
        )

    def _current(self) -> DataFrame:
        latest_versions = self._newest_versions()
        df = self._read(0).filter(~F.col(_MONTH_COLUMN).isin(list(latest_versions)))
        for version in sorted(set(latest_versions.values())):
            months = [
                month
                for month, month_version in latest_versions.items()
                if month_version == version
            ]
            df = df.union(self._read(version).filter(F.col(_MONTH_COLUMN).isin(months)))
        return df

    def _remove_superseded(self) -> None:
        """Delete superseded month partitions and any uncommitted versions left by an interrupted erasure."""
        committed = {0, *self._receipts()}
        latest_versions = self._newest_versions()
        for version in self._versions():
            if version not in committed:
                self._folder.remove_part(f"version={version}")
            for month in list_partition_values(
                self._spark, self._version(version), _MONTH_COLUMN
            ):
                if latest_versions.get(month, 0) != version:
                    self._folder.remove_part(
                        f"version={version}", f"{_MONTH_COLUMN}={month}"
                    )

    def _newest_versions(self) -> dict[str, int]:
        """Return the latest committed version of each rewritten month."""
        return {
            month: version
            for version, receipt in self._receipts().items()
            for month in receipt
        }

    def _receipts(self) -> dict[int, dict[str, list[int]]]:
        """Return the deleted row and account counts per month for each committed erasure, oldest first."""
        files = {version: self._receipt(version) for version in self._versions()}
        return {
            version: json.loads(file.read_text())
            for version, file in files.items()
            if file.exists()
        }

    def _versions(self) -> list[int]:
        return sorted(
            map(int, list_partition_values(self._spark, self.path, "version"))
        )

    def _version(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _receipt(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._version(version)}/_receipt.json")

    def _read(self, version: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._version(version))

    def _write(self, df: DataFrame, version: int) -> None:
        df.write.partitionBy(_MONTH_COLUMN).parquet(self._version(version))
