"""Archive the daily job's dated snapshot tables into one history table per base table.

History tables are partitioned by ``snapshot_date``, and archiving a date overwrites its partition. A dated table is
dropped only after its rows have been verified in the history table, so an interrupted run is safe to retry.
No files are deleted: a dropped table's directory is left to the storage retention policy.
"""

import re
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from segmill.sources.catalog import (
    SEGMENT_TABLES,
    SUMMARY_TABLE,
    get_database_location,
    format_dated_table_name,
    list_table_names,
)


class ArchiveError(RuntimeError):
    """Raised when a dated table can't be archived safely. The table is left in place."""


def parse_table_date(table: str, name: str) -> date | None:
    """Parse the date from a table named ``<name>_YYYY_MM_DD``, or return None if the name or date is invalid."""
    if match := re.fullmatch(rf"{name}_(\d{{4}})_(\d\d)_(\d\d)", table):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    return None


def archive_dated_tables(
    spark: SparkSession, database: str, today: date, retention_days: int
) -> list[str]:
    """Move tables dated more than ``retention_days`` before ``today`` to ``<name>_history`` and return their names."""
    tables = list_table_names(spark, database)
    archived = []
    for name in (*SEGMENT_TABLES, SUMMARY_TABLE):
        days = (parse_table_date(table, name) for table in tables)
        if expired_days := sorted(
            day for day in days if day and day < today - timedelta(days=retention_days)
        ):
            _archive_tables(spark, database, name, expired_days)
            archived += [format_dated_table_name(name, day) for day in expired_days]
    return archived


def _archive_tables(
    spark: SparkSession, database: str, name: str, days: list[date]
) -> None:
    history_table = f"{database}.{name}_history"
    path = f"{get_database_location(spark, database)}/{name}_history"
    dated_tables = {
        day: f"{database}.{format_dated_table_name(name, day)}" for day in days
    }
    for table in (history_table, *dated_tables.values()):
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ArchiveError(
                f"{table} is not an external table, so dropping it would delete its files"
            )
    for day, table in dated_tables.items():
        spark.table(table).write.mode("overwrite").parquet(
            f"{path}/snapshot_date={day}"
        )

    # Recreate the history table so schema merging picks up share columns for new transaction types.
    _drop_table(spark, history_table)
    spark.catalog.createTable(history_table, path, "parquet", mergeSchema="true")
    spark.catalog.recoverPartitions(history_table)
    for day, table in dated_tables.items():
        source_df = spark.table(table)
        archived_df = (
            spark.table(history_table)
            .filter(F.col("snapshot_date") == day)
            .to(source_df.schema)
        )
        if _control_totals(archived_df) != _control_totals(source_df):
            raise ArchiveError(f"{history_table} does not hold the rows of {table}")
        _drop_table(spark, table)


def _control_totals(df: DataFrame) -> Row:
    return df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()


def _drop_table(spark: SparkSession, table: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table})
