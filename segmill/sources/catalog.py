"""Publish results as catalog tables.

A daily run writes three current tables and a dated snapshot of each. Every write is a full overwrite, so
a run interrupted at any point can be completed by rerunning it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from segmill.sources.scratch import create_scratch_folder

# Downstream consumers depend on these database and table names.
DEFAULT_DATABASE = "rfv"
SEGMENT_TABLES = ("rfv", "rfv_data")
SUMMARY_TABLE = "rfv_group_summary"
TYPE_SHARES_TABLE = "rfv_type_shares"


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it doesn't exist, at ``location`` or by default in the session's warehouse."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location is not None:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped_location}'"
    spark.sql(statement, args={"database": database})


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database in scratch space, yield its name, and drop it with its tables on exit."""
    database = f"rfv_{uuid.uuid4().hex}"
    ensure_database(spark, database, create_scratch_folder(spark))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def get_database_location(spark: SparkSession, database: str) -> str:
    metadata = spark.sql(
        "DESCRIBE DATABASE IDENTIFIER(:database)", args={"database": database}
    )
    return unquote(dict(metadata.collect())["Location"])


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", args={"database": database}
    ).collect()
    return [table.tableName for table in tables if not table.isTemporary]


def format_dated_table_name(name: str, as_of: date) -> str:
    return f"{name}_{as_of:%Y_%m_%d}"


def write_table(
    df: DataFrame, name: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads from it.

    The table path is set explicitly. Otherwise Spark refuses to write to a location that holds orphaned files
    from an interrupted run.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path = f"{get_database_location(spark, database)}/{name}"
    df.write.mode("overwrite").option("path", path).saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def write_segments(segments: DataFrame, database: str = DEFAULT_DATABASE) -> None:
    """Overwrite both current segment tables with the same rows."""
    for name in SEGMENT_TABLES:
        segments = write_table(segments, name, database)


def write_summary(summary: DataFrame, database: str = DEFAULT_DATABASE) -> None:
    """Overwrite the current summary table."""
    write_table(summary, SUMMARY_TABLE, database)


def write_snapshot(
    df: DataFrame, name: str, as_of: date, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite ``<name>_YYYY_MM_DD`` and return a DataFrame that reads from it. Other dates are unaffected."""
    return write_table(df, format_dated_table_name(name, as_of), database)


def publish(
    segments: DataFrame,
    summary: DataFrame,
    as_of: date,
    database: str = DEFAULT_DATABASE,
    type_shares: DataFrame | None = None,
) -> None:
    """Write all six tables for one date, plus two more if ``type_shares`` is provided.

    Each result is computed once into a dated snapshot and copied from there. The current tables are written last,
    so a failure during computation leaves them unchanged.
    """
    for name in SEGMENT_TABLES:
        segments = write_snapshot(segments, name, as_of, database)
    summary = write_snapshot(summary, SUMMARY_TABLE, as_of, database)
    if type_shares is not None:
        write_table(
            write_snapshot(type_shares, TYPE_SHARES_TABLE, as_of, database),
            TYPE_SHARES_TABLE,
            database,
        )
    write_segments(segments, database)
    write_summary(summary, database)
