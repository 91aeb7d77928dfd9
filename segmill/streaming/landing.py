"""Exactly-once ingestion of the feed into a ledger table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmill.functions.amounts import is_true
from segmill.functions.times import elapsed
from segmill.plans.incremental import deduplicate_messages
from segmill.sources.schemas import FEED_SCHEMA
from segmill.streaming.base import RunOptions, start_query


class FeedIngestion:
    """Appends each message to ``<folder>/ledger``, or to ``<folder>/quarantine`` if its ``aid`` is null.

    Both are Spark file sinks, so a plain ``spark.read.parquet`` sees committed batches only. Messages with
    identical content but different ids are all kept, because scoring needs to detect repeated transactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: timedelta = timedelta(hours=24),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._late_after = late_threshold

    def start(self, feed: DataFrame, options: RunOptions) -> list[StreamingQuery]:
        """Start one streaming query per destination table."""
        delay = elapsed(F.col("tdate"), F.col("posted_at"))
        flagged_feed = feed.withColumn("late", is_true(delay > self._late_after))
        has_account_id = F.col("aid").isNotNull()
        queries = []
        for table, predicate in (
            ("ledger", has_account_id),
            ("quarantine", ~has_account_id),
        ):
            writer = deduplicate_messages(
                flagged_feed.filter(predicate)
            ).writeStream.format("parquet")
            writer = writer.option("path", f"{self._folder}/{table}")
            queries.append(
                start_query(
                    self._spark, writer, f"{self._folder}/checkpoint/{table}", options
                )
            )
        return queries

    def catch_up(
        self, feed: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Ingest all available messages and return the union of both tables."""
        queries = self.start(feed, RunOptions(state_partitions=state_partitions))
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Return all ingested messages, with their table name in ``destination``."""
        return self._read("ledger").unionByName(self._read("quarantine"))

    def _read(self, table: str) -> DataFrame:
        df = self._spark.read.schema(f"{FEED_SCHEMA}, late boolean").parquet(
            f"{self._folder}/{table}"
        )
        return df.select(
            "message_id",
            F.lit(table).alias("destination"),
            "aid",
            "tdate",
            "value",
            "ttype",
            "late",
        )
