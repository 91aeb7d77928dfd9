"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from segmill.sources.scratch import materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_settings_lock = Lock()


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state store options for a streaming query.

    Attributes:
        interval: The trigger interval, such as "1 minute". If unset, the query processes all available
            data and stops.
        state_partitions: The number of state store partitions. Spark fixes it on the first run and defaults
            to the session's shuffle partitions, which are usually sized for the far larger ledger.
    """

    interval: str | None = None
    state_partitions: int | None = None


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, options: RunOptions
) -> StreamingQuery:
    """Start a query. State never expires, so use RocksDB instead of the heap unless the session sets a provider."""
    writer = (
        writer.trigger(processingTime=options.interval)
        if options.interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or _ROCKSDB_PROVIDER
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _override_session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamingTable(ABC):
    """A persisted result table that is updated after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``foreachBatch``. By default, return the stream unchanged."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a restart, the last batch may be replayed with the same ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, options: RunOptions) -> StreamingQuery:
        """Start the streaming query, resuming from this folder's checkpoint if there is one."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return start_query(self.spark, writer, f"{self.folder}/checkpoint", options)

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the result."""
        self.start(
            stream, RunOptions(state_partitions=state_partitions)
        ).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful plan exactly once. Reading it back in the job's own session
        # restores adaptive query execution, which Spark disables in stateful queries.
        with scratch_scope():
            self.absorb(materialize(batch_df, self.spark), batch_id)
