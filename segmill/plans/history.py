"""Persisted segment history: dated snapshots and the validity intervals (SCD Type 2) derived from them."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmill.config import RFVConfig
from segmill.functions.amounts import coalesce_zero
from segmill.functions.times import naive_utc
from segmill.plans.snapshots import Snapshots, build_snapshots
from segmill.sources.batches import (
    BatchTable,
    list_partition_values,
    get_success_marker,
)
from segmill.sources.schemas import SEGMENTS_SCHEMA
from segmill.sources.scratch import scratch_scope, create_local_relation


class SnapshotHistory:
    """Segment rows in a Parquet table partitioned by ``snapshot_date``.

    A partition is complete once it has a success marker. Readers see only complete partitions. Given a
    ``status_history``, a backfill uses each account's point-in-time status and also saves it as ``status``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, status_history: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._table = f"{folder}/snapshots"
        self._status_history = status_history
        status_field = "" if status_history is None else ", status boolean"
        self._empty = create_local_relation(
            spark, [], f"snapshot_date date, {SEGMENTS_SCHEMA}{status_field}"
        )

    def dates(self) -> list[date]:
        """Return the completed snapshot dates in ascending order."""
        partition_dates = map(
            date.fromisoformat,
            list_partition_values(self._spark, self._table, "snapshot_date"),
        )
        return sorted(
            day
            for day in partition_dates
            if get_success_marker(self._spark, self._partition(day)).exists()
        )

    def backfill(
        self,
        accounts: DataFrame,
        transactions: DataFrame,
        times: Iterable[datetime],
        config: RFVConfig,
        dates_per_pass: int = 12,
    ) -> list[date]:
        """Save snapshots for missing or incomplete dates, and return those dates.

        Each pass scans the ledger once. Smaller passes lose less work if the job is interrupted.
        """
        completed_dates = set(self.dates())
        missing = sorted(
            time for time in map(naive_utc, times) if time.date() not in completed_dates
        )
        for start in range(0, len(missing), dates_per_pass):
            batch_times = missing[start : start + dates_per_pass]
            with scratch_scope():
                self.save(
                    build_snapshots(
                        accounts,
                        transactions,
                        batch_times,
                        config,
                        self._status_history,
                    )
                )
        return [time.date() for time in missing]

    def save(self, snapshots: Snapshots) -> None:
        """Overwrite only the date partitions of the given snapshots."""
        days = [time.date() for time in snapshots.times]
        if len(set(days)) < len(days):
            raise ValueError("the history holds one snapshot per date")
        members = snapshots.members().select(*self._empty.columns)
        non_empty_days = {
            day for (day,) in members.select("snapshot_date").distinct().collect()
        }
        writer = members.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("snapshot_date").parquet(self._table)
        for day in days:
            # Dynamic partition overwrite skips dates with no rows, which would leave stale data from an earlier run.
            if day not in non_empty_days:
                self._empty.drop("snapshot_date").write.mode("overwrite").parquet(
                    self._partition(day)
                )
            get_success_marker(self._spark, self._partition(day)).touch()

    def read(self) -> DataFrame:
        paths = [self._partition(day) for day in self.dates()]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._table
        )
        return reader.parquet(*paths).select(*self._empty.columns)

    def _partition(self, day: date) -> str:
        return f"{self._table}/snapshot_date={day.isoformat()}"


def build_segment_intervals(groups: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse rows of ``aid``, ``snapshot_date`` and ``group``, one per id and date, into validity intervals.

    An interval is a run of consecutive ``dates`` in one group. ``valid_to`` is the first date after the run, or
    null if the run includes the last date. Rows for other dates are ignored.
    """
    calendar = F.lit(sorted(dates))
    position = F.col("place")
    indexed = groups.withColumn(
        "place", F.array_position(calendar, F.col("snapshot_date")).cast("int")
    )
    # Gaps and islands: the calendar position minus the row number is constant within a run.
    run_id = position - F.row_number().over(
        Window.partitionBy("aid", "group").orderBy(position)
    )
    return (
        indexed.filter(position > 0)
        .withColumn("run", run_id)
        .groupBy("aid", "group", "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.get(calendar, F.max(position)).alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .select("aid", "valid_from", "valid_to", "group", "snapshots")
    )


class SegmentIntervalHistory:
    """A persisted table of the intervals produced by ``build_segment_intervals``.

    Each batch holds the intervals it closes and all that are still open. Closed intervals are therefore written
    once, and the cost of merging a snapshot does not depend on the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "aid bigint, valid_from date, valid_to date, group string, snapshots bigint"
        )
        self._table = BatchTable(spark, f"{folder}/spells", schema)

    def seed(self, groups: DataFrame, dates: Sequence[date]) -> None:
        """Initialize the history from multiple snapshots. This is a no-op if it is already initialized."""
        if not self._table.batches():
            self._table.append(
                build_segment_intervals(groups, dates), self._batch_of(max(dates))
            )

    def merge(self, groups: DataFrame, day: date) -> None:
        """Merge the next snapshot, given as one row of ``aid`` and non-null ``group`` per id.

        Merging the same date again is a no-op.
        """
        batch_ids = self._table.batches()
        batch_id = self._batch_of(day)
        if batch_id not in batch_ids and batch_id < max(batch_ids, default=batch_id):
            raise ValueError(f"the history has already moved past {day}")
        open_intervals = self._table.read(batch_ids[-1:]).filter(
            F.col("valid_to").isNull()
        )
        present = F.col("present")
        joined = open_intervals.join(
            groups.select("aid", "group", F.lit(1).alias("present")),
            ["aid", "group"],
            "full",
        )
        intervals = joined.withColumns(
            {
                "valid_from": F.coalesce("valid_from", F.lit(day)),
                "valid_to": F.when(present.isNull(), F.lit(day)),
                "snapshots": coalesce_zero("snapshots") + coalesce_zero(present),
            }
        )
        self._table.append(intervals, batch_id)

    def read(self) -> DataFrame:
        latest_batch = self._table.last_batch()
        return (
            self._table.read()
            .filter(F.col("valid_to").isNotNull() | (F.col("batch") == latest_batch))
            .drop("batch")
        )

    @staticmethod
    def _batch_of(day: date) -> int:
        return int(f"{day:%Y%m%d}")
