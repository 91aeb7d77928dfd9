"""Parquet tables written incrementally in numbered batches.

Batch ``n`` is stored in the directory ``batch=n`` and is committed once Spark writes its ``_SUCCESS`` marker.
Readers therefore never see a partial batch, an interrupted job can rewrite its batch, and committed batches are
immutable. Each table supports only one writer at a time. Cleanup of obsolete directories is left to the owner's
retention policy.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmill.operators.joins import lookup_join, prefiltered_anti_join
from segmill.sources.files import SharedPath
from segmill.sources.pruning import build_pushdown_filter
from segmill.sources.scratch import create_local_relation

MERGE_EVERY = 16

# Filters on a sorted column skip whole Parquet pages, so small pages speed up lookups of scattered keys.
_PAGE_ROWS = 2048


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of ``column`` that have a partition directory under ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in SharedPath(spark, folder).children()
        if name.startswith(prefix)
    ]


def get_success_marker(spark: SparkSession, folder: str) -> SharedPath:
    """Return the path of the ``_SUCCESS`` file that marks a write to ``folder`` as committed."""
    return SharedPath(spark, f"{folder}/_SUCCESS")


class BatchTable:
    """An append-only table whose files are sorted by ``partition_by`` and then by ``sort_by``.

    Setting ``merge_every`` enables tiered compaction and requires consecutive batch IDs. Every ``merge_every``
    batches are compacted into one directory, and those directories are compacted the same way, recursively. Both
    the directories read and the rewrites per row grow logarithmically. Batch 0, the initial load, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        merge_every: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, batch bigint"
        self._partition_by = partition_by
        self._order = [*partition_by, *sort_by]
        self._merge_every = merge_every
        self._merged = f"{folder}/merged"

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        return [
            batch_id
            for batch_id in self._begun()
            if batch_id > after and self._is_finished(batch_id)
        ]

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return next(filter(self._is_finished, reversed(self._begun())), -1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self._is_finished(batch_id):
            self._write(df.select(*self.columns), self._path(batch_id))
        if self._merge_every and batch_id and batch_id % self._merge_every == 0:
            self._merge_up_to(batch_id)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        return (
            self._read_after(-1)
            if batch_ids is None
            else self._scan(self.folder, list(map(self._path, batch_ids)))
        )

    def _write(self, df: DataFrame, path: str) -> None:
        if self._partition_by:
            # Rebalance to write a few evenly sized files per partition and split oversized partitions.
            df = df.hint("rebalance", *self._partition_by)
        writer = (
            df.sortWithinPartitions(*self._order) if self._order else df
        ).write.mode("overwrite")
        writer.partitionBy(*self._partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_relation(self.spark, [], self._stored_schema)
        df = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return df.select(*self.columns, "batch")

    def _read_after(self, after: int) -> DataFrame:
        runs = [run for run in self._merged_runs() if run.start > after]
        uncompacted = (
            batch
            for batch in self._begun()
            if batch > after and not any(batch in run for run in runs)
        )
        df = self.read(filter(self._is_finished, uncompacted))
        return (
            df.union(self._scan(self._merged, list(map(self._run_path, runs))))
            if runs
            else df
        )

    def _merge_up_to(self, last_batch_id: int) -> None:
        run_size = self._merge_every
        while last_batch_id % (run_size * self._merge_every) == 0:
            run_size *= self._merge_every
        if not any(last_batch_id in run for run in self._merged_runs()):
            df = self._read_after(last_batch_id - run_size).filter(
                F.col("batch") <= last_batch_id
            )
            self._write(
                df,
                self._run_path(range(last_batch_id - run_size + 1, last_batch_id + 1)),
            )

    def _merged_runs(self) -> list[range]:
        """Return the committed runs (compacted batch ranges) that no larger run supersedes."""
        bounds = (
            map(int, name.split("to"))
            for name in list_partition_values(self.spark, self._merged, "run")
        )
        runs: list[range] = []
        for run in sorted(
            (range(first, last + 1) for first, last in bounds), key=len, reverse=True
        ):
            is_superseded = any(run.start in larger_run for larger_run in runs)
            if (
                not is_superseded
                and get_success_marker(self.spark, self._run_path(run)).exists()
            ):
                runs.append(run)
        return runs

    def _run_path(self, run: range) -> str:
        return f"{self._merged}/run={run[0]}to{run[-1]}"

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _begun(self) -> list[int]:
        return sorted(map(int, list_partition_values(self.spark, self.folder, "batch")))

    def _is_finished(self, batch_id: int) -> bool:
        return get_success_marker(self.spark, self._path(batch_id)).exists()


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only its input rows, and reads return the latest row per key. After every ``compact_every``
    upserts the table is compacted into a full snapshot, which bounds the read cost; older batches are then no
    longer read and may be expired. Files are sorted by key, so a lookup can skip most of them. Keys must not
    be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.key = list(key)
        self._changes = BatchTable(
            spark, f"{folder}/changes", f"{schema}, deleted boolean", sort_by=key
        )
        self._images = BatchTable(spark, f"{folder}/images", schema, sort_by=key)
        self._compact_every = compact_every
        self.columns = self._images.columns

    def last_batch(self) -> int:
        """Return the batch ID of the latest write, or -1 if there is none."""
        return max(self._changes.last_batch(), self._images.last_batch())

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot as batch 0. This is a no-op if the table has already been written."""
        if self.last_batch() < 0:
            self._images.append(df.repartitionByRange(*self.key), 0)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows flagged ``deleted``.

        ``batch_id`` defaults to the next ID. Replaying a committed batch ID, including the seed's, has no effect.
        """
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        changes = (
            df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
        )
        self._changes.append(changes, batch_id)
        _, change_batch_ids = self._live_batches()
        if len(change_batch_ids) >= self._compact_every:
            self._images.append(
                self.read().repartitionByRange(*self.key), change_batch_ids[-1]
            )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``only``, a DataFrame of leading key columns.

        Keys changed since the latest snapshot are removed from it without shuffling the snapshot.
        """
        snapshot_batch_ids, change_batch_ids = self._live_batches()
        df = self._images.read(snapshot_batch_ids)
        changes = self._changes.read(change_batch_ids)
        if only is not None:
            pushdown_filter = build_pushdown_filter(only, self.key[0])
            df = df.filter(pushdown_filter)
            changes = changes.filter(pushdown_filter)
        if change_batch_ids:
            agg_exprs = [
                F.max_by(name, "batch").alias(name)
                for name in self._changes.columns
                if name not in self.key
            ]
            latest_df = (
                changes.groupBy(*self.key).agg(*agg_exprs)
                if len(change_batch_ids) > 1
                else changes
            )
            unchanged_df = (
                prefiltered_anti_join(df, changes, self.key)
                if snapshot_batch_ids
                else df
            )
            df = unchanged_df.select(*self.columns).union(
                latest_df.filter(~F.col("deleted")).select(*self.columns)
            )
        return (
            df if only is None else lookup_join(df, only, only.columns, "left_semi")
        ).select(*self.columns)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_batch_id = self._images.last_batch()
        return (
            [snapshot_batch_id] if snapshot_batch_id >= 0 else []
        ), self._changes.batches(after=snapshot_batch_id)
