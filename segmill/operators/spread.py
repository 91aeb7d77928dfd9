"""Skew-aware partitioning of a ledger.

Nearly all ledger rows are distinct, so a task that counts duplicates holds every input row in its aggregation state.
The partition count therefore scales with the row count, with the session's shuffle partitions as a lower bound.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true, total
from segmill.operators import joins

ROWS_PER_TASK = 500_000

_LEAST_PROBED_ROWS = 10


@dataclass(frozen=True)
class AccountSpread:
    """Partitioning that salts ``hot`` and null account IDs across ``parts`` partitions, and sends other IDs to one.

    Duplicate rows always get the same salt (``part``). If any row is heavily duplicated (``copied_heavily``),
    duplicates are pre-aggregated. Partitions may be coalesced (``mergeable``) if the whole ledger fits in one task.
    """

    hot: tuple[int, ...]
    parts: int
    copied_heavily: bool
    mergeable: bool = True

    @classmethod
    def probe(cls, ledger: DataFrame) -> "AccountSpread":
        """Estimate the skew and partition count from a sample. There are at most four hot accounts per task."""
        row_counts = _sample_row_counts(ledger)
        # The rollup's grand total is collected along with the hot accounts, and has the largest count.
        key_stats = row_counts.rollup("aid").agg(
            F.sum("count").alias("rows"), F.max("count").alias("copies")
        )
        with_limit = key_stats.withColumn(
            "limit", _hot_key_threshold(ledger, row_counts.agg(F.sum("count")).scalar())
        )
        hot_rows = with_limit.filter(F.col("rows") >= F.col("limit")).collect()
        hot_ids = sorted(row.aid for row in hot_rows if row.aid is not None)
        sample_size = max((row.rows for row in hot_rows), default=0)
        pre_aggregate = any(row.copies >= row.limit for row in hot_rows)
        return cls(
            tuple(hot_ids),
            _estimate_num_partitions(ledger, sample_size),
            pre_aggregate,
            _fits_one_task(sample_size),
        )

    def is_cut(self) -> Column:
        return F.col("aid").isNull() | F.col("aid").isin(list(self.hot))

    def count_copies(self, ledger: DataFrame) -> DataFrame:
        """Return distinct rows with their salt (``part``) and count (``copies``), partitioned by ``aid`` and salt."""
        salt = F.when(
            self.is_cut(), F.pmod(F.hash(*ledger.columns), F.lit(self.parts))
        ).otherwise(0)
        return _count_occurrences(
            ledger.withColumn("part", salt),
            ["aid", "part"],
            self.parts,
            self.mergeable,
            self.copied_heavily,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Restore partitioning by ``aid`` and ``part`` after materializing rows derived from ``count_copies``."""
        return _repartition_by_keys(df, ["aid", "part"], self.parts, self.mergeable)

    def to_every_part(self, accounts: DataFrame) -> DataFrame:
        """Replicate each account once per salt value (``part``), so it can be joined without reshuffling the ledger."""
        max_salt = F.when(self.is_cut(), self.parts - 1).otherwise(0)
        return accounts.withColumn("part", F.explode(F.sequence(F.lit(0), max_salt)))


def count_row_occurrences(df: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Return distinct rows with their count in ``copies``, partitioned by the whole row. Nulls compare as equal.

    The boolean ``flags`` columns are excluded from the grouping key. Each is replaced by its count of true values.
    """
    keys_df = df.drop(*flags)
    count_sum = total("count")
    # Use positional names so that input columns can't collide with the sample's count column.
    row_counts = _sample_row_counts(
        keys_df.toDF(*(f"_{i}" for i in range(len(keys_df.columns))))
    )
    sample_size, pre_aggregate = row_counts.agg(
        count_sum, is_true(F.max("count") >= _hot_key_threshold(df, count_sum))
    ).first()
    return _count_occurrences(
        df,
        keys_df.columns,
        _estimate_num_partitions(df, sample_size),
        _fits_one_task(sample_size),
        pre_aggregate,
        flags,
    )


def has_enough_partitions(df: DataFrame) -> bool:
    """Check whether the session has enough shuffle partitions for ``df``. Triggers a count."""
    return df.count() <= joins.get_shuffle_partitions(df) * ROWS_PER_TASK


def _sample_row_counts(df: DataFrame) -> DataFrame:
    return df.sample(joins.PROBE_FRACTION, seed=0).groupBy(*df.columns).count()


def _estimate_num_partitions(df: DataFrame, sample_size: int) -> int:
    return max(
        joins.get_shuffle_partitions(df),
        math.ceil(sample_size / joins.PROBE_FRACTION / ROWS_PER_TASK),
    )


def _fits_one_task(sample_size: int) -> bool:
    return sample_size / joins.PROBE_FRACTION <= ROWS_PER_TASK


def _hot_key_threshold(df: DataFrame, sample_size: Column) -> Column:
    """Return the sampled row count at which a key is too large for a single task."""
    per_task = F.least(
        sample_size / joins.get_shuffle_partitions(df),
        F.lit(joins.PROBE_FRACTION * ROWS_PER_TASK),
    )
    return F.greatest(per_task / joins.PIECES_PER_TASK, F.lit(_LEAST_PROBED_ROWS))


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int, can_coalesce: bool
) -> DataFrame:
    """Repartition by ``keys``. An explicit count stops AQE coalescing by byte size to millions of rows per task."""
    return (
        df.repartition(*keys) if can_coalesce else df.repartition(num_partitions, *keys)
    )


def _count_occurrences(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    can_coalesce: bool,
    pre_aggregate: bool,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences (``copies``) and true ``flags`` for each distinct row, partitioned by ``keys``."""
    group_keys = [name for name in df.columns if name not in flags]
    count_aggs = [
        F.count("*").alias("copies"),
        *(F.count_if(name).alias(name) for name in flags),
    ]
    if pre_aggregate:
        # Salt with the input partition ID. A map-side aggregation would hold the whole input partition in memory.
        salted_keys = [*group_keys, "_source"]
        salted = _repartition_by_keys(
            df.withColumn("_source", F.spark_partition_id()),
            salted_keys,
            num_partitions,
            can_coalesce,
        )
        df = salted.groupBy(*salted_keys).agg(*count_aggs).drop("_source")
        count_aggs = [F.sum(name).alias(name) for name in ("copies", *flags)]
    return (
        _repartition_by_keys(df, keys, num_partitions, can_coalesce)
        .groupBy(*group_keys)
        .agg(*count_aggs)
    )
