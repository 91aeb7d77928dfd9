"""Joins that handle skewed keys."""

import math
import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.functions.amounts import coalesce_zero, total
from segmill.sources.scratch import create_local_relation

# Fraction of rows sampled to estimate key frequencies. Affects performance only, never the result.
PROBE_FRACTION = 0.01
# A key is hot if its row count exceeds 1 / PIECES_PER_TASK of an evenly sized shuffle partition.
PIECES_PER_TASK = 4

_SIZE_UNITS = "kmgtp"
_BYTES_PER_FIELD = 8
_BITMAP_WORDS = 2**21
# Spark's hash functions return the seed unchanged for null inputs.
_NULL_HASH = 42


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    The lookup is broadcast if its measured size is within the session's broadcast threshold. Otherwise
    both sides are shuffled, and each hot key in ``facts`` is salted in proportion to its share of
    the rows. Both inputs are scanned an extra time, so they should be materialized or cheap to recompute.
    To skip the extra scan of ``facts``, pass ``key_counts``: a table of its non-null keys and their row counts.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if how == "left_semi":
        facts = prefilter_by_keys(facts, lookup, keys)
    return _salted_join(facts, lookup, keys, how, key_counts)


def prefilter_by_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``facts`` to the keys in ``lookup`` without shuffling it, allowing some false positives.

    Matching is null-safe. The lookup keys are hashed into a bitmap of at most ``_BITMAP_WORDS`` words, so it can
    be broadcast regardless of key count; ten million keys give a false positive rate of about 7%.
    """
    return _bitmap_join(facts, lookup, keys, "left_semi")


def prefiltered_anti_join(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join ``df`` against ``excluded``, shuffling only the rows whose key might match."""
    excluded = excluded.select(*keys)
    if fits_broadcast(excluded):
        return df.join(F.broadcast(excluded), list(keys), "left_anti")
    false_positives = prefilter_by_keys(df, excluded, keys).join(
        excluded, list(keys), "left_anti"
    )
    return false_positives.unionByName(_bitmap_join(df, excluded, keys, "left_anti"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bitmap_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = _key_hash(facts, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return facts.join(F.broadcast(bitmap), is_set, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table of flat columns is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    if threshold <= 0:
        return False
    byte_lengths = [
        coalesce_zero(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        byte_lengths, F.lit(_BYTES_PER_FIELD * (len(table.columns) + 1)).cast("long")
    )
    return table.agg(total(row_bytes)).first()[0] <= threshold


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides of a join, even if their column types differ."""
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )


def _find_hot_keys(counts: DataFrame, min_share: float) -> dict:
    """Return the row share of each key with at least ``min_share`` of the rows (at most ``1 / min_share`` keys)."""
    counts = counts.toDF("key", "count")
    shares = counts.select(
        "key", F.try_divide("count", counts.agg(F.sum("count")).scalar()).alias("share")
    )
    return dict(shares.filter(F.col("share") >= min_share).collect())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(rf"(-?\d+)([{_SIZE_UNITS}]?)i?b?", setting).groups()
    return int(number) * 1024 ** (_SIZE_UNITS.index(unit) + 1 if unit else 0)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame | None,
) -> DataFrame:
    spark = facts.sparkSession
    num_buckets = PIECES_PER_TASK * get_shuffle_partitions(facts)
    key_hash = _key_hash(facts, keys)
    if key_counts is None:
        sample = facts.select(key_hash.alias("key")).sample(PROBE_FRACTION, seed=0)
        shares = _find_hot_keys(sample.groupBy("key").count(), 1 / num_buckets)
    else:
        shares = _find_hot_keys(
            key_counts.select(key_hash, key_counts.columns[-1]), 1 / num_buckets
        ) | {_NULL_HASH: 1.0}
    hot_keys = [(key, math.ceil(share * num_buckets)) for key, share in shares.items()]
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    salt_counts = create_local_relation(spark, hot_keys, "_hot_key bigint, _spread int")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), key_hash == F.col("_hot_key"), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Include the input partition id in the salt so that identical rows are distributed too. Unlike a
    # random salt, this is deterministic across task retries.
    num_salts = F.coalesce("_spread", F.lit(1))
    salted_facts = with_salt(
        facts, F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    )
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
