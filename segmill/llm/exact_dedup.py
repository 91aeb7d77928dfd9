"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations.

Duplicates are aggregated in three stages: within each input partition, by salted digest, and across salts.
Every grouping key includes the full text, so the digest only affects partitioning and a hash collision
cannot merge different texts. Only frequent digests get more than one salt; all others are fully aggregated
after the second stage, so the corpus is shuffled once.

Texts are duplicates if they are identical after ASCII lowercasing. Null text is treated as empty, and there is
no length limit. The row with the largest ``doc_id`` in each group is kept. Null ids rank lowest, and exactly one
row is kept on a tie. Empty input produces empty output, and other columns do not affect deduplication.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmill.llm.columns import lower_ascii, coalesce_empty
from segmill.sources.scratch import materialize

ROWS_PER_SALT = 1000

# Caps the broadcast size. Any digest ranked below this limit accounts for less than 1/65,536 of the rows.
_MAX_SALTED_DIGESTS = 2**16
_SAMPLES_PER_SALT = 20
_SALTED_GROUP_KEYS = ["digest", "salt", "content"]

DigestFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    digest: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    groups = materialize(
        _add_salt(docs, F.struct("doc_id"), rows_per_salt, digest)
        .groupBy(_SALTED_GROUP_KEYS)
        .agg(
            F.sort_array(F.collect_list("row"), asc=False).alias("members"),
            F.max("salts").alias("salts"),
        )
        .select(
            "digest",
            "salt",
            F.when(F.col("salts") > 1, F.col("content")).alias("content"),
            F.sha2("content", 256).alias("text_sha256"),
            "members",
            F.col("members")[0]["doc_id"].alias("keep_id"),
            F.size("members").cast("long").alias("group_size"),
        )
    )
    unsalted_groups = groups.filter(F.col("content").isNull()).withColumn(
        "wins", F.lit(True)
    )
    salted_groups = groups.filter(F.col("content").isNotNull())
    content_window = Window.partitionBy("digest", "content")
    cross_salt_stats = salted_groups.select(
        *_SALTED_GROUP_KEYS,
        (
            F.row_number().over(content_window.orderBy(F.desc("keep_id"), "salt")) == 1
        ).alias("wins"),
        F.max("keep_id").over(content_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
    )
    merged_groups = salted_groups.drop("keep_id", "group_size").join(
        cross_salt_stats, _SALTED_GROUP_KEYS
    )
    members = unsalted_groups.unionByName(merged_groups).select(
        "*", F.posexplode("members").alias("place", "member")
    )
    is_kept = F.col("wins") & (F.col("place") == 0)
    return members.select(
        "member.doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    digest: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged."""
    row_to_keep = F.max_by("row", F.struct("row.doc_id", F.xxhash64("row.text"))).alias(
        "row"
    )
    groups = (
        _add_salt(docs, F.struct("*"), rows_per_salt, digest)
        .groupBy(_SALTED_GROUP_KEYS)
        .agg(row_to_keep, F.max("salts").alias("salts"))
    )
    merged_groups = (
        groups.filter(F.col("salts") > 1).groupBy("digest", "content").agg(row_to_keep)
    )
    return (
        groups.filter(F.col("salts") == 1)
        .select("row")
        .union(merged_groups.select("row"))
        .select("row.*")
    )


def _add_salt(
    docs: DataFrame, row: Column, rows_per_salt: int, digest: DigestFunction
) -> DataFrame:
    """Return each ``row`` with its ``content``, ``digest``, per-digest salt count (``salts``) and assigned ``salt``.

    Salt counts are estimated from a sample. They only affect how work is distributed, never the result.
    """

    def add_digest(df: DataFrame) -> DataFrame:
        with_content = df.select(
            row.alias("row"), lower_ascii(coalesce_empty("text")).alias("content")
        )
        return with_content.withColumn("digest", digest(F.col("content")))

    sample_fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    skewed_digests = materialize(
        add_digest(docs.sample(sample_fraction, seed=0))
        .groupBy("digest")
        .agg(F.ceil(F.count("*") / (sample_fraction * rows_per_salt)).alias("salts"))
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), "digest")
        .limit(_MAX_SALTED_DIGESTS)
    )
    # Duplicates in the same partition share a salt, so map-side aggregation reduces them to one row.
    return (
        add_digest(docs)
        .join(F.broadcast(skewed_digests), "digest", "left")
        .withColumn("salts", F.coalesce("salts", F.lit(1)))
        .withColumn("salt", F.spark_partition_id() % F.col("salts"))
    )
