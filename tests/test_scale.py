"""Scalability tests for large or skewed data: query plans, hot keys and scratch storage."""

import re
import tempfile
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from segmill import scratch_scope
from segmill.operators import joins
from segmill.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from segmill.operators.ledger import count_copies
from segmill.operators.spread import AccountSpread
from segmill.plans.rhythm import compute_transaction_gaps
from segmill.queries import audits, daily, history, ledger_steps, reports, segment_steps
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    STANDARD_TRANSACTION_TYPES,
    fit_wallet_model,
)
from segmill.sources.scratch import materialize
from segmill.sources.tables import Wallet
from tests.compare import assert_matches_sql, assert_same_table
from tests.tables import get_query_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and a sixth have a null key."""
    return spark.range(0, 60_000, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS aid",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(4_000).selectExpr("cast(id % 3000 AS int) AS aid", "id AS label")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, labels, how):
    assert_same_table(
        lookup_join(skewed, labels, ["aid"], how), skewed.join(labels, "aid", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_and_null_keys(skewed, labels, set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")

    def max_partition_fraction(df):
        return (
            df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count") / F.sum("count"))
            .first()[0]
        )

    assert max_partition_fraction(skewed.join(labels, "aid", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, labels, ["aid"], "left")) < 1 / 8


def test_bitmap_prefilter_keeps_all_matches_and_complete_key_groups(
    spark, skewed, labels, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 8)
    keys_df = labels.filter("aid < 100").select("aid").union(spark.sql("SELECT NULL"))
    input_counts = dict(skewed.groupBy("aid").count().collect())
    filtered_counts = dict(
        prefilter_by_keys(skewed, keys_df, ["aid"]).groupBy("aid").count().collect()
    )
    assert {None, *range(100)} < set(filtered_counts) and len(filtered_counts) < len(
        input_counts
    ) / 3
    assert filtered_counts == {aid: input_counts[aid] for aid in filtered_counts}


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("10MB", True), ("200k", True), ("100000", False), ("-1", False)],
)
def test_broadcast_check_includes_string_size(spark, set_conf, threshold, fits):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (
        fits_broadcast(spark.range(100).selectExpr("id", "repeat('x', 1000) AS label"))
        is fits
    )


@pytest.mark.usefixtures("as_if_large")
def test_transaction_gaps_are_exact_for_accounts_split_across_partitions(
    spark, odd_wallet
):
    gaps = compute_transaction_gaps(
        Wallet(spark, odd_wallet).transactions, EXTRACTED_AT, max_rows_per_window=10
    )
    assert_matches_sql(gaps, reports.ACCOUNT_TRANSACTION_GAPS_SQL, odd_wallet)


def test_features_scan_ledger_once_without_python_udfs(spark, odd_wallet, capsys):
    plan = get_query_plan(daily.rfv_features(spark, odd_wallet), capsys)
    assert plan.count("wallet_transactions.parquet") == 1
    assert "PushedFilters: [IsNotNull(aid)]" in plan
    assert not any(
        node in plan
        for node in ("Python", "Window", "SinglePartition", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name",
    [
        "scoring_transactions",
        "attach_activation",
        "recency_days",
        "daily_frequency",
        "daily_value",
    ],
)
def test_intermediate_feature_steps_scan_ledger_once(spark, odd_wallet, capsys, name):
    assert (
        get_query_plan(getattr(ledger_steps, name)(spark, odd_wallet), capsys).count(
            "wallet_transactions.parquet"
        )
        == 1
    )


def test_cohorts_and_cube_read_materialized_totals(spark, odd_wallet):
    for query in (segment_steps.union_cohorts, reports.segment_month_type_cube):
        assert not [
            path for path in query(spark, odd_wallet).inputFiles() if odd_wallet in path
        ]


@pytest.mark.parametrize(
    "query", [history.segment_migration_matrix, history.score_change_causes]
)
def test_snapshot_transitions_do_not_reshuffle_by_account(
    spark, odd_wallet, capsys, query
):
    assert "hashpartitioning(aid" not in get_query_plan(
        query(spark, odd_wallet), capsys
    )


def test_single_transaction_queries_do_not_sort_ledger(spark, odd_wallet, capsys):
    for query in (ledger_steps.sole_transactions, ledger_steps.bonus_hunters):
        assert "Sort" not in get_query_plan(query(spark, odd_wallet), capsys)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copied_heavily", [False, True])
def test_repartitioning_by_account_avoids_skew(skewed, set_conf, copied_heavily):
    set_conf("spark.sql.shuffle.partitions", "32")
    df = (
        skewed
        if copied_heavily
        else skewed.withColumn("payload", F.monotonically_increasing_id())
    )
    spread = AccountSpread.probe(df)
    assert spread == AccountSpread((7,), 32, copied_heavily)
    duplicate_counts = spread.count_copies(df)
    assert_same_table(duplicate_counts.drop("part"), count_copies(df))
    assert (
        duplicate_counts.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60_000 / 16
    )


@pytest.mark.usefixtures("as_if_large")
def test_quality_report_shuffles_ledger_once(spark, odd_wallet, capsys):
    plan = get_query_plan(audits.transaction_quality_report(spark, odd_wallet), capsys)
    assert len(re.findall(r"Exchange\nInput .*tdate", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_prefiltered_anti_join_matches_plain_anti_join(skewed, labels, monkeypatch):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 128)
    assert_same_table(
        joins.prefiltered_anti_join(skewed, labels, ["aid"]),
        skewed.join(labels, "aid", "left_anti"),
    )


@pytest.mark.parametrize("types", [STANDARD_TRANSACTION_TYPES, None])
def test_fitted_model_does_not_rescan_inputs(spark, odd_wallet, types):
    for result in fit_wallet_model(
        spark, odd_wallet, replace(ANALYSIS_CONFIG, types=types)
    ).transform():
        assert not [path for path in result.inputFiles() if odd_wallet in path]


def test_top_accounts_apply_partial_limit_before_shuffle(spark, odd_wallet, capsys):
    assert "row_number(), 100, Partial" in get_query_plan(
        reports.top_accounts_per_segment(spark, odd_wallet), capsys
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope():
        scoped_path = write_scratch_file()
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert unscoped_path.is_relative_to(urlparse(scratch_root).path)
