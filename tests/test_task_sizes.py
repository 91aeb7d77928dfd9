"""Test that task count, not task size, grows with the ledger, even when the session has few shuffle partitions."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.operators import ledger, spread
from segmill.queries import audits, ledger_steps, reports
from segmill.sources.tables import Wallet
from tests.compare import assert_matches_sql, assert_same_table
from tests.tables import get_query_plan

ROWS, ROWS_PER_TASK = 8_000, 500


@pytest.fixture(autouse=True)
def small_tasks(as_if_large, set_conf, monkeypatch):
    set_conf("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(
    scope="module", params=[0, 2_000], ids=["few copies", "one row copied heavily"]
)
def wallet(request, spark, tmp_path_factory) -> Wallet:
    """Build a synthetic wallet with a hot account, null account IDs, bonus hunters, duplicates, reversals and nulls."""
    tables = Wallet(spark, str(tmp_path_factory.mktemp("wallet")))
    seed_df = spark.range(0, ROWS, numPartitions=8).selectExpr(
        "id", f"if(id < {request.param}, 5, id % 5000) AS n"
    )
    seed_df.selectExpr(
        "CASE WHEN n % 5 = 0 THEN 7 WHEN n % 50 = 2 THEN n WHEN n % 10 != 1 THEN n % 400 END AS aid",
        "timestampadd(HOUR, if(n % 97 = 0, NULL, n), TIMESTAMP_NTZ '2021-11-01') AS tdate",
        "cast(nullif(n % 43, 1) * if(id % 3 = 0, -1, 1) AS float) AS value",
        "get(array('pixOut', 'pixIn', 'card', 'tedOut', 'bill', 'card'), cast(n % 7 AS int)) AS ttype",
    ).write.parquet(tables.path("wallet_transactions"))
    spark.range(380).selectExpr(
        "id AS aid",
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2021-01-01') AS adate",
        "id % 11 != 0 AS status",
    ).write.parquet(tables.path("wallet_accounts"))
    return tables


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def min_account_shuffle_partitions(df: DataFrame, capsys) -> int:
    """Return the minimum partition count across shuffles whose first partitioning key is the account ID."""
    return min(
        map(
            int,
            re.findall(
                r"hashpartitioning\(aid#.*, (\d+)\), [A-Z]", get_query_plan(df, capsys)
            ),
        )
    )


def test_repartitioning_by_account_bounds_partition_size(wallet):
    df = ledger.prepare_ledger(wallet.transactions)
    duplicate_counts = spread.AccountSpread.probe(df).count_copies(df)
    assert max_partition_rows(duplicate_counts) < 2 * ROWS_PER_TASK
    assert_same_table(duplicate_counts.drop("part"), ledger.count_copies(df))


def test_quality_report_bounds_partition_size(spark, wallet, capsys):
    report = audits.transaction_quality_report(spark, wallet.folder)
    assert ROWS / min_account_shuffle_partitions(report, capsys) < 2 * ROWS_PER_TASK
    assert_matches_sql(report, audits.TRANSACTION_QUALITY_REPORT_SQL, wallet.folder)


def test_cube_bounds_partition_size_and_counts_split_accounts_once(
    spark, wallet, capsys
):
    cube = reports.segment_month_type_cube(spark, wallet.folder)
    assert ROWS / min_account_shuffle_partitions(cube, capsys) < 2 * ROWS_PER_TASK
    assert_matches_sql(cube, reports.SEGMENT_MONTH_TYPE_CUBE_SQL, wallet.folder)


def test_deduplication_bounds_partition_size(wallet):
    assert (
        max_partition_rows(
            ledger.deduplicate_transactions(ledger.prepare_ledger(wallet.transactions))
        )
        < 2 * ROWS_PER_TASK
    )


def test_selecting_scoring_transactions_bounds_partition_size(spark, wallet, capsys):
    df = ledger_steps.scoring_transactions(spark, wallet.folder)
    assert ROWS / min_account_shuffle_partitions(df, capsys) < 2 * ROWS_PER_TASK
    assert_matches_sql(df, ledger_steps.SCORING_TRANSACTIONS_SQL, wallet.folder)


def test_finding_duplicate_transactions_bounds_partition_size(spark, wallet, capsys):
    duplicates = audits.repeated_transactions(spark, wallet.folder)
    assert ROWS / min_account_shuffle_partitions(duplicates, capsys) < 2 * ROWS_PER_TASK
    assert_matches_sql(duplicates, audits.REPEATED_TRANSACTIONS_SQL, wallet.folder)


def test_dropping_all_duplicates_bounds_partition_size(spark, wallet, capsys):
    df = ledger_steps.unrepeated_rows(spark, wallet.folder)
    assert ROWS / min_account_shuffle_partitions(df, capsys) < 2 * ROWS_PER_TASK
    assert_matches_sql(df, ledger_steps.UNREPEATED_ROWS_SQL, wallet.folder)


@pytest.fixture
def many_merged_partitions(small_tasks, set_conf):
    set_conf("spark.sql.shuffle.partitions", "40")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ledger_steps.scoring_transactions, ledger_steps.SCORING_TRANSACTIONS_SQL),
        (ledger_steps.unrepeated_rows, ledger_steps.UNREPEATED_ROWS_SQL),
    ],
    ids=["by account", "by value"],
)
def test_aqe_does_not_coalesce_into_oversized_partitions(
    spark, wallet, many_merged_partitions, query, statement
):
    df = query(spark, wallet.folder)
    assert max_partition_rows(df) < ROWS_PER_TASK
    assert_matches_sql(df, statement, wallet.folder)


def test_aqe_coalesces_input_that_fits_one_partition(
    spark, wallet, many_merged_partitions, monkeypatch
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2 * ROWS)
    assert (
        ledger_steps.scoring_transactions(spark, wallet.folder).rdd.getNumPartitions()
        == 1
    )
