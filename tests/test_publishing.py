"""Tests for daily table publishing and the CLI."""

import json
import uuid
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from segmill import RFVSegmenter
from segmill.cli import main
from segmill.plans.history import SnapshotHistory
from segmill.plans.incremental import SegmentTable
from segmill.queries import daily, ledger_steps, live, reports, segment_steps
from segmill.queries.extract import STANDARD_TRANSACTION_TYPES
from segmill.sources import archive, catalog
from segmill.sources.exports import ExportLoader
from segmill.sources.raw_accounts import RawAccountLayout, load_accounts
from segmill.sources.scratch import create_local_relation
from segmill.sources.tables import Wallet
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_wallet import write_wallet
from tests.stops import stops_at
from tests.tables import AS_OF, ago

TABLE_NAMES = ("rfv", "rfv_data", "rfv_group_summary")


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def read_days_by_table(spark, database):
    names = [row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()]
    return {
        name: [row.day for row in spark.table(f"{database}.{name}").collect()]
        for name in names
    }


def publish_day(spark, database, day):
    df = spark.range(1, numPartitions=1).select(F.lit(day).alias("day"))
    catalog.publish(df, df, date(2022, 7, day), database)


def build_input_args(wallet):
    return [
        "--accounts",
        wallet.path("wallet_accounts"),
        "--transactions",
        wallet.path("wallet_transactions"),
    ]


@pytest.mark.parametrize("failing_write", [2, 5])
def test_rerun_completes_interrupted_publish_and_preserves_earlier_snapshots(
    spark, database, failing_write
):
    publish_day(spark, database, 1)
    with stops_at(catalog, "write_table", failing_write):
        publish_day(spark, database, 2)
    publish_day(spark, database, 2)
    day_by_suffix = {"": 2, "_2022_07_01": 1, "_2022_07_02": 2}
    assert read_days_by_table(spark, database) == {
        name + suffix: [day]
        for name in TABLE_NAMES
        for suffix, day in day_by_suffix.items()
    }


def test_publish_overwrites_files_not_registered_in_catalog(spark, database, tmp_path):
    location = tmp_path / "the team's tables"
    spark.range(5).write.parquet(str(location / "rfv"))
    catalog.ensure_database(spark, database, str(location))
    publish_day(spark, database, 1)
    assert read_days_by_table(spark, database)["rfv"] == [1]
    assert spark.read.parquet(str(location / "rfv")).count() == 1


def test_interrupted_archive_preserves_all_rows_and_share_columns(spark, database):
    for day in (1, 2, 3):
        summary_df = spark.range(1).selectExpr(
            f"{day} AS TPN", f"0.5d AS `type.{day}TPVshare`"
        )
        catalog.write_snapshot(
            summary_df, "rfv_group_summary", date(2022, 7, day), database
        )
    catalog.write_table(spark.range(1), "rfv_2022_13_01", database)
    args = [
        "archive",
        "--database",
        database,
        "--as-of",
        "2022-07-10",
        "--retention-days",
    ]
    assert main([*args, "8"]) == 0
    with stops_at(archive, "_control_totals", 1):
        main([*args, "7"])
    for _ in range(2):
        assert main([*args, "7"]) == 0
        expected_tables = {
            "rfv_2022_13_01",
            "rfv_group_summary_2022_07_03",
            "rfv_group_summary_history",
        }
        assert set(catalog.list_table_names(spark, database)) == expected_tables
        archived = collect_sorted_rows(
            spark.table(f"{database}.rfv_group_summary_history")
        )
        assert archived == [
            (1, 0.5, None, date(2022, 7, 1)),
            (2, None, 0.5, date(2022, 7, 2)),
        ]
    spark.range(1).write.saveAsTable(f"{database}.rfv_2020_01_01")
    assert (
        main([*args, "7"]) == 1
        and spark.table(f"{database}.rfv_2020_01_01").count() == 1
    )


def test_daily_command_publishes_raw_accounts_with_custom_lookup(
    spark, odd_wallet, database, tmp_path
):
    wallet = Wallet(spark, odd_wallet)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"types": STANDARD_TRANSACTION_TYPES}))
    args = [
        "daily",
        "--transactions",
        wallet.path("wallet_transactions"),
        "--as-of",
        "2022-07-01T12:00",
    ]
    args += [
        "--raw-accounts",
        wallet.path("raw_accounts"),
        "--exclude",
        wallet.path("house_accounts"),
    ]
    args += [
        "--lookup",
        wallet.path("segment_maps"),
        "relaxed",
        "--settings",
        str(settings_path),
    ]
    assert main([*args, "--database", database]) == 0
    assert_matches_sql(
        spark.table(f"{database}.rfv_data_2022_07_01"),
        daily.RAW_ACCOUNTS_RFV_SEGMENTS_SQL,
        odd_wallet,
    )
    assert_matches_sql(
        spark.table(f"{database}.rfv_group_summary"),
        daily.RAW_ACCOUNTS_RFV_SUMMARY_SQL,
        odd_wallet,
    )


def test_daily_command_writes_nothing_on_invalid_ledger_schema(
    spark, odd_wallet, database, capsys
):
    wallet = Wallet(spark, odd_wallet)
    input_args = [
        "--accounts",
        wallet.path("wallet_accounts"),
        "--transactions",
        wallet.path("transaction_feed"),
    ]
    assert main(["daily", *input_args, "--database", database]) == 1
    assert "extra column 'message_id'" in capsys.readouterr().err
    assert not spark.catalog.databaseExists(database)


def test_unknown_lookup_scheme_leaves_tables_unchanged(
    spark, odd_wallet, database, capsys
):
    wallet = Wallet(spark, odd_wallet)
    publish_day(spark, database, 1)
    before = read_days_by_table(spark, database)
    lookup_args = ["--lookup", wallet.path("segment_maps"), "relaxd"]
    assert (
        main(["daily", *build_input_args(wallet), *lookup_args, "--database", database])
        == 1
    )
    assert "no scheme 'relaxd', only: draft, relaxed, tiers" in capsys.readouterr().err
    assert read_days_by_table(spark, database) == before


def test_types_over_pivot_limit_fail_fast_unless_published_in_long_format(
    spark, odd_wallet, database, set_conf, capsys
):
    set_conf("spark.sql.pivotMaxValues", "5")
    args = [
        "daily",
        *build_input_args(Wallet(spark, odd_wallet)),
        "--as-of",
        "2022-07-01T12:00",
        "--database",
        database,
    ]
    with patch.object(RFVSegmenter, "fit") as mock_fit:
        assert main(args) == 1
    assert (
        "long form" in capsys.readouterr().err
        and not mock_fit.called
        and not spark.catalog.databaseExists(database)
    )
    assert main([*args, "--long-shares"]) == 0
    assert_matches_sql(
        spark.table(f"{database}.rfv_type_shares"),
        reports.SEGMENT_TYPE_SHARES_SQL,
        odd_wallet,
    )
    assert spark.table(f"{database}.rfv_group_summary").count() == 10


def test_query_cleans_up_temporary_database(spark, odd_wallet):
    before = spark.catalog.listDatabases()
    assert segment_steps.write_summary(spark, odd_wallet).count() == 10
    assert spark.catalog.listDatabases() == before


@pytest.fixture
def tied_wallet(spark, tmp_path_factory):
    """Return a wallet with a single scorable account, so all quantile edges are tied."""
    tables = {
        "wallet_accounts": [(1, ago(400), True)],
        "wallet_transactions": [(1, ago(300), 50.0, "card")],
    }
    return Wallet(spark, str(write_wallet(tmp_path_factory.mktemp("tied"), tables)))


def test_backfill_command_allows_tied_edges_and_resumes_on_later_date(
    spark, tied_wallet, tmp_path
):
    for as_of in ("2022-05-30", "2022-05-31", "2022-06-01T11:59"):
        options = ["--folder", str(tmp_path), "--as-of", as_of, "--months", "2"]
        assert main(["backfill", *build_input_args(tied_wallet), *options]) == 0
        assert SnapshotHistory(spark, str(tmp_path)).dates() == [
            date(2022, 4, 1),
            date(2022, 5, 1),
        ]


def test_follow_command_allows_tied_edges(tied_wallet, tmp_path):
    options = [
        "--feed",
        tied_wallet.path("transaction_feed"),
        "--changes",
        tied_wallet.path("account_changes"),
    ]
    assert (
        main(
            [
                "follow",
                *build_input_args(tied_wallet),
                *options,
                "--folder",
                str(tmp_path),
            ]
        )
        == 0
    )


def test_follow_command_publishes_segments(spark, odd_wallet, tmp_path):
    wallet = Wallet(spark, odd_wallet)
    options = [
        "--feed",
        wallet.path("transaction_feed"),
        "--changes",
        wallet.path("account_changes"),
    ]
    assert (
        main(
            [
                "follow",
                *build_input_args(wallet),
                *options,
                "--folder",
                str(tmp_path),
                "--as-of",
                "2022-07-15 12:00",
            ]
        )
        == 0
    )
    published = SegmentTable(
        spark, str(tmp_path / "segments"), key=["aid", "rfv"]
    ).read()
    assert_matches_sql(published, live.STREAM_RFV_SEGMENTS_SQL, odd_wallet)


def test_ingest_command_reads_catalog_table(spark, odd_wallet, tmp_path):
    Wallet(spark, odd_wallet).table("transaction_exports").createOrReplaceTempView(
        "landed_lines"
    )
    assert main(["ingest", "--exports", "landed_lines", "--folder", str(tmp_path)]) == 0
    loader = ExportLoader(spark, str(tmp_path))
    assert (loader.transactions().count(), loader.quarantine().count()) == (50, 3)


def test_queries_can_be_listed_and_run_by_name(spark, odd_wallet, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "bonus_hunters: The accounts that only cashed out" in capsys.readouterr().out
    assert (
        main(
            ["query", "bonus_hunters", odd_wallet, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        ledger_steps.BONUS_HUNTERS_SQL,
        odd_wallet,
    )


def test_load_accounts_supports_custom_column_names_and_status_labels(spark):
    rows = [
        ("5", ago(3), "on"),
        ("4", None, "off"),
        ("3", ago(1), "on"),
        ("2", ago(9), "on"),
        ("1", ago(9), "ON"),
    ]
    layout = RawAccountLayout(
        "number", "opened", "mode", active_label="on", blocked_label="off"
    )
    raw_df = create_local_relation(
        spark, rows, "number string, opened timestamp_ntz, mode string"
    )
    accounts_df = load_accounts(raw_df, AS_OF, excluded=[2], layout=layout)
    assert [tuple(row) for row in accounts_df.collect()] == [
        (4, None, False),
        (5, ago(3.5), True),
    ]
    assert collect_sorted_rows(load_accounts(raw_df, AS_OF, layout=layout), "aid") == [
        (2,),
        (4,),
        (5,),
    ]
