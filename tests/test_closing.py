"""Tests for the daily close, using inputs small enough to trace each row."""

import uuid
from unittest.mock import patch

import pytest

from segmill.cli import main
from segmill.plans import closing
from segmill.queries import updates
from segmill.sources import catalog
from tests.compare import assert_rows, collect_sorted_rows
from tests.odd_wallet import write_wallet
from tests.stops import stops_at
from tests.tables import AS_OF, ago


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Account 1 has two payments, 2 is blocked later, 3 has a payment reversed by the feed, and 9 is a house account."""
    reversal = (1, AS_OF, 3, ago(4), -6.0, "card")
    null_account_message = (2, AS_OF, None, ago(1), 2.0, "card")
    line = '{"aid": 1, "tdate": "2022-07-03 10:00:00", "value": 30, "ttype": "bill"}'
    tables = {
        "wallet_transactions": [
            (aid, ago(4), 2.0 * aid, "card") for aid in (1, 2, 3, 9)
        ],
        "wallet_accounts": [(aid, ago(50), True) for aid in (1, 2, 3, 9)],
        "transaction_feed": [
            reversal,
            reversal,
            reversal,
            null_account_message,
            null_account_message,
        ],
        "transaction_exports": [(1, "a", line), (2, "a", line[:-1])],
        "account_changes": [(1, AS_OF, "update", 2, ago(50), False)],
        "house_accounts": [(9, None)],
    }
    return str(write_wallet(tmp_path_factory.mktemp("sources"), tables))


def test_every_row_has_one_outcome(spark, folder):
    assert_rows(
        updates.all_sources_daily_close(spark, folder),
        [
            ("export", "awaken, unengaged", 1, 1, 30),
            ("export", "quarantined", 1, 0, 0),
            ("feed", "none", 1, 1, 6),
            ("feed", "quarantined", 1, 0, 2),
            ("feed", "redelivered", 3, 1, 14),
            ("ledger", "awaken, unengaged", 1, 1, 2),
            ("ledger", "house", 1, 1, 18),
            ("ledger", "none", 1, 1, 6),
            ("ledger", "stucked", 1, 1, 4),
        ],
    )


def test_close_does_not_publish_on_row_count_mismatch_and_can_be_retried(
    spark, folder, capsys
):
    database = f"db_{uuid.uuid4().hex}"
    cli_args = ["close", folder, "--database", database, "--as-of", "2022-07-15T12:00"]
    original_outcomes = closing._outcomes
    with patch.object(
        closing,
        "_outcomes",
        lambda *tables: original_outcomes(*tables).filter("outcome != 'house'"),
    ):
        assert main(cli_args) == 1
    assert "the ledger has 4 rows, but 3" in capsys.readouterr().err
    assert not spark.catalog.tableExists(f"{database}.rfv")
    with stops_at(catalog, "write_segments", 1):
        main(cli_args)
    assert main(cli_args) == 0
    assert collect_sorted_rows(spark.table(f"{database}.rfv"), "aid", "rfv") == [
        (1, 6),
        (2, 0),
        (2, 1),
    ]
    assert spark.table(f"{database}.{closing.TRANSACTIONS_TABLE}").count() == 6
    assert collect_sorted_rows(
        spark.table(f"{database}.{closing.QUARANTINE_TABLE}"), "source"
    ) == [("export",), ("feed",)]
