"""Tests for erasing accounts from persisted stores, using a few synthetic rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from segmill.plans.erasure import ErasableStore, get_deleted_accounts
from segmill.sources.files import SharedPath, TemporaryFolder
from segmill.sources.scratch import create_local_relation
from tests.compare import collect_sorted_rows
from tests.stops import stops_at

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
RETAINED_ROWS = [
    (None, date(2022, 1, 9)),
    (2, None),
    (2, date(2022, 1, 31)),
    (2, date(2022, 1, 31)),
    (3, MARCH),
]
ERASED_ROWS = [(1, None), (1, JANUARY), (1, JANUARY), (1, date(2022, 2, 28))]
EXPECTED_REPORT = [
    (None, 1, 1, 1, 1),
    (JANUARY, 2, 1, 3, 1),
    (FEBRUARY, 1, 1, 0, 0),
    (MARCH, 0, 0, 1, 1),
]


@pytest.fixture
def store(spark):
    return ErasableStore(
        create_local_relation(
            spark, RETAINED_ROWS + ERASED_ROWS, "aid bigint, day date"
        ),
        "day",
    )


def accounts(spark, *aids):
    return create_local_relation(spark, [(aid,) for aid in aids], "aid bigint")


def list_parquet_files(store):
    return set(Path(store.path.removeprefix("file://")).rglob("*.parquet"))


def read_stored_account_ids(store):
    return sorted(
        aid or 0
        for file in list_parquet_files(store)
        for aid in pq.ParquetFile(file).read()["aid"].to_pylist()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erase_purges_rows_and_rewrites_only_affected_partitions(
    spark, store, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    files_before = list_parquet_files(store)
    store.erase(accounts(spark, 1, 1, 9, None))
    assert collect_sorted_rows(store.read()) == RETAINED_ROWS
    assert collect_sorted_rows(store.report()) == EXPECTED_REPORT
    assert read_stored_account_ids(store) == [0, 2, 2, 2, 3]
    assert [file.parent.name for file in files_before & list_parquet_files(store)] == [
        f"store_month={MARCH}"
    ]


@pytest.mark.parametrize(
    "stop", [(SharedPath, "write_text", 1), (TemporaryFolder, "remove_part", 2)]
)
def test_interrupted_erasure_completes_on_retry(spark, store, stop):
    with stops_at(*stop):
        store.erase(accounts(spark, 1))
    assert (
        collect_sorted_rows(store.read().filter("aid IS DISTINCT FROM 1"))
        == RETAINED_ROWS
    )
    store.erase(accounts(spark, 1))
    assert collect_sorted_rows(store.report()) == EXPECTED_REPORT
    assert read_stored_account_ids(store) == [0, 2, 2, 2, 3]


def test_erasures_are_cumulative(spark, store):
    store.erase(accounts(spark, 1))
    store.erase(accounts(spark, 2))
    assert collect_sorted_rows(store.report()) == [
        (None, 2, 2, 0, 0),
        (JANUARY, 4, 2, 1, 0),
        *EXPECTED_REPORT[2:],
    ]
    assert read_stored_account_ids(store) == [0, 3]


def test_account_is_deleted_only_if_latest_change_is_delete(spark):
    change_log = [
        (1, "delete", 1),
        (1, "delete", 1),
        (3, "insert", 2),
        (2, "delete", 2),
        (4, "DELETE", 3),
    ]
    schema = (
        "change_id bigint, op string, aid bigint, adate timestamp_ntz, status boolean"
    )
    assert collect_sorted_rows(
        get_deleted_accounts(
            create_local_relation(
                spark, [(*change, None, None) for change in change_log], schema
            )
        )
    ) == [(1,)]


@pytest.mark.parametrize("names", [(), ("..",), ("a/../..",), ("",)])
def test_remove_part_rejects_empty_paths_and_path_traversal(spark, tmp_path, names):
    with pytest.raises(ValueError):
        TemporaryFolder(spark, str(tmp_path)).remove_part(*names)
