"""The shapes of the input tables, and the checks that admit them."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions.times import utc_column

TRANSACTIONS_SCHEMA = "aid bigint, tdate timestamp_ntz, value float, ttype string"
FEED_SCHEMA = f"message_id bigint, posted_at timestamp_ntz, {TRANSACTIONS_SCHEMA}"
ACCOUNTS_SCHEMA = "aid bigint, adate timestamp_ntz, status boolean"
CHANGES_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, op string, {ACCOUNTS_SCHEMA}"
)
SEGMENTS_SCHEMA = "aid bigint, r bigint, f bigint, v bigint, rfv bigint, group string"

# The columns of each input, and the types they may have.
_TRANSACTION_COLUMNS = {
    "aid": ("int", "bigint"),
    "tdate": ("timestamp_ntz", "timestamp"),
    "value": ("float",),
    "ttype": ("string",),
}
_ACCOUNT_COLUMNS = {
    "aid": ("int", "bigint"),
    "adate": ("timestamp_ntz", "timestamp", "date"),
    "status": ("boolean",),
}
_HISTORY_COLUMNS = {
    "entry_id": ("int", "bigint"),
    "aid": ("int", "bigint"),
    "effective_at": ("timestamp_ntz", "timestamp"),
    "status": ("boolean",),
}


class SchemaError(ValueError):
    """An input table has the wrong columns. The message names every one of them."""

    def __init__(self, table: str, faults: Sequence[str]) -> None:
        super().__init__(f"{table} refused: {'; '.join(faults)}")
        self.faults = tuple(faults)


def _find_schema_errors(
    table: DataFrame, expected: Mapping[str, Sequence[str]]
) -> list[str]:
    occurrences = Counter(table.columns)
    types = dict(table.dtypes)
    faults = []
    for name, allowed in expected.items():
        if name not in occurrences:
            faults.append(f"missing column '{name}'")
        elif occurrences[name] > 1:
            faults.append(f"column '{name}' occurs {occurrences[name]} times")
        elif types[name] not in allowed:
            faults.append(
                f"column '{name}' is {types[name]}, not {' or '.join(allowed)}"
            )
    return faults


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Returns the table unchanged if it has exactly the four ledger columns, in any order.

    Only the schema is looked at, so a wrong table is refused before any work is done.
    """
    faults = _find_schema_errors(transactions, _TRANSACTION_COLUMNS)
    faults += [
        f"extra column '{name}'"
        for name in transactions.columns
        if name not in _TRANSACTION_COLUMNS
    ]
    if faults:
        raise SchemaError("transactions", faults)
    return transactions


def prepare_accounts(accounts: DataFrame) -> DataFrame:
    """``aid``, ``adate`` and ``status`` in their standard types. Other columns are ignored.

    ``aid`` must be the table's key. That is not checked, as it would cost a shuffle on every run.
    """
    if faults := _find_schema_errors(accounts, _ACCOUNT_COLUMNS):
        raise SchemaError("accounts", faults)
    return accounts.filter(F.col("aid").isNotNull()).select(
        F.col("aid").cast("long"),
        utc_column(accounts, "adate").alias("adate"),
        "status",
    )


def prepare_status_history(history: DataFrame) -> DataFrame:
    """The entries that name an account. Of those with one ``effective_at``, the highest ``entry_id`` is right."""
    if faults := _find_schema_errors(history, _HISTORY_COLUMNS):
        raise SchemaError("status history", faults)
    standard = {
        "aid": F.col("aid").cast("long"),
        "effective_at": utc_column(history, "effective_at"),
    }
    return history.filter(F.col("aid").isNotNull()).withColumns(standard)
