"""Ingest JSON Lines exports from an external processor.

Spark's JSON reader is permissive: it accepts quoted numbers, ignores extra keys and trailing text, and returns
null for values it can't parse. This module loads a line only if it matches the ledger schema exactly, and
quarantines any other line with the first check it fails.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.functions.amounts import is_true
from segmill.operators.joins import prefilter_by_keys
from segmill.sources.batches import MERGE_EVERY, BatchTable
from segmill.sources.pruning import build_pushdown_filter
from segmill.sources.schemas import TRANSACTIONS_SCHEMA

ACCEPTED = "ok"

_STRING_PREFIX = "s"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_json_object(line: Column) -> Column:
    """Wrap the line in a JSON envelope and parse it. Use ``_entries`` to extract the object.

    Every JSON string is prefixed first, because parsing values as strings would otherwise hide which were quoted.
    The line is then placed in an array, followed by a sentinel with an unprefixed key that no input can forge.
    Trailing text after the object either makes the array invalid or moves the sentinel out of second position.
    """
    prefixed_line = F.regexp_replace(line, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    envelope = F.concat(F.lit('{"items":['), prefixed_line, F.lit(',{"end":null}]}'))
    return F.from_json(
        envelope,
        "items array<map<string, string>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _entries(parsed: Column) -> Column:
    """Return the object's prefixed entries, including duplicate keys, or null if the line isn't a single object."""
    items = parsed["items"]
    is_well_formed = parsed["unreadable"].isNull() & F.map_contains_key(
        F.get(items, 1), "end"
    )
    return F.when(is_well_formed, F.get(items, 0))


def _parse_string(token: Column) -> Column:
    return F.when(
        token.startswith(_STRING_PREFIX),
        F.substr(token, F.lit(len(_STRING_PREFIX) + 1)),
    )


def _parse_integer(token: Column) -> Column:
    return F.when(token.rlike(_INTEGER_PATTERN), token.try_cast("long"))


def _parse_timestamp(token: Column) -> Column:
    return F.when(
        _parse_string(token).rlike(_TIMESTAMP_PATTERN),
        _parse_string(token).try_cast("timestamp_ntz"),
    )


def _parse_finite_float(token: Column) -> Column:
    number = token.try_cast("float")
    return F.when(token.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


# One parser per column, in validation order. A parser returns null for a token of the wrong type.
_COLUMN_PARSERS = {
    "aid": _parse_integer,
    "tdate": _parse_timestamp,
    "value": _parse_finite_float,
    "ttype": _parse_string,
}


def validate_export_lines(exports: DataFrame) -> DataFrame:
    """Validate each ``line``, adding a ``verdict`` and the four ledger columns (null unless the verdict is ``ok``).

    A failed line's verdict is ``malformed`` (not a single JSON object), ``columns`` (not exactly the four keys) or
    the name of the first field with an invalid value. JSON null is valid in every field.
    """
    entries = F.col("entries")
    tokens = {name: entries[_STRING_PREFIX + name] for name in _COLUMN_PARSERS}
    expected_keys = F.lit(sorted(_STRING_PREFIX + name for name in _COLUMN_PARSERS))
    verdict = F.when(entries.isNull(), "malformed")
    verdict = verdict.when(
        ~is_true(F.sort_array(F.map_keys(entries)) == expected_keys), "columns"
    )
    for name, token in tokens.items():
        verdict = verdict.when(token.isNotNull() & F.col(name).isNull(), name)
    ledger_columns = [
        F.when(F.col("verdict") == ACCEPTED, F.col(name)).alias(name)
        for name in _COLUMN_PARSERS
    ]
    return (
        exports.withColumn("parsed", _parse_json_object(F.col("line")))
        .withColumn("entries", _entries(F.col("parsed")))
        .withColumns(
            {name: parser(tokens[name]) for name, parser in _COLUMN_PARSERS.items()}
        )
        .withColumn("verdict", verdict.otherwise(ACCEPTED))
        .select(*exports.columns, "verdict", *ledger_columns)
    )


class ExportLoader:
    """An exactly-once loader for export lines (``line_id``, ``file_name``, ``line``).

    Each load first writes its validation results to a journal. The ``transactions`` (valid rows) and
    ``quarantine`` tables are populated from the journal, so an interrupted load is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        line_schema = "line_id bigint, file_name string, line string, verdict string"
        create_table = partial(BatchTable, spark, merge_every=MERGE_EVERY)
        self._journal = create_table(
            f"{folder}/journal",
            f"{line_schema}, {TRANSACTIONS_SCHEMA}",
            sort_by=["line_id"],
        )
        self._transactions = create_table(f"{folder}/transactions", TRANSACTIONS_SCHEMA)
        self._quarantine = create_table(f"{folder}/quarantine", line_schema)

    def load(self, exports: DataFrame) -> None:
        is_valid = F.col("verdict") == ACCEPTED
        pruned_journal = self._journal.read().filter(
            build_pushdown_filter(exports, "line_id")
        )
        loaded_ids = prefilter_by_keys(
            pruned_journal.select("line_id"), exports, ["line_id"]
        )
        new_lines = exports.join(loaded_ids, "line_id", "left_anti")
        validated_lines = validate_export_lines(new_lines).withColumn(
            "line", F.when(~is_valid, F.col("line"))
        )
        self._journal.append(validated_lines, self._journal.last_batch() + 1)
        for table, predicate in (
            (self._transactions, is_valid),
            (self._quarantine, ~is_valid),
        ):
            for batch_id in range(
                table.last_batch() + 1, self._journal.last_batch() + 1
            ):
                table.append(self._journal.read([batch_id]).filter(predicate), batch_id)

    def verdicts(self) -> DataFrame:
        """Return the ``line_id``, ``verdict`` and parsed fields of every loaded line."""
        return self._journal.read().select("line_id", "verdict", *_COLUMN_PARSERS)

    def transactions(self) -> DataFrame:
        return self._transactions.read().drop("batch")

    def quarantine(self) -> DataFrame:
        return self._quarantine.read().drop("batch")
