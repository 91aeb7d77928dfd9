"""Tests for export line validation and loading, using Python's JSON parser as the reference."""

import json
import re
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.queries.updates import export_ingest
from segmill.sources.batches import BatchTable
from segmill.sources.exports import ExportLoader, validate_export_lines
from segmill.sources.schemas import validate_transactions
from segmill.sources.scratch import create_local_relation
from segmill.sources.tables import Wallet
from tests.compare import collect_sorted_rows
from tests.stops import stops_at

RESULT_COLUMNS = ("line_id", "verdict", "aid", "tdate", "value", "ttype")


class JsonObject(list):
    """A JSON object's key-value pairs, including duplicate keys."""


def refuse(token):
    raise ValueError(token)


def read_id(token):
    return token if type(token) is int and -(2**63) <= token < 2**63 else refuse(token)


def read_time(token):
    matches_format = type(token) is str and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", token, re.ASCII
    )
    return datetime.fromisoformat(token) if matches_format else refuse(token)


def read_value(token):
    fits_float32 = type(token) in (int, float) and abs(token) < 2.0**128 - 2.0**103
    return float(np.float32(token)) if fits_float32 else refuse(token)


def read_type(token):
    return token if type(token) is str else refuse(token)


def reference_parse_line(line):
    parsers = {
        "aid": read_id,
        "tdate": read_time,
        "value": read_value,
        "ttype": read_type,
    }
    verdict = "malformed"
    try:
        pairs = json.loads(
            line or "", object_pairs_hook=JsonObject, parse_constant=refuse
        )
        fields = dict(pairs) if isinstance(pairs, JsonObject) else refuse(line)
        verdict = "columns"
        row = [] if sorted(key for key, _ in pairs) == sorted(parsers) else refuse(line)
        for verdict, parse in parsers.items():
            row.append(None if fields[verdict] is None else parse(fields[verdict]))
        return "ok", *row
    except ValueError:
        return verdict, None, None, None, None


def assert_matches_reference(spark, lines):
    validated_df = validate_export_lines(
        create_local_relation(spark, enumerate(lines), "line_id bigint, line string")
    )
    for (_, *actual), line in zip(
        collect_sorted_rows(validated_df, *RESULT_COLUMNS), lines, strict=True
    ):
        assert tuple(actual) == reference_parse_line(line), line


def make_json_line(aid="1", tdate='"2022-06-17 06:08:54"', value="1.5", ttype='"card"'):
    return f'{{"aid":{aid},"tdate":{tdate},"value":{value},"ttype":{ttype}}}'


VALID_LINE = make_json_line()

# All lines below are synthetic, and most are intentionally invalid.
LINE_VARIANTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        '""',
        "[]",
        "{}",
        f"[{VALID_LINE}]",
        "aid,tdate,value,ttype",
        "\ufeff" + VALID_LINE,
    ),
    *(
        f" \t{VALID_LINE}\r\n",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE + ",",
        VALID_LINE + "x",
        VALID_LINE + "}",
        VALID_LINE + "]",
        VALID_LINE + "]}",
    ),
    *(
        VALID_LINE + ',{"end":null}',
        VALID_LINE + ',{"end":null}]}',
        VALID_LINE + '],"items":[' + VALID_LINE,
        "/* note */" + VALID_LINE,
    ),
    *(
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace('"aid"', "aid"),
        VALID_LINE.replace("}", ",}"),
        VALID_LINE.replace(":1,", " : 1 , "),
    ),
    *(
        VALID_LINE.replace("aid", "AID"),
        VALID_LINE.replace("aid", r"\u0061id"),
        VALID_LINE.replace("{", '{"aid":1,'),
    ),
    *(
        VALID_LINE.replace('"value"', '"aid"'),
        VALID_LINE.replace("{", '{"memo":"' + r"a \"b\" " * 20_000 + '",'),
    ),
    *(VALID_LINE[:length] for length in range(len(VALID_LINE))),
]
JSON_TOKENS = [
    *(
        "null",
        "true",
        "[]",
        "[1]",
        '{"a":1,"a":2}',
        '""',
        '"1"',
        '"null"',
        "NaN",
        "Infinity",
        "-Infinity",
        "nul",
    ),
    *(
        "0",
        "-0",
        "-7",
        "01",
        "+1",
        "1.",
        ".5",
        "1.0",
        "1e2",
        "1E-2",
        "1,5",
        "0x10",
        "1f",
        "16777217",
        "1e-60",
    ),
    *(
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "3.4028235e38",
        "3.5e38",
        "1e999",
        "9" * 60,
    ),
    *(
        r'"a\nb\"c\\"',
        r'"\u00e3\ud83d\ude00"',
        '"cartão"',
        '"tab\there"',
        r'"\x41"',
        r'"\u12"',
        '"$1"',
        '"s"',
    ),
]
TIMESTAMP_STRINGS = [
    *(
        "2022-02-28 23:59:59.999999",
        "2024-02-29 00:00:00.1",
        "0001-01-01 00:00:00",
        "2022-03-13 02:30:00",
    ),
    *(
        "2022-02-29 00:00:00",
        "2022-13-01 00:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01 00:00:60",
        "2022-01-01",
    ),
    *(
        "0000-01-01 00:00:00",
        "2022-01-01T00:00:00",
        "2022-01-01 00:00:00Z",
        "2022-01-01 00:00:00.",
        "2022-1-1 0:0:0",
    ),
    *(
        "2022-01-01 00:00:00.1234567",
        r"2022-01-01 00:00:00\n",
        " 2022-01-01 00:00:00",
        r"2022\u002d01-01 00:00:00",
    ),
]


def test_validation_matches_reference_on_edge_cases(spark):
    field_variants = [
        make_json_line(**{name: token})
        for name in ("aid", "tdate", "value", "ttype")
        for token in JSON_TOKENS
    ]
    assert_matches_reference(
        spark,
        [
            VALID_LINE,
            *LINE_VARIANTS,
            *field_variants,
            *(make_json_line(tdate=f'"{time}"') for time in TIMESTAMP_STRINGS),
        ],
    )


EDITS = st.tuples(
    st.integers(0, len(VALID_LINE)),
    st.integers(0, 3),
    st.text('{}[]",:\\ -.0e1n', max_size=3),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(EDITS, min_size=100, max_size=100))
def test_validation_matches_reference_on_fuzzed_lines(spark, edits):
    assert_matches_reference(
        spark,
        [
            VALID_LINE[:offset] + text + VALID_LINE[offset + num_removed :]
            for offset, num_removed, text in edits
        ],
    )


def test_validation_matches_reference_on_sample_exports(spark, sample_wallet):
    lines = collect_sorted_rows(
        Wallet(spark, sample_wallet).table("transaction_exports"), "line_id", "line"
    )
    assert collect_sorted_rows(export_ingest(spark, sample_wallet)) == [
        (line_id, *reference_parse_line(line)) for line_id, line in lines
    ]


@pytest.mark.parametrize("failing_write", [1, 2, 3])
def test_lines_load_exactly_once_across_failures_and_reloads(
    spark, tmp_path, failing_write
):
    rows = [
        (1, "monday", VALID_LINE),
        (2, "monday", VALID_LINE),
        (3, "monday", "junk"),
        (4, "tuesday", make_json_line(aid="2")),
    ]
    exports = create_local_relation(
        spark, rows, "line_id bigint, file_name string, line string"
    )
    loader = ExportLoader(spark, str(tmp_path))
    with stops_at(BatchTable, "append", failing_write):
        loader.load(exports.filter("file_name = 'monday'"))
    loader.load(exports)
    loader.load(exports)
    assert collect_sorted_rows(validate_transactions(loader.transactions()), "aid") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(loader.quarantine()) == [
        (3, "monday", "junk", "malformed")
    ]
