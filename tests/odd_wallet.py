"""Generate a small synthetic wallet dataset with frequent edge cases.

Timestamps fall on and around every boundary used by a job, and amounts on and around the bonus limits. The
ledger is skewed so that one account has a third of its rows, and every nullable column contains a null.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segmill.queries.extract import (
    BACKTEST_CUTOFF,
    EXTRACTED_AT,
    FEED_ENDS_AT,
    MONTHLY_SNAPSHOT_TIMES,
    STANDARD_TRANSACTION_TYPES,
)

ID = pa.int64()
TIME = pa.timestamp("us")
TEXT = pa.string()
TRANSACTION_FIELDS = {"aid": ID, "tdate": TIME, "value": pa.float32(), "ttype": TEXT}
ACCOUNT_FIELDS = {"aid": ID, "adate": TIME, "status": pa.bool_()}
SCHEMAS = {
    "wallet_transactions": TRANSACTION_FIELDS,
    "wallet_accounts": ACCOUNT_FIELDS,
    "raw_accounts": {"account_id": ID, "activated_at": TIME, "state": TEXT},
    "house_accounts": {"aid": ID, "purpose": TEXT},
    "segment_maps": {"scheme": TEXT, "code": ID, "label": TEXT},
    "transaction_feed": {"message_id": ID, "posted_at": TIME, **TRANSACTION_FIELDS},
    "account_changes": {
        "change_id": ID,
        "changed_at": TIME,
        "op": TEXT,
        **ACCOUNT_FIELDS,
    },
    "transaction_exports": {"line_id": ID, "file_name": TEXT, "line": TEXT},
    "account_status_history": {
        "entry_id": ID,
        "aid": ID,
        "effective_at": TIME,
        "status": pa.bool_(),
        "reason": TEXT,
    },
    "customer": {"c_custkey": ID},
    "orders": {
        "o_custkey": ID,
        "o_orderdate": TIME,
        "o_totalprice": pa.float64(),
        "o_orderpriority": TEXT,
    },
    "events": {"user_id": ID, "ts": TIME, "value": pa.float64(), "event_type": TEXT},
}

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
MERCHANT_ID = 7
IDS = [*range(1, 240), -5, 0, 2**40, 2**63 - 1]
TYPES = [
    *STANDARD_TRANSACTION_TYPES,
    "pixOut",
    "tedOut",
    "pixOut ",
    "PIXOUT",
    "cartão",
    "card.refund",
    "a`b",
    "",
    None,
]
AMOUNTS = [0.0, 0.25, 5.0, 10.0, 10.25, 20.0, 20.25, 30.0, 50.0, 50.25, 2.0**26, None]
STATES = [
    *["Apta"] * 12,
    "Não Apta",
    "Não Apta",
    "Não Apta",
    "apta",
    "Apta ",
    "Em Análise",
    "",
    None,
]

# The last two are nonexistent and ambiguous, respectively, in the test session's time zone (DST transitions).
BOUNDARY_TIMESTAMPS = [
    *MONTHLY_SNAPSHOT_TIMES,
    datetime(2021, 7, 1, 12),
    EXTRACTED_AT - DAY,
    BACKTEST_CUTOFF,
    FEED_ENDS_AT,
    datetime(2022, 7, 1),
    datetime(2022, 1, 1),
    datetime(1970, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2021, 11, 7, 1, 30),
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def write_wallet(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def write_empty_wallet(output_dir: Path) -> Path:
    return write_wallet(output_dir, {})


def write_edge_case_wallet(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    transactions = _transactions(rng)
    return write_wallet(
        output_dir,
        {
            "wallet_transactions": transactions,
            "wallet_accounts": [
                _random_account(rng, aid) for aid in rng.sample(IDS, 215)
            ],
            "raw_accounts": [
                (aid, _random_timestamp(rng), rng.choice(STATES))
                for aid in rng.sample(IDS, 225)
            ],
            "house_accounts": [
                (MERCHANT_ID, "settlement"),
                (11, None),
                (9999, "unused"),
            ],
            "segment_maps": _generate_segment_maps(rng),
            "transaction_feed": _generate_feed(rng, transactions),
            "account_changes": _changes(rng),
            "transaction_exports": _generate_export_lines(transactions[:50]),
            "customer": [(aid,) for aid in range(1, 60)],
            "orders": _generate_purchases(
                rng, datetime(2001, 8, 2, 12), DAY, 200, buyers=70
            ),
            "events": _generate_purchases(
                rng, datetime(2024, 1, 31), timedelta(minutes=20), 900, buyers=30
            ),
            "account_status_history": _status_history(rng),
        },
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    draw = rng.random()
    if draw < 0.05:
        return None
    if draw < 0.35:
        return (
            rng.choice(BOUNDARY_TIMESTAMPS)
            + rng.choice([0, 0, -1, 1, 999_999, 1_000_000]) * MICROSECOND
        )
    return EXTRACTED_AT - timedelta(hours=rng.randint(-200, 15_000))


def _random_transaction(
    rng: random.Random, aid: int | None, tdate: datetime | None
) -> tuple:
    amount = rng.choice(AMOUNTS) if rng.random() < 0.6 else rng.randint(1, 4000) / 4
    return (
        aid,
        tdate,
        None if amount is None else amount * rng.choice([1, -1]),
        rng.choice(TYPES),
    )


def _random_account(rng: random.Random, aid: int) -> tuple:
    return aid, _random_timestamp(rng), rng.choice([*[True] * 8, False, None])


def _transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for aid in IDS:
        if rng.random() < 0.12:
            rows.append(
                (
                    aid,
                    _random_timestamp(rng),
                    rng.choice([-5.0, 20.0, -20.25, 50.0]),
                    rng.choice(["pixOut", "tedOut"]),
                )
            )
        else:
            rows += [
                _random_transaction(rng, aid, _random_timestamp(rng))
                for _ in range(rng.choice([0, 1, 1, 2, 3, 8, 20]))
            ]
    rows += [_random_transaction(rng, None, _random_timestamp(rng)) for _ in range(15)]
    for aid, tdate, value, ttype in rng.sample(rows, 90):
        rows += [
            (aid, tdate, value and value * rng.choice([1, -1]), ttype)
        ] * rng.choice([1, 1, 2])
    rows += [
        _random_transaction(rng, MERCHANT_ID, _random_timestamp(rng))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _add_redeliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    transactions = rng.sample(ledger, 40)
    for _ in range(250):
        aid = rng.choice([MERCHANT_ID, rng.choice([*IDS, None]), rng.randint(300, 340)])
        tdate = (
            EXTRACTED_AT
            + rng.randint(0, 14) * DAY
            + rng.choice([0, 0, 1]) * MICROSECOND
        )
        transactions.append(
            _random_transaction(
                rng, aid, tdate if rng.random() < 0.8 else _random_timestamp(rng)
            )
        )
    for aid, tdate, _, _ in rng.sample(ledger + transactions, 60):
        transactions.append(
            _random_transaction(
                rng, aid, tdate and tdate + 60 * DAY - rng.choice([0, 1]) * MICROSECOND
            )
        )
    transactions += rng.sample(transactions, 30)
    rng.shuffle(transactions)
    delays = [timedelta(0), DAY, DAY + MICROSECOND]
    messages = [
        (n, (row[1] or EXTRACTED_AT) + rng.choice(delays), *row)
        for n, row in enumerate(transactions)
    ]
    return _add_redeliveries(rng, messages)


def _changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(150):
        aid = rng.choice([*IDS[:50], *range(300, 330)])
        op = rng.choice(["insert", "update", "update", "delete"])
        account = (aid, None, None) if op == "delete" else _random_account(rng, aid)
        rows.append((change_id, EXTRACTED_AT + rng.randint(0, 3) * DAY, op, *account))
    return _add_redeliveries(rng, rows)


def _status_history(rng: random.Random) -> list[tuple]:
    account_ids = [*IDS, 300, *[MERCHANT_ID] * 60]
    reasons = ["review", "fraud check", "", None]
    return [
        (
            n,
            rng.choice(account_ids),
            _random_timestamp(rng),
            rng.choice([True, True, False, False, None]),
            rng.choice(reasons),
        )
        for n in range(700)
    ]


def _generate_segment_maps(rng: random.Random) -> list[tuple]:
    codes = [
        0,
        1,
        2,
        *(int(f"{r}{f}{v}{r + f + v}") for r, f, v in product(range(1, 5), repeat=3)),
    ]
    labels = {
        "relaxed": [
            "stucked",
            "hibernated",
            "Hero!",
            "sleepy, high",
            "awaken, median",
            "written off",
            None,
        ],
        "draft": ["call", "call ", "CALL", "", None],
    }
    rows = [("tiers", code, "gold" if code > 9999 else "bronze") for code in codes[3:]]
    for scheme, code in product(labels, [*codes, 3, 5555, -1, None]):
        rows += [
            (scheme, code, rng.choice(labels[scheme]))
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
    return rows


def _generate_export_lines(transactions: list[tuple]) -> list[tuple]:
    lines = [
        json.dumps(dict(zip(TRANSACTION_FIELDS, row)), default=str)
        for row in transactions
    ]
    return [
        (n, f"day{n % 3}.jsonl", line)
        for n, line in enumerate([*lines, None, "", lines[0][:-1]])
    ]


def _generate_purchases(
    rng: random.Random, end: datetime, step: timedelta, count: int, buyers: int
) -> list[tuple]:
    rows = [
        (
            rng.choice([*range(1, buyers), None]),
            rng.choice([None, *[end - rng.randint(1, 400) * step] * 20]),
            rng.choice(
                [None, float("nan"), float("-inf"), *[rng.randint(-900, 900) / 8] * 20]
            ),
            rng.choice(["web", "store", None]),
        )
        for _ in range(count)
    ]
    return rows + rng.sample(rows, 15)
