"""Command line: ``python -m segmill <job> ...``, or the same through ``spark-submit segmill/__main__.py``.

Wherever a job takes a table, that is a Parquet path (with a slash in it) or the name of a catalog table.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from segmill.config import RFVConfig, SettingsError
from segmill.model import RFVSegmenter
from segmill.operators.scoring import TiedEdgesError
from segmill.operators.segments import get_scheme_lookup
from segmill.operators.summary import collect_distinct_types
from segmill.plans.closing import DaySources, ReconciliationError, close_day
from segmill.plans.history import SnapshotHistory
from segmill.plans.snapshots import get_latest_month_start, generate_monthly_timestamps
from segmill.queries.index import discover_queries
from segmill.session import build_session
from segmill.sources.archive import ArchiveError, archive_dated_tables
from segmill.sources.catalog import DEFAULT_DATABASE, ensure_database
from segmill.sources.exports import ExportLoader
from segmill.sources.raw_accounts import (
    STANDARD_LAYOUT,
    RawAccountLayout,
    load_accounts,
)
from segmill.sources.schemas import (
    CHANGES_SCHEMA,
    FEED_SCHEMA,
    SchemaError,
    validate_transactions,
)
from segmill.sources.tables import Wallet, read_stream, read_table
from segmill.streaming.base import RunOptions
from segmill.streaming.segments import StreamingSegments, union_wallet_events


def _config(args: argparse.Namespace, **defaults: object) -> RFVConfig:
    settings = (
        json.loads(args.settings.read_text(encoding="utf-8")) if args.settings else {}
    )
    return RFVConfig.from_settings(
        defaults | settings | ({"as_of": args.as_of} if args.as_of else {})
    )


def _accounts(
    spark: SparkSession, args: argparse.Namespace, config: RFVConfig
) -> DataFrame:
    if args.accounts:
        return read_table(spark, args.accounts)
    layout = RawAccountLayout(
        **{name: getattr(args, name) for name in vars(STANDARD_LAYOUT)}
    )
    excluded = read_table(spark, args.exclude) if args.exclude else ()
    return load_accounts(
        read_table(spark, args.raw_accounts), config.as_of, excluded, layout
    )


def _lookup(spark: SparkSession, table: str, scheme: str) -> DataFrame:
    maps = read_table(spark, table)
    lookup = get_scheme_lookup(maps, scheme)
    if lookup.isEmpty():
        schemes = sorted(
            row.scheme for row in maps.select("scheme").dropna().distinct().collect()
        )
        raise SettingsError(
            f"{table} has no scheme '{scheme}', only: {', '.join(schemes)}"
        )
    return lookup


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Segment the accounts, and publish segments and report as current and dated tables."""
    config = _config(args)
    transactions = validate_transactions(read_table(spark, args.transactions))
    lookup = _lookup(spark, *args.lookup) if args.lookup else None
    if config.types is None and not args.long_shares:
        # This reads one column, and refuses a report that would be too wide before the ledger is totalled.
        collect_distinct_types(transactions)
    model = RFVSegmenter(config).fit(_accounts(spark, args, config), transactions)
    ensure_database(spark, args.database, args.location)
    model.persist(args.database, lookup, args.long_shares)
    print(f"published {config.as_of:%Y-%m-%d} to database {args.database}")


def close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consolidate ledger, feed and exports, and publish the segments once every row is accounted for."""
    config = _config(args, on_tied_edges="keep")
    outcomes = close_day(
        DaySources.of(Wallet(spark, args.tables)), args.database, config
    )
    outcomes.orderBy("source", "outcome").show(100, truncate=False)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move dated tables past their retention into history tables."""
    archived = archive_dated_tables(
        spark, args.database, _config(args).as_of.date(), args.retention_days
    )
    print(f"archived {len(archived)} tables")


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the snapshots, at noon on each month's first day up to --as-of, that the history still lacks."""
    config = _config(args, on_tied_edges="keep")
    accounts = _accounts(spark, args, config)
    transactions = read_table(spark, args.transactions)
    times = generate_monthly_timestamps(
        get_latest_month_start(config.as_of), args.months
    )
    saved = SnapshotHistory(spark, args.folder).backfill(
        accounts, transactions, times, config
    )
    print(f"saved {len(saved)} of {len(times)} snapshots")


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a segment table current from the transaction feed and the account change log."""
    config = _config(args, on_tied_edges="keep")
    job = StreamingSegments(
        spark, args.folder, config, follow_clock=args.interval is not None
    )
    job.seed(_accounts(spark, args, config), read_table(spark, args.transactions))
    feed = read_stream(spark, args.feed, FEED_SCHEMA)
    changes = read_stream(spark, args.changes, CHANGES_SCHEMA)
    job.start(
        union_wallet_events(feed, changes), RunOptions(args.interval)
    ).awaitTermination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exported JSON lines: good ones as transactions, the rest into quarantine."""
    loader = ExportLoader(spark, args.folder)
    loader.load(read_table(spark, args.exports))
    loader.verdicts().groupBy("verdict").count().orderBy("verdict").show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of wallet tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_config_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless stated; default now",
    )
    options.add_argument(
        "--settings", type=Path, help="JSON file with fields of RFVConfig"
    )
    return options


def _build_input_parser() -> argparse.ArgumentParser:
    options = _build_config_parser()
    options.add_argument(
        "--transactions", required=True, help="table of aid, tdate, value, ttype"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--accounts", help="table of aid, adate, status")
    source.add_argument("--raw-accounts", help="the operational account table")
    raw = options.add_argument_group("with --raw-accounts")
    raw.add_argument("--exclude", help="table of the ids (aid) to leave out")
    for name, default in vars(STANDARD_LAYOUT).items():
        raw.add_argument(
            f"--{name.replace('_', '-')}", default=default, help="default: %(default)s"
        )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="segmill", description="RFV segmentation of payment accounts"
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    def add(job, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=parents
        )
        options.set_defaults(run=job)
        return options

    options = add(daily, _build_input_parser())
    options.add_argument("--database", default=DEFAULT_DATABASE)
    options.add_argument(
        "--location", help="where to create the database if it is missing"
    )
    options.add_argument(
        "--lookup", nargs=2, metavar=("TABLE", "SCHEME"), help="your own segment names"
    )
    options.add_argument(
        "--long-shares",
        action="store_true",
        help="publish type shares as rows, however many",
    )

    options = add(close, _build_config_parser())
    options.add_argument("tables", help="folder of <table>.parquet")
    options.add_argument("--database", default=DEFAULT_DATABASE)

    options = add(archive, _build_config_parser())
    options.add_argument("--database", default=DEFAULT_DATABASE)
    options.add_argument("--retention-days", type=int, required=True)

    options = add(backfill, _build_input_parser())
    options.add_argument("--folder", required=True, help="where the history is kept")
    options.add_argument("--months", type=int, default=12)

    options = add(follow, _build_input_parser())
    options.add_argument(
        "--feed", required=True, help="folder in which transaction files arrive"
    )
    options.add_argument(
        "--changes", required=True, help="folder in which account change files arrive"
    )
    options.add_argument(
        "--folder", required=True, help="where state and segments are kept"
    )
    options.add_argument(
        "--interval",
        help="such as '10 minutes': keep running, and score as of each batch",
    )

    options = add(ingest)
    options.add_argument(
        "--exports", required=True, help="table of line_id, file_name, line"
    )
    options.add_argument(
        "--folder", required=True, help="where the loaded tables are kept"
    )

    options = add(query)
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="see the 'list' job",
    )
    options.add_argument("tables", help="folder of <table>.parquet")
    options.add_argument(
        "--output",
        help="a new Parquet path for the result; by default its start is shown",
    )

    jobs.add_parser("list", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    if args.job == "list":
        for name, function in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        SettingsError,
        SchemaError,
        TiedEdgesError,
        ReconciliationError,
        ArchiveError,
    ) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
