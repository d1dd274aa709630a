"""Load, check and analyse a ledger's exports.

The exit status is 0 on success, 1 if data was rejected or is stale, and 2 if the input was unusable.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from ledgerloom import commands
from ledgerloom.catalog import CATALOG
from ledgerloom.errors import RejectedRowsError, SchemaError, SourceMissingError
from ledgerloom.operators.cleaning import Dedup
from ledgerloom.session import build_session
from ledgerloom.tables import LEDGER_SPECS

SUCCESS, DATA_REJECTED, UNUSABLE_INPUT = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "first" in args and args.first > args.last:
        parser.error("--first is after --last")
    if args.command == "list":
        for name, job in CATALOG.items():
            summary = inspect.getdoc(job).split("\n\n")[0]
            print(f"{name}: {' '.join(summary.split())}")
        return SUCCESS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"ledgerloom {args.command}", args.event_log
    )
    try:
        return DATA_REJECTED if args.run(spark, args) else SUCCESS
    except (RejectedRowsError, SourceMissingError, SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return DATA_REJECTED if isinstance(error, RejectedRowsError) else UNUSABLE_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.set_defaults(waive=[])
    choices = parser.add_subparsers(dest="command", required=True)
    choices.add_parser("list", help="Name every job that `run` takes.")

    def command(run: Callable, *option_groups: Callable) -> Callable:
        """Add the command named after a function. Returns the means to add arguments of its own."""
        added = choices.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--event-log", metavar="FOLDER", help="keep Spark's event log here"
        )
        for add_options in option_groups:
            add_options(added.add_argument)
        return added.add_argument

    command(commands.backfill, _source, _days, _tables, _sink, _waivers, _dedup)
    command(commands.quarantine, _source, _days, _tables, _sink, _waivers, _dedup)
    command(commands.release, _tables, _sink, _waivers)
    command(commands.reload, _source, _days, _tables, _sink)
    command(commands.audit, _source, _days, _tables, _sink)
    command(commands.mend, _source, _days, _tables, _sink)
    command(commands.repair, _source, _sink)
    command(commands.publish, _source, _home)
    command(commands.topup, _source, _days, _tables, _sink, _waivers, _journal)

    add = command(commands.catchup, _source, _days, _tables, _sink, _waivers, _journal)
    add("--retry-rejected", action="store_true", help="try rejected days again")

    add = command(commands.compact)
    add("table", metavar="FOLDER")
    add("--max-rows", type=int, default=1_000_000, help="rows per file at most")

    add = command(commands.text, _source, _sink)
    add("table", choices=commands.TEXT_EXPORTS)
    add("--strict", action="store_true", help="load nothing if any cell is unreadable")

    add = command(commands.merge, _source, _home, _output)
    add("table", choices=commands.MERGES)
    add(
        "--since",
        type=_instant,
        metavar="TIME",
        help="take only rows delivered from this time on",
    )

    add = command(commands.stream, _source, _home, _output)
    add("job", choices=commands.STREAMS)
    add("--every", help="keep running at this interval, such as '1 minute'")

    add = command(commands.train, _source, _home, _output)
    add("model", choices=commands.MODELS)
    add(
        "--before",
        required=True,
        type=_instant,
        metavar="TIME",
        help="learn from what happened earlier",
    )

    command(commands.build, _source, _days, _sink)(
        "table", choices=commands.DAILY_TABLES
    )
    command(commands.score, _source, _home, _output)("model", choices=commands.MODELS)
    command(commands.run, _source, _output)("job", choices=CATALOG, metavar="job")
    return parser


def _source(add: Callable) -> None:
    add("--source", required=True, metavar="ROOT", help="root of the delivered tables")


def _days(add: Callable) -> None:
    add(
        "--first",
        type=date.fromisoformat,
        default=date.min,
        metavar="YYYY-MM-DD",
        help="first day",
    )
    add(
        "--last",
        type=date.fromisoformat,
        default=date.max,
        metavar="YYYY-MM-DD",
        help="last day",
    )


def _tables(add: Callable) -> None:
    names = [spec.name for spec in LEDGER_SPECS]
    add("--tables", nargs="+", choices=names, default=names)


def _waivers(add: Callable) -> None:
    names = [rule.name for spec in LEDGER_SPECS for rule in spec.rules]
    add("--waive", nargs="+", choices=names, default=[], help="rules not to apply")


def _dedup(add: Callable) -> None:
    add(
        "--dedup",
        type=Dedup,
        choices=Dedup,
        default=Dedup.RAW,
        help="compare rows as delivered or cleaned",
    )


def _sink(add: Callable) -> None:
    add("--format", default="parquet", help="the sink's Spark data source")
    add(
        "--option",
        action="append",
        required=True,
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="an option of the sink; path=FOLDER for a file format",
    )


def _journal(add: Callable) -> None:
    add(
        "--journal",
        required=True,
        metavar="FOLDER",
        help="where each day's outcome is recorded",
    )


def _home(add: Callable) -> None:
    add(
        "--home",
        required=True,
        metavar="FOLDER",
        help="where the tables, progress or model are kept",
    )


def _output(add: Callable) -> None:
    add(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as plain Parquet",
    )


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    """An ISO 8601 time, in UTC unless it says otherwise."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)
