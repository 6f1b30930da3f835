"""Parse CLI arguments, run one command against a lake, and output its result."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cartilha.cli import jobs, reports
from cartilha.errors import LakeError
from cartilha.lake import Lake
from cartilha.plans.events import Winner
from cartilha.runs import RunSummary
from cartilha.runtime.session import build_session
from cartilha.sources.loads import TableChange

SUCCESS, FINISHED_WITH_FAILURES, ERROR = 0, 1, 2

PREVIEW_ROWS = 50

COMMANDS = (
    *jobs.BATCH_COMMANDS,
    *jobs.EVENT_COMMANDS,
    *reports.HISTORY_COMMANDS,
    *reports.QUALITY_COMMANDS,
    *reports.GOLD_COMMANDS,
    *reports.MUNICIPAL_COMMANDS,
    *reports.MODEL_COMMANDS,
)


def change(text: str) -> TableChange:
    """Read ``municipio:2024``, or ``municipio`` for all years."""
    table, _, year = text.partition(":")
    return table, int(year) if year else None


# Maps each command parameter to its CLI flag (or positional name) and argparse options.
ARGUMENTS = {
    "landing": ("landing", {"help": "folder tree of delivered CSV files"}),
    "staging": ("staging", {"help": "folder that receives one JSON file per event"}),
    "subject": ("subject", {"choices": jobs.MONITORS, "help": "what to watch"}),
    "statement": ("statement", {"help": "the query"}),
    "municipality": ("municipality", {"help": "municipality id"}),
    "year": ("--year", {"type": int, "required": True, "help": "reference year"}),
    "limit": (
        "--limit",
        {
            "type": int,
            "default": 20,
            "help": "length of the list (default: %(default)s)",
        },
    ),
    "groups": (
        "--groups",
        {"type": int, "default": 3, "help": "number of groups (default: %(default)s)"},
    ),
    "changed": (
        "--changed",
        {
            "type": change,
            "nargs": "+",
            "metavar": "TABLE[:YEAR]",
            "help": "what has changed",
        },
    ),
    "up_to": (
        "--up-to",
        {
            "choices": jobs.CONSUMERS,
            "default": "gold",
            "help": "last step (default: %(default)s)",
        },
    ),
    "follow": (
        "--follow",
        {
            "action": "store_true",
            "help": "keep running and look for new files every minute",
        },
    ),
    "with_reloads": (
        "--with-reloads",
        {"action": "store_true", "help": "also rebuild the years that get a new load"},
    ),
    "winner": (
        "--by-event-time",
        {
            "dest": "winner",
            "action": "store_const",
            "const": Winner.LAST_SENT,
            "default": Winner.LAST_ARRIVAL,
            "help": "let the event that was sent last win, rather than the one that arrived last",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)

    spark = build_session(args.master)
    lake = Lake(spark, args.lake, args.archive, args.database, args.keep_new_columns)
    try:
        result = args.command(
            lake,
            **{
                name: getattr(args, name) for name in _get_parameter_names(args.command)
            },
        )
    except (LakeError, PySparkException) as error:
        print(f"error: {error}", file=sys.stderr)
        return ERROR
    if isinstance(result, DataFrame):
        _write_or_show(result, args.output)
        return SUCCESS
    return _print_summary(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "cartilha", description="Build and query a data lake on child literacy."
    )
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--archive", help="folder of earlier Bronze history in Parquet, read in place"
    )
    parser.add_argument(
        "--database", help="database in which the Gold tables are registered for SQL"
    )
    parser.add_argument(
        "--keep-new-columns",
        action="store_true",
        help="carry undeclared columns into Silver and Gold",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--output",
        help="write a report's rows to this new Parquet folder instead of previewing them",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, options in (
            ARGUMENTS[parameter] for parameter in _get_parameter_names(command)
        ):
            subparser.add_argument(flag, **options)
    return parser


def _get_parameter_names(command: Callable) -> list[str]:
    return [name for name in inspect.signature(command).parameters if name != "lake"]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _print_summary(result: RunSummary | dict) -> int:
    print(json.dumps(result, default=RunSummary.as_dict, ensure_ascii=False, indent=2))
    values = result.values() if isinstance(result, dict) else [result]
    return (
        FINISHED_WITH_FAILURES
        if any(isinstance(value, RunSummary) and value.failures for value in values)
        else SUCCESS
    )
