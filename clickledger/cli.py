"""Run the library's jobs from a shell or a scheduler.

Specify a table as a path to Parquet files or a stored table, or as @FILE, where FILE is a JSON
config with "format", "options" and optionally "path", "columns" and "bulk_load". Using @FILE keeps
credentials off the command line. Timestamps use ISO 8601 and default to UTC if no zone is given.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from clickledger.catalog import discover_folder_jobs
from clickledger.commands import COMMANDS, STREAMS
from clickledger.functions import clock
from clickledger.schemas import RELATIONAL_TABLES
from clickledger.session import build_session
from clickledger.sources.location import Location


def parse_location(text: str) -> Location:
    if text.startswith("@"):
        return Location(**json.loads(Path(text[1:]).read_text(encoding="utf-8")))
    return Location(text)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_argument_specs() -> dict[str, dict]:
    """Return the argparse spec for each command parameter. Those without a default are required."""

    def table_arg(help_text: str) -> dict:
        return {"type": parse_location, "metavar": "TABLE", "help": help_text}

    def time_arg(help_text: str) -> dict:
        return {"type": clock.utc, "metavar": "TIME", "help": help_text}

    def flag_arg(help_text: str) -> dict:
        return {"action": "store_true", "help": help_text}

    def key_value_arg(metavar: str, help_text: str) -> dict:
        return {"type": assignment, "nargs": "+", "metavar": metavar, "help": help_text}

    return {
        "tracking": table_arg("the raw event log"),
        "jobs": table_arg("the job table"),
        "groups": table_arg("the job group table"),
        "publishers": table_arg("the publisher table"),
        "source": table_arg("where the rows or files come from"),
        "table": table_arg("the warehouse table: a stored table or a JDBC table"),
        "output": table_arg("where to append the result"),
        "store": {"help": "folder of a stored table"},
        "folder": {"help": "folder for everything that the job writes"},
        "staging": {"help": "staging folder"},
        "files": {"help": "CSV file or folder"},
        "company_files": {
            "help": "company CSV exports, for the legacy lookup in place of --jobs"
        },
        "quarantine": {"help": "folder of the stored table for damaged lines"},
        "exports": key_value_arg("NAME=PATH", "a table and its CSV export"),
        "parameters": key_value_arg(
            "NAME=VALUE", "dates, times and numbers that the job takes"
        ),
        "data_dir": {"help": "folder that holds each table as NAME.parquet"},
        "cursor": time_arg("read rows written after this time"),
        "until": time_arg("read no rows written after this time"),
        "write_time": time_arg("stamp of the new rows; now by default"),
        "run_time": time_arg("when the cycle is scheduled"),
        "run_no": {
            "type": int,
            "help": "number under which the cycle's rows are loaded",
        },
        "cut_off": {"type": date.fromisoformat, "help": "first date that stays live"},
        "first": {"type": date.fromisoformat, "help": "first date of the range"},
        "last": {"type": date.fromisoformat, "help": "last date of the range"},
        "count": {"type": int, "help": "number of events"},
        "seed": {"type": int, "help": "the same seed draws the same events"},
        "strict": flag_arg("fail on an invalid create_time"),
        "single_file": flag_arg("write one file; for small runs only"),
        "target_assigns_ids": flag_arg("leave the id column to the database"),
        "once": flag_arg("stop when the available input is consumed"),
        "finish": flag_arg(
            "like --once, when no more input will come: closes what is still open"
        ),
        "name": {"choices": list(RELATIONAL_TABLES)},
        "kind": {"choices": list(STREAMS)},
        "job": {
            "choices": sorted(discover_folder_jobs()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = _get_argument_specs()
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                **argument_specs[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result, if any, as a single line of JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    result = options.pop("command")(spark or build_session(), **options)
    if result is not None:
        print(json.dumps(result))
