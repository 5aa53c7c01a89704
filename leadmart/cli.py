"""Command-line interface for running any job by name from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from leadmart.catalog import Job, get_all_jobs
from leadmart.leads.checks import MalformedValueError
from leadmart.plans.models import TABLES, VIEWS
from leadmart.session import build_session
from leadmart.sources.declared import SourceError
from leadmart.streaming.runner import TriggerConfig

# argparse settings for each keyword-only job option.
_OPTIONS = {
    "until": {
        "type": datetime.fromisoformat,
        "help": "end of the run, in UTC (default: now)",
    },
    "as_of": {"type": date.fromisoformat, "help": "day of the report (default: today)"},
    "instants": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "past instants, in UTC",
    },
    "select": {"choices": [*VIEWS, *TABLES], "help": "build just this model"},
    "strict": {"action": "store_true", "help": "fail on malformed values"},
    "calendar": {
        "action": "store_true",
        "help": "count days by midnights, not by 24 hours",
    },
    "source_schema": {
        "help": "catalog schema that has the sources (default: enter the folder's)"
    },
    "target_schema": {
        "help": "catalog schema for the published tables (default: %(default)s)"
    },
    "feature_slots": {
        "type": int,
        "help": "weights for hashed categories (default: %(default)s)",
    },
    "set_name": {"help": "the published coefficient set (default: %(default)s)"},
    "train": {
        "action": argparse.BooleanOptionalAction,
        "help": "fit anew, or reuse the saved fit",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, and show or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmart").setLevel(logging.INFO)

    options = {
        name: (
            TriggerConfig(args.files_per_batch, args.every)
            if name == "pace"
            else getattr(args, name)
        )
        for name in _get_keyword_defaults(args.job)
    }
    try:
        result_df = args.job(
            build_session(args.master), args.sources, args.warehouse, **options
        )
    except (SourceError, MalformedValueError) as error:
        parser.exit(1, f"{error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="leadmart", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--sources", required=True, help="folder of the declared sources"
    )
    parser.add_argument(
        "--warehouse", help="folder for tables and exports (default: a trial run)"
    )
    parser.add_argument(
        "--output", help="new folder in which to save the result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if none are saved"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    for name, default in _get_keyword_defaults(job).items():
        if name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", help='keep running at this interval, as in "1 minute"'
            )
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **_OPTIONS[name]
            )


def _get_keyword_defaults(job: Job) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}
