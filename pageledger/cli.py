"""CLI for ``pageledger JOB DATA_DIR [options]``, with options derived from the job signature."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import NoneType, UnionType
from typing import get_args

from pageledger.catalog import Job, jobs
from pageledger.session import build_session
from pageledger.sources.endpoint import Endpoint
from pageledger.streaming.runner import TriggerConfig


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# ``add_argument`` keyword arguments for each job parameter type.
_OPTION_KWARGS_BY_TYPE = {
    str: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _parse_timestamp, "metavar": "ISO_TIME"},
    Sequence[datetime]: {"type": _parse_timestamp, "metavar": "ISO_TIME", "nargs": "+"},
    timedelta: {"type": _seconds, "metavar": "SECONDS"},
    Mapping[str, str]: {"type": _read_json_file, "metavar": "JSON_FILE"},
    Endpoint: {"type": Endpoint, "metavar": "URL"},
    TriggerConfig: {"type": TriggerConfig, "metavar": "INTERVAL"},
}


_OPTION_HELP = {
    "store_dir": "where jobs keep what they write; without it, the run leaves no lasting change",
    "now": "the moment to measure against; UTC unless it has an offset (default: the present)",
    "pace": "keep running, with this time between batches, such as '30 seconds'",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("pageledger", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the exported tables")
        subparser.add_argument(
            "--out", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="or print this many rows of it"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=datetime.now(UTC) if parameter.name == "now" else argparse.SUPPRESS,
            help=_OPTION_HELP.get(parameter.name),
            **_OPTION_KWARGS_BY_TYPE[param_type],
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. In the CLI, ``--now`` defaults to the current time."""
    options = vars(build_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    output_dir = options.pop("out")
    num_rows = options.pop("rows")
    result = job(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)
