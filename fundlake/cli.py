"""Run any job from the command line. Options are derived from the job's function signature."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_args

from fundlake.catalog import Job, get_all_jobs
from fundlake.defaults import NOW, REPORT_DAY, TODAY
from fundlake.session import build_session

_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    dict[str, str]: json.loads,
}


def _get_job_parameters(job: Job) -> tuple[inspect.Parameter, list[inspect.Parameter]]:
    """Return a job's input source parameter and its option parameters."""
    _session, source, *options = inspect.signature(
        job, eval_str=True
    ).parameters.values()
    return source, options


def _build_parser(jobs: Mapping[str, Job]) -> ArgumentParser:
    parser = ArgumentParser(
        prog="fundlake", description="Fund valuation and client reporting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        source, options = _get_job_parameters(job)
        subparser.add_argument("source", metavar=source.name, help="where the input is")
        subparser.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the clock in UTC (default: the real one)",
        )
        for option in options:
            option_type = (*get_args(option.annotation), option.annotation)[0]
            if option_type in _ARGUMENT_PARSERS and option.name != "now":
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=_ARGUMENT_PARSERS[option_type],
                    required=option.default is option.empty,
                )
    return parser


def resolve_job_arguments(
    job: Job, args: dict[str, object], now: datetime
) -> dict[str, object]:
    """Build a job's keyword arguments from ``args``, deriving all default dates from ``now``."""
    overrides = [
        (NOW, now),
        (TODAY, now.date()),
        (REPORT_DAY, now.date() - timedelta(days=1)),
    ]
    _, options = _get_job_parameters(job)
    kwargs = {}
    for option in options:
        kwargs |= {
            option.name: value
            for default, value in overrides
            if option.default is default
        }
        if args.get(option.name) is not None:
            kwargs[option.name] = args[option.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    now = args.pop("now") or datetime.now(UTC)
    if now.tzinfo:
        now = now.astimezone(UTC).replace(tzinfo=None)
    job = jobs[args["job"]]
    result_df = job(
        build_session(), args["source"], **resolve_job_arguments(job, args, now)
    )
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=False)
