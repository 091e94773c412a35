"""Run a job from the command line: ``python -m chalkreel JOB --data FOLDER [settings]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Mapping, Sequence

from chalkreel.jobs import Job, discover_jobs
from chalkreel.scratch import scratch_scope
from chalkreel.session import build_session
from chalkreel.sources.inputs import MissingInput
from chalkreel.sources.results import WRITERS_BY_FORMAT, write_table

# argparse options keyed by the prefix of a parameter's type annotation. Other types are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "Sequence[int]": {"type": int, "nargs": "+", "metavar": "N"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping": {"type": json.loads, "metavar": "JSON"},
    "ContinentGroups": {"type": json.loads, "metavar": "JSON"},
    "TextModel": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = _build_parser(jobs or discover_jobs())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chalkreel").setLevel(logging.INFO)

    spark = build_session(
        f"chalkreel {args.job.__name__}", args.master, dict(args.conf)
    )
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_options(args.job)
    }
    with scratch_scope(spark):
        try:
            result = args.job(spark, args.data, **job_kwargs)
        except MissingInput as error:
            parser.exit(1, f"{error}\n")
        if args.save:
            write_table(result, args.save, args.format)
        else:
            result.show(args.rows, truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="input folders, preferred first",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--format",
        choices=WRITERS_BY_FORMAT,
        default="parquet",
        help="the format for --save",
    )
    common.add_argument(
        "--rows", type=int, default=20, metavar="N", help="how many rows to show"
    )
    common.add_argument(
        "--master", help="the Spark master, when not run by spark-submit"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="chalkreel", description="Run a job; see JOB --help for its settings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=text.splitlines()[0],
            description=text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        group = subparser.add_argument_group("settings of this job")
        for param in _get_job_options(job):
            options = next(
                (
                    options
                    for prefix, options in _ARGPARSE_OPTIONS_BY_TYPE.items()
                    if param.annotation.startswith(prefix)
                ),
                {},
            )
            flag = "--" + param.name.replace("_", "-")
            group.add_argument(
                flag, default=param.default, help="default: %(default)r", **options
            )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
