"""Command-line interface: ``python -m caudal JOB --data FOLDER``. A job's keyword-only parameters become options."""

import argparse
import dataclasses
import inspect
import json
import os
import types
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from caudal.jobs import JOBS_BY_NAME
from caudal.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def _get_arg_parser(annotation) -> Callable[[str], object] | None:
    """Return the string parser for a type annotation, or None if unsupported. Dataclasses are parsed from JSON."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if dataclasses.is_dataclass(annotation):
        return lambda text: annotation(**json.loads(text))
    if typing.get_origin(annotation) is Sequence and dataclasses.is_dataclass(
        cls := typing.get_args(annotation)[0]
    ):
        return lambda text: [cls(**kwargs) for kwargs in json.loads(text)]
    return _ARG_PARSERS.get(annotation)


def _add_job_subcommand(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(job.__name__, help=summary, description=description)
    parser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    requires_data = parameters["data_dir"].annotation is str
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=requires_data,
        help="the folder of the input tables",
    )
    if "out_dir" in parameters:
        parser.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="the folder for the job's own tables",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and (
            parse_arg := _get_arg_parser(parameter.annotation)
        ):
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=parse_arg,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it isn't saved",
    )
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    parser.add_argument(
        "--master",
        default=None if is_spark_submit else "local[*]",
        help="not needed with spark-submit",
    )


def build_parser(
    jobs: Iterable[Callable] = JOBS_BY_NAME.values(),
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="caudal", description="Banking data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        _add_job_subcommand(subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Iterable[Callable] = JOBS_BY_NAME.values()
) -> None:
    """Run the selected job and write its result to Parquet or print it."""
    args = build_parser(jobs).parse_args(argv)
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    result_df = args.job(build_session(args.master), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
