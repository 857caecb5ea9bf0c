"""Command-line interface: ``python -m lendrisk <job> <data folder> [options]``.

Each job is exposed as a subcommand, with its parameters and settings dataclass fields as options.
"""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendrisk.plans import (
    cleaning,
    dashboard,
    deliveries,
    estimates,
    evaluation,
    exploration,
    full_run,
    modelling,
    outreach,
    preparation,
    revisions,
    stage_files,
    survival,
    tiering,
)
from lendrisk.sources.store import Store
from lendrisk.streaming import scores, updates

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    full_run,
    preparation,
    deliveries,
    revisions,
    cleaning,
    exploration,
    modelling,
    evaluation,
    tiering,
    survival,
    outreach,
    dashboard,
    stage_files,
    estimates,
    updates,
    scores,
)


def _is_job(candidate: Any, module: types.ModuleType) -> bool:
    if not inspect.isfunction(candidate) or candidate.__module__ != module.__name__:
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name. A job has the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if _is_job(job, module)
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="*" if typing.get_origin(annotation) in (tuple, Sequence) else None,
        required=required,
        default=default,
        help=None if required or default is None else "default: %(default)s",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendrisk", description="Credit risk and collections jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--csv-result",
            metavar="FOLDER",
            help="also store the whole result there as CSV",
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _get_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }

    def resolve_argument(option: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(option.annotation):
            return values[option.name]
        return option.annotation(
            **{
                field.name: values[field.name]
                for field in dataclasses.fields(option.annotation)
            }
        )

    return {option.name: resolve_argument(option) for option in _get_job_options(job)}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    try:
        job_kwargs = _get_job_arguments(job, args)
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.builder.appName(f"lendrisk {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **job_kwargs)
    if args.csv_result:
        result = Store.open(spark, args.csv_result).write_csv(args.job, result)
    result.show(args.show, truncate=False)
