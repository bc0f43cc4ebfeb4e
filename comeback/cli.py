"""Run any job from the command line: ``python -m comeback <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.plans import (
    estimates,
    evaluation,
    experiments,
    features,
    ingest,
    models,
    purchases,
    reports,
    serving,
    streams,
    study,
    targeting,
)
from comeback.session import build_session
from comeback.settings import SPLITS, DateWindow, Windows

JOB_MODULES = (
    study,
    ingest,
    purchases,
    features,
    models,
    serving,
    experiments,
    evaluation,
    targeting,
    estimates,
    streams,
    reports,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def date_window(text: str) -> DateWindow:
    start, _, end = text.partition("-")
    return DateWindow(start, end)


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="comeback", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not on a cluster",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if isinstance(parameter.default, Windows):
                for split in SPLITS:
                    _add_option(subparser, split, parameter.default[split])
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, DateWindow):
        label = f"{default.start}-{default.end}"
        parser.add_argument(
            flag,
            type=date_window,
            default=default,
            metavar="FIRST-LAST",
            help=f"default: {label}",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif default is None:
        parser.add_argument(
            flag,
            help=(
                "default: a new folder in shared storage"
                if name == "output_dir"
                else None
            ),
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    offered = offered or discover_jobs()
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = offered[options.pop("job")]
    cores = options.pop("local")
    save_path = options.pop("save")
    if "windows" in inspect.signature(job).parameters:
        try:
            options["windows"] = Windows(*(options.pop(split) for split in SPLITS))
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    spark = build_session(cores)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(truncate=40)
