"""Command-line interface: `python -m cohortkit JOB --data FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import (
    backfills,
    evaluation,
    exploration,
    feature_analysis,
    ingestion,
    marketing,
    modelling,
    monitoring,
    reports,
    scoring,
    segmentation,
    updates,
)
from cohortkit.session import build_session
from cohortkit.settings import Settings
from cohortkit.sources.csv_files import write_csv
from cohortkit.sources.folder import Folder

_JOB_MODULES = (
    segmentation,
    ingestion,
    exploration,
    feature_analysis,
    modelling,
    evaluation,
    scoring,
    reports,
    marketing,
    monitoring,
    updates,
    backfills,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a function whose parameters start with `spark, data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    """Run a job from `modules`, then save its result or print the first rows."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)

    job = jobs[options["job"]]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: options[name] for name in parameters if name in options}
    if "settings" in parameters:
        overrides = {
            field.name: (
                tuple(value)
                if isinstance(value := options[field.name], list)
                else value
            )
            for field in fields(Settings)
            if field.name in options
        }
        job_kwargs["settings"] = replace(parameters["settings"].default, **overrides)

    result = job(spark or build_session(), **job_kwargs)
    if "save" not in options:
        result.show(truncate=40)
    elif options["format"] == "csv":
        write_csv(
            result, Folder(result.sparkSession, options["save"]), "", mode="error"
        )
    else:
        result.write.save(options["save"], options["format"])


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cohortkit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    add_arg = parser.add_argument
    add_arg("--data", dest="data_dir", required=True, help="the folder of input tables")
    add_arg("--save", metavar="PATH", help="write the job's result to this new folder")
    add_arg(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="for --save",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output_dir":
            add_arg(
                "--output", dest=name, help="the folder for the job's tables and models"
            )
        elif name == "settings":
            _add_settings_options(parser.add_argument_group("settings").add_argument)
        elif name == "run_dates":
            add_arg(flag, type=date.fromisoformat, nargs="+", metavar="DATE")
        elif default is False:
            add_arg(flag, action="store_true")
        elif isinstance(default, str | int | float):
            add_arg(flag, type=type(default), help=f"default: {default}")


def _add_settings_options(add_arg: Callable[..., argparse.Action]) -> None:
    add_arg(
        "--as-of", type=date.fromisoformat, help="the day on which ages are measured"
    )
    add_arg("--income-cap", type=float, help="keep incomes strictly below this")
    add_arg("--max-age", type=int, help="keep ages of at most this")
    add_arg(
        "--strict-dates", action="store_true", help="stop at an unreadable join date"
    )
    add_arg("--feature-count", type=int, help="how many columns to select")
    add_arg("--segment-count", type=int, help="how many segments to fit")
    add_arg(
        "--sweep",
        type=int,
        nargs="+",
        metavar="K",
        help="the cluster counts to compare",
    )
    add_arg(
        "--silhouette-tolerance", type=float, help="how far a silhouette may be off"
    )
    add_arg(
        "--table-format",
        choices=("parquet", "csv"),
        help="how stages store their tables",
    )
    add_arg("--seed", type=int)
    add_arg("--model-name", help="the model to use from the segment_models table")
    add_arg(
        "--model-locations",
        nargs="+",
        metavar="FOLDER",
        help="use a saved model instead",
    )
