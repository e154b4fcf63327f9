"""Run any job from the command line: python -m tillbook JOB DATA_DIR [--out-dir OUT_DIR] [options]."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.plans import (
    anomalies,
    baskets,
    events,
    factors,
    feed,
    forecasting,
    full_run,
    model_upkeep,
    planning,
    preparation,
    promotions,
    reports,
    segmentation,
    series_forecasts,
    strategy,
    time_series,
)
from tillbook.session import build_session
from tillbook.sources.storage import Output
from tillbook.streaming import alerts, drift, live_tables, online_models, windows

Job = Callable[..., DataFrame]

JOB_MODULES = (
    full_run,
    preparation,
    anomalies,
    time_series,
    segmentation,
    baskets,
    factors,
    promotions,
    forecasting,
    series_forecasts,
    events,
    model_upkeep,
    planning,
    strategy,
    reports,
    feed,
    live_tables,
    alerts,
    windows,
    drift,
    online_models,
)
MAX_DISPLAY_ROWS = 40


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only bool, int, float or str parameters."""
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        arg_types = [
            arg_type
            for arg_type in (bool, int, float, str)
            if annotation in (arg_type, arg_type | None)
        ]
        if parameter.kind is parameter.KEYWORD_ONLY and arg_types:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_types[0] is bool
                else {"type": arg_types[0]}
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Analytics for weekly retail sales on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "data_dir", help="folder with the source tables or CSV files"
        )
        command.add_argument(
            "--out-dir",
            help="folder for the job's tables and models, and for its result",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(job=job)
        _add_job_options(command, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    out_dir = options.pop("out_dir")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(f"tillbook {job.__name__}", spark_conf)
    result = job(spark, data_dir, **options)
    if out_dir:
        result = Output(spark, out_dir).write("result", result)
    result.show(MAX_DISPLAY_ROWS, truncate=80)
