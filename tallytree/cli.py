"""Command-line interface: `python -m tallytree JOB --data-dir FOLDER [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallytree import plans, streaming
from tallytree.errors import ConfigurationError, InputError, ReconciliationError
from tallytree.session import build_session
from tallytree.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def get_jobs() -> JobRegistry:
    """Return the jobs that the batch and streaming modules export in `__all__`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return dict(sorted(jobs.items()))


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the forecasting jobs."""
    parser = argparse.ArgumentParser(
        "tallytree", description="Hierarchical forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--result", help="a new folder for the result, which is else shown"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> int:
    """Run the selected job and return the exit code."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallytree").setLevel(logging.INFO)
    spark = build_session(f"tallytree {job.__name__}")
    log.info("Starting %s", job.__name__)
    try:
        with scratch_scope(spark):
            result_df = job(spark, **options)
            if result_path:
                result_df.write.parquet(result_path)
            else:
                result_df.show(truncate=40)
    except (ConfigurationError, InputError, ReconciliationError) as error:
        log.error("%s", error)
        return 1
    log.info("Finished %s", job.__name__)
    return 0


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a job parameter."""
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    options = {"type": _PARSERS.get(arg_type, arg_type)}
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    # Require `output_dir`: without it a job writes to scratch space, which is deleted on exit.
    if parameter.default is parameter.empty or parameter.name == "output_dir":
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}
