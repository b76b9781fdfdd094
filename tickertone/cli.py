"""Run any job from the command line: ``python -m tickertone JOB DATA_DIR [name=value ...]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable
from dataclasses import is_dataclass, replace
from datetime import UTC, datetime
from types import ModuleType
from typing import get_args

from tickertone import plans
from tickertone.session import build_session


def jobs(package: ModuleType = plans) -> dict[str, Callable]:
    """Discover the jobs in ``package``: public functions whose first parameters are ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(package.__path__):
        if module_info.name not in ("inputs", "__main__"):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def parse_options(job: Callable, options: list[str]) -> dict:
    """Parse ``name=value`` pairs into kwargs for ``job``: strings as is, datetimes as ISO 8601, the rest as JSON."""
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for name, _, raw_value in (option.partition("=") for option in options):
        if name not in list(parameters)[2:]:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes: {', '.join(list(parameters)[2:])}."
            )
        annotation = parameters[name].annotation
        default = parameters[name].default
        if str in (annotation, *get_args(annotation)):
            kwargs[name] = raw_value
        elif datetime in get_args(annotation):
            timestamp = datetime.fromisoformat(raw_value)
            kwargs[name] = (
                timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
            )
        else:
            kwargs[name] = (
                replace(default, **json.loads(raw_value))
                if is_dataclass(default)
                else json.loads(raw_value)
            )
    return kwargs


def main(argv: list[str] | None = None, package: ModuleType = plans) -> None:
    """List the available jobs, describe a job, or run a job and preview or save its result."""
    available_jobs = jobs(package)
    parser = argparse.ArgumentParser(
        prog="tickertone", description="Run a job on Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=available_jobs,
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the input tables; leave out to describe JOB",
    )
    parser.add_argument(
        "options", nargs="*", metavar="name=value", help="further arguments of the job"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in available_jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = available_jobs[args.job]
    if args.data_dir is None:
        print(
            inspect.getdoc(job),
            "",
            *list(inspect.signature(job).parameters.values())[2:],
            sep="\n",
        )
        return
    try:
        options = parse_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
