"""Command-line interface: ``python -m quipuline <job> --data-dir <folder> [options]``.

Each job is a subcommand whose options are generated from the job function's parameters.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from quipuline import plans, streaming
from quipuline.session import build_session

# A job is a public function that takes ``spark`` and at least one of these parameters, and returns a DataFrame.
PATH_PARAMETERS = {"data_dir", "output_dir", "before"}
JOB_MODULES = (plans, streaming)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters
    has_job_params = "spark" in parameters and not PATH_PARAMETERS.isdisjoint(
        parameters
    )
    return (
        has_job_params
        and function.__annotations__.get("return") is DataFrame
        and not function.__name__.startswith("_")
    )


def find_jobs(
    sources: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules or packages, keyed by name."""
    jobs = {}
    for source in sources:
        submodules = pkgutil.walk_packages(
            getattr(source, "__path__", []), f"{source.__name__}."
        )
        for module in [
            source,
            *(importlib.import_module(module_info.name) for module_info in submodules),
        ]:
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


class _NamedValues(argparse.Action):
    """Collects ``name=value`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes name=value pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"not an amount: {text}") from None


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is dict:
        kwargs = {"nargs": "+", "action": _NamedValues, "metavar": "NAME=VALUE"}
    elif get_origin(param_type) is tuple:
        kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, Decimal: _amount}.get(
                param_type, param_type
            )
        }
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(
    sources: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quipuline", description="Run one job and show or store its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(sources).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, sources: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(sources).parse_args(argv))
    job, result_path, rows_to_show = (
        options.pop(name) for name in ("job", "result", "show")
    )
    result = job(build_session(job.__name__), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(rows_to_show, truncate=60)
