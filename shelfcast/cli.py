"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast import plans, streaming
from shelfcast.errors import ShelfcastError
from shelfcast.plans import inputs
from shelfcast.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name != inputs.__name__:
                jobs |= discover_jobs(import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _infer_argument_options(default: object) -> dict[str, object]:
    """Infer `add_argument` options from a parameter's default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    if is_dataclass(default):
        return {
            "type": lambda text: replace(default, **json.loads(text)),
            "metavar": "JSON",
            "help": f"an object with any of: {', '.join(field.name for field in fields(default))}",
        }
    if isinstance(default, tuple):
        return {
            "type": type(default[0]),
            "nargs": "+",
            "help": f"default: {' '.join(map(str, default))}",
        }
    if callable(default):
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    options = (
        {"action": argparse.BooleanOptionalAction}
        if isinstance(default, bool)
        else {"type": type(default)}
    )
    return {**options, "help": f"default: {default}"}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser(commands: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (commands or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                **_infer_argument_options(parameter.default),
            )
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        common.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        common.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return its exit status: 0 on success, or 1 if it raises a `ShelfcastError`."""
    options = vars(build_parser(commands).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    try:
        result = job(spark, **options)
    except ShelfcastError as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
    return 0
