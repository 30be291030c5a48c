"""Command-line interface: ``python -m tallywick JOB DATA_DIR [--option VALUE ...]``.

Each job's options come from its keyword-only arguments, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from tallywick.periods import Period
from tallywick.plans import (
    alerts,
    estimates,
    experiments,
    ingest,
    kpis,
    loads,
    metrics,
    models,
    reports,
    resampling,
)
from tallywick.session import build_session
from tallywick.streaming import alerts as alert_streams
from tallywick.streaming import daily, deduplication
from tallywick.streaming import experiments as experiment_streams

JOB_MODULES = (
    reports,
    kpis,
    alerts,
    metrics,
    experiments,
    resampling,
    models,
    estimates,
    loads,
    ingest,
    daily,
    alert_streams,
    experiment_streams,
    deduplication,
)

# Options of any other type, such as booleans, lists and mappings, are parsed as JSON.
_OPTION_READERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    time: time.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="a new Parquet folder for the result"
        )
        type_hints = get_type_hints(job)
        is_resumable = "every" in type_hints or job.__module__ == ingest.__name__
        for option, default in (job.__kwdefaults__ or {}).items():
            # Require a stable path: a table or stream in a new temp directory cannot be resumed.
            is_required = option == "table_dir" or (
                option == "out_dir" and is_resumable
            )
            default_display = (
                json.dumps(default) if isinstance(default, tuple | bool) else default
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_get_option_parser(type_hints[option]),
                default=argparse.SUPPRESS,
                required=is_required,
                help=(
                    "the same folder on every run"
                    if is_required
                    else f"default: {default_display}"
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallywick").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(truncate=False)


def _get_option_parser(kind: type) -> Callable[[str], object]:
    if isinstance(kind, UnionType):
        (kind,) = (member for member in get_args(kind) if member is not NoneType)
    return _OPTION_READERS.get(kind, json.loads)
