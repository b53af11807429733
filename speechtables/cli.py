"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from speechtables.operators.inference import ModelLoader, onnx_model
from speechtables.plans import (
    annotation,
    archive,
    audio,
    decoding,
    evaluation,
    folders,
    language_models,
    languages,
    reports,
    sidecars,
    speech,
    tiers,
    training,
)
from speechtables.session import build_session
from speechtables.streaming import replays

JOB_MODULES = (
    archive,
    folders,
    audio,
    annotation,
    speech,
    tiers,
    sidecars,
    languages,
    decoding,
    training,
    language_models,
    evaluation,
    reports,
    replays,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a SparkSession and return a DataFrame."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if {"spark": SparkSession, "return": DataFrame}.items()
        <= get_type_hints(function).items()
    ]


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="speechtables", description="Annotate and evaluate speech archives."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in discover_jobs(modules):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        command.set_defaults(job=job)
        hints = get_type_hints(job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(name, **_get_argparse_kwargs(hints[name]))
            else:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_get_argparse_kwargs(hints[name]),
                )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing some rows",
        )
    return parser


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Map a type hint to keyword arguments for ``add_argument``."""
    if get_origin(hint) is UnionType:
        hint = get_args(hint)[0]
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if hint == ModelLoader:
        return {"type": onnx_model, "metavar": "ONNX_FILE"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"type": get_args(hint)[0], "nargs": "+"}
    return {"type": hint}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then show or save the resulting DataFrame."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
