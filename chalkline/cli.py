"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from chalkline.plans.archive import custom_rules, form, records
from chalkline.plans.exploration import report
from chalkline.plans.fantasy import board, draft, house_boards, rosters, scores
from chalkline.plans.forecast import features, from_files, predictions
from chalkline.plans.pools import forms, model_entry, standings
from chalkline.plans.season import results, schedule, templates
from chalkline.plans.study import backtest, betting_line, comparison, holdout
from chalkline.plans.study import features as study_features
from chalkline.plans.uploads import league_files, loading
from chalkline.session import build_session
from chalkline.sources.sinks import write_table
from chalkline.streaming.base import LiveTable
from chalkline.streaming.forecast import LiveFeatures, LiveForecast
from chalkline.streaming.picks import LivePickStatus
from chalkline.streaming.standings import LivePoolStandings, LiveTeamStandings
from chalkline.workspace import scratch

JOB_MODULES = (
    predictions,
    from_files,
    features,
    results,
    schedule,
    templates,
    standings,
    forms,
    model_entry,
    board,
    house_boards,
    draft,
    rosters,
    scores,
    comparison,
    holdout,
    backtest,
    study_features,
    betting_line,
    report,
    records,
    form,
    custom_rules,
    loading,
    league_files,
)
LIVE_TABLES = (
    LiveFeatures,
    LiveForecast,
    LiveTeamStandings,
    LivePoolStandings,
    LivePickStatus,
)

_CONVERTERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., Any]]:
    """Return batch jobs by name: public functions that take ``spark`` and ``source`` and produce tables."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and function.__annotations__["return"] in ("DataFrame", "None")
    }


def build_parser(
    program: str = "chalkline",
    modules: Sequence[ModuleType] = JOB_MODULES,
    live_tables: Sequence[type[LiveTable]] = LIVE_TABLES,
) -> argparse.ArgumentParser:
    """Build the argument parser for the batch jobs in ``modules`` and for ``live_tables``."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job and show the first rows of its result."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, target in {
        **discover_jobs(modules),
        **{table.name: table for table in live_tables},
    }.items():
        description = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(target=target)
        _add_parameters(subparser, target)
        if target in live_tables:
            subparser.add_argument(
                "--landing",
                required=True,
                help=f"the folder where {target.feed} files arrive",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="the most files to apply at a time"
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for files this often, e.g. '1 minute'",
            )
        elif "output" not in inspect.signature(target).parameters:
            subparser.add_argument(
                "--output", help=f"write the result to OUTPUT/{name}"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    name = options.pop("name")
    target = options.pop("target")
    job_kwargs = {
        key: options.pop(key)
        for key in inspect.signature(target).parameters
        if key in options
    }
    spark = build_session()
    with scratch(spark):
        result = target(spark, **job_kwargs)
        if isinstance(result, LiveTable):
            result.start(**options).awaitTermination()
            result = result.read()
        elif options.get("output"):
            result = write_table(result, options["output"], name)
        if result is not None:
            result.show(truncate=40)


def _add_parameters(
    subparser: argparse.ArgumentParser, target: Callable[..., Any]
) -> None:
    """Add a CLI option for each parameter with a supported type. An ``output`` parameter is always required."""
    hints = get_type_hints(target.__init__ if inspect.isclass(target) else target)
    for name, parameter in inspect.signature(target).parameters.items():
        hint = hints[name]
        if hint is bool:
            option_kwargs = {"action": "store_true"}
        elif hint in _CONVERTERS:
            option_kwargs = {"type": _CONVERTERS[hint]}
        elif get_origin(hint) is Sequence:
            option_kwargs = {"type": _CONVERTERS[get_args(hint)[0]], "nargs": "+"}
        else:
            continue
        required = parameter.default is parameter.empty or name == "output"
        help_text = (
            f"default: {parameter.default}"
            if not required and parameter.default
            else None
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=help_text,
            **option_kwargs,
        )
