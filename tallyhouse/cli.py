"""Command-line interface with one subcommand per job and job parameters exposed as options.

Exits with status 1 if a data quality check reports an error, so schedulers can detect the failure.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import discover_jobs, discover_dry_runs
from tallyhouse.operators.checks import ChecksFailed, require_pass
from tallyhouse.plans.customers import ChangeWindow
from tallyhouse.plans.quality import Watched
from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import open_target

CHECK_JOBS = ("order_mart_checks", "source_check_report", "source_freshness")

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}

# argparse settings for each job parameter type. Parameters of other types can only be set from Python.
OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    date: _DATE_OPTION,
    date | None: _DATE_OPTION,
    datetime: _DATETIME_OPTION,
    datetime | None: _DATETIME_OPTION,
    timedelta: {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[Watched]: {
        "type": Watched.parse,
        "nargs": "+",
        "metavar": "NAME[:COLUMN[:WARN_HOURS:ERROR_HOURS]]",
    },
    ChangeWindow: {**_DATETIME_OPTION, "nargs": 2},
    ChangeWindow | None: {**_DATETIME_OPTION, "nargs": 2},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    jobs = discover_jobs() | {"rehearse": rehearse}
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    target = options.pop("target")
    rows_to_show = options.pop("show")
    try:
        result = _run_job(jobs[name], target, options)
        if rows_to_show:
            result.show(rows_to_show, truncate=40)
        if name in CHECK_JOBS:
            require_pass(result)
    except ChecksFailed as exc:
        logging.error("%s", exc)
        return 1
    return 0


def rehearse(spark: SparkSession, source: str, *, name: str) -> DataFrame:
    """Dry-run a job end to end in an empty temporary warehouse, using sample dates and ids."""
    return discover_dry_runs()[name](spark, source)


def _run_job(job: Callable, target: str | None, options: dict) -> DataFrame:
    """Run a job. If a target is given but the job takes none, write the result to a table named after the job."""
    spark = build_session()
    if "target" in inspect.signature(job).parameters:
        return job(spark, target=target, **options)
    result = job(spark, **options)
    return (
        result
        if target is None
        else open_target(spark, target).table(job.__name__).replace(result).read()
    )


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job, eval_str=True).parameters
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    if "source" in parameters:
        parser.add_argument(
            "source",
            help="folder of raw tables as <name>.parquet, or catalog:<database>",
        )
    parser.add_argument(
        "--target",
        required="target" in required,
        help="warehouse folder; without one, a trial run",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    for name, parameter in parameters.items():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in OPTION_KWARGS_BY_TYPE
        ):
            flag = f"--{name.replace('_', '-')}"
            type_kwargs = OPTION_KWARGS_BY_TYPE[parameter.annotation]
            default_values = (
                parameter.default
                if isinstance(parameter.default, tuple)
                else [parameter.default]
            )
            default_kwargs = {
                "default": parameter.default,
                "help": f"default: {', '.join(map(str, default_values))}",
            }
            parser.add_argument(
                flag,
                **type_kwargs,
                **({"required": True} if name in required else default_kwargs),
            )
