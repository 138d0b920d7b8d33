"""Command-line interface. Each job is a subcommand whose parameters are exposed as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vialflow.jobs import (
    archive,
    backfill,
    drills,
    dump_load,
    erasure,
    layout,
    merge,
    refresh,
    release,
    snapshot,
    validation,
)
from vialflow.models import (
    cancellation,
    demand,
    propensity,
    recommendations,
    segments,
    turnaround,
)
from vialflow.plans import (
    baskets,
    catalogue,
    changes,
    customers,
    diagnostics,
    dispatch,
    estimates,
    identity,
    integrity,
    quality,
    report,
    revenue,
    stages,
)
from vialflow.session import build_session, require_persistent_catalog
from vialflow.sinks import dataset
from vialflow.sources.database import Database
from vialflow.streaming import dispatch as live_dispatch
from vialflow.streaming import ingest, intake, sessions
from vialflow.streaming import report as live_report
from vialflow.streaming.feeds import Feeds
from vialflow.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Every public function in these modules whose first parameter is `spark` or `feeds` is a command.
_MODULES = [
    *[
        refresh,
        snapshot,
        dump_load,
        layout,
        backfill,
        merge,
        archive,
        erasure,
        validation,
    ],
    *[release, drills, dataset, diagnostics],
    *[
        report,
        changes,
        quality,
        integrity,
        dispatch,
        stages,
        revenue,
        customers,
        identity,
    ],
    *[catalogue, baskets, estimates],
    *[cancellation, demand, propensity, recommendations, segments, turnaround],
    *[live_report, ingest, intake, live_dispatch, sessions],
]


def database_settings(path: str) -> Database:
    """Load database settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_PARSERS = {
    str: str,
    int: int,
    Fraction: Fraction,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    Database: database_settings,
    release.Secret: release.Secret.from_file,
}


def discover_commands() -> dict[str, Callable]:
    return {
        name.replace("_", "-"): job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if next(iter(inspect.signature(job).parameters), None) in ("spark", "feeds")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vialflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in discover_commands().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    parser.set_defaults(job=job)
    for name, parameter in signature.parameters.items():
        param_types = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_types[0] in _PARSERS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_PARSERS[param_types[0]],
                nargs=(
                    "+" if typing.get_origin(parameter.annotation) is Sequence else None
                ),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or parameter.default is None
                    else f"({parameter.default})"
                ),
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="publish the rows here instead of showing the first"
        )
    if signature.return_annotation is StreamJob:
        parser.add_argument("--source", required=True)
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        parser.add_argument(
            "--file-age-days",
            type=int,
            help="ignore files this much older than the newest",
        )


def _run(
    spark: SparkSession, job: Callable, output: str | None = None, **options: object
) -> None:
    if "table" in options or job is layout.lay_out_tables:
        require_persistent_catalog(spark)
    if inspect.signature(job).return_annotation is StreamJob:
        feeds = Feeds(
            spark, options.pop("source"), file_age_days=options.pop("file_age_days")
        )
        trigger_interval = options.pop("every")
        stream = job(feeds, **options)
        result = (
            stream.follow(trigger_interval) if trigger_interval else stream.catch_up()
        )
    else:
        result = job(spark, **options)
    if output:
        dataset.publish_table(result, output)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(
            result
            if isinstance(result, str)
            else json.dumps(result, default=dataclasses.asdict)
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vialflow").setLevel(logging.INFO)
    try:
        _run(build_session(), **options)
    except Exception:
        log.exception("%s failed", options["job"].__name__)
        return 1
    return 0
