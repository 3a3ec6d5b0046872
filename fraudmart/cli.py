"""Command-line interface. See ``python -m fraudmart --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fraudmart.plans.calendar import Calendar
from fraudmart.plans.databases import publish, publish_warehouse_schema
from fraudmart.plans.refresh import RefreshOptions, refresh
from fraudmart.plans.warehouse import QUALITY_REPORT, Warehouse
from fraudmart.quality.audit import audit_stored_warehouse
from fraudmart.session import build_session
from fraudmart.sources.database import Database, snapshot_shop
from fraudmart.sources.shop import Source

_JOB_PACKAGES = (
    "fraudmart.plans",
    "fraudmart.quality",
    "fraudmart.analytics",
    "fraudmart.models",
)
_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    str: str,
    type(None): str,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``(spark, source)`` and return a DataFrame, keyed by name."""
    modules = (
        import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fraudmart").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def _list(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = dict(
        _parse_job_argument(job, assignment) for assignment in options.set
    )
    spark = build_session()
    result = job(spark, _source(spark, options), **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    refresh_options = RefreshOptions(
        strict=options.strict,
        side_files=options.side_files,
        calendar=Calendar(options.first_day, options.last_day),
        partition_facts=options.partition_facts,
        run_id=options.run_id,
    )
    warehouse = refresh(spark, _source(spark, options), options.target, refresh_options)
    warehouse.tables.read(QUALITY_REPORT).show(truncate=False, vertical=True)


def _publish(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = Warehouse(spark, options.target).completed_tables()
    if options.create_tables:
        length_violations = publish_warehouse_schema(
            spark, tables, options.database
        ).filter("too_long_rows > 0")
        if not length_violations.isEmpty():
            length_violations.show(truncate=False)
            raise SystemExit("some values do not fit their columns; no rows were sent")
    publish(spark, tables, options.database).show(truncate=False)


def _audit(options: argparse.Namespace) -> None:
    mismatches = audit_stored_warehouse(build_session(), options.target)
    if count := mismatches.count():
        mismatches.show(truncate=False)
        raise SystemExit(f"{count} rows of the summary disagree with the facts")


def _parse_job_argument(job: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` into an optional argument of ``job``, inferring the type from its default."""
    name, _, raw_value = assignment.partition("=")
    parsers = {
        parameter.name: _PARSERS_BY_TYPE[type(parameter.default)]
        for parameter in inspect.signature(job).parameters.values()
        if type(parameter.default) in _PARSERS_BY_TYPE
    }
    if name not in parsers:
        raise SystemExit(
            f"{job.__name__} has no setting {name}; it has: {', '.join(parsers) or 'none'}"
        )
    return name, parsers[name](raw_value)


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    return options.source or snapshot_shop(spark, options.source_database)


def _database(file: str) -> Database:
    """Load connection settings from a JSON file, which keeps the password off the command line."""
    return Database(**json.loads(Path(file).read_text("utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudmart", description="A fraud analytics warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the folder with the shop's tables")
    source_group.add_argument(
        "--source-database",
        type=_database,
        metavar="FILE",
        help="a JDBC connection as JSON",
    )

    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", parents=[source_parser], help="run one job"
    )
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from `fraudmart list`",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a threshold or folder",
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[source_parser],
        help="rebuild the warehouse, or finish doing so",
    )
    refresh_parser.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of quarantining it",
    )
    refresh_parser.add_argument(
        "--side-files", help="the folder with the optional CSV files"
    )
    refresh_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=Calendar.first_day,
        help="of the calendar",
    )
    refresh_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=Calendar.last_day,
        help="of the calendar",
    )
    refresh_parser.add_argument(
        "--partition-facts",
        action="store_true",
        help="store facts in one folder per day",
    )
    refresh_parser.add_argument(
        "--run-id", help="continue the unfinished refresh with this id"
    )
    refresh_parser.set_defaults(command=_refresh)

    publish_parser = subparsers.add_parser(
        "publish", help="reload the tables of a finished warehouse in a SQL database"
    )
    publish_parser.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    publish_parser.add_argument(
        "--database",
        required=True,
        type=_database,
        metavar="FILE",
        help="a JDBC connection as JSON",
    )
    publish_parser.add_argument(
        "--create-tables",
        action="store_true",
        help="first drop and create the tables, with constraints",
    )
    publish_parser.set_defaults(command=_publish)

    audit_parser = subparsers.add_parser(
        "audit",
        help="measure a loaded warehouse and compare its summary with its facts",
    )
    audit_parser.add_argument(
        "--target", required=True, help="the folder of the warehouse"
    )
    audit_parser.set_defaults(command=_audit)
    return parser
