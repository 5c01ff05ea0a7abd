"""Build and validate display tables. Run with ``python -m legible`` or ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from legible.audits.acceptance import Acceptance
from legible.frames import collect_as_literal_df
from legible.jobs.journal import STAGES
from legible.jobs.refresh import Refresh
from legible.session import start_session
from legible.settings import Settings
from legible.sources.stores import CatalogStore, FolderStore, TableStore

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "operators",
    "jobs",
    "streaming",
    "audits",
    "profiling",
    "reports",
    "learning",
)
_LOCATION_HELP = "a folder of Parquet tables, orc:<folder> or catalog:<database>"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, folder)`` functions of each ``queries`` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"legible.{package}.queries")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                func.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and "folder" in inspect.signature(func).parameters:
                queries[name] = func
    return queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("legible").setLevel(logging.INFO)
    return options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="legible", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_job_parser(
        name: str, help_text: str, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--settings", required=True, type=_settings, help="a TOML file"
        )
        subparser.add_argument("--destination", required=True, help=_LOCATION_HELP)
        subparser.set_defaults(run=handler, source=None)
        return subparser

    refresh = add_job_parser("refresh", "run all stages, or some of them", _refresh)
    refresh.add_argument("--first", choices=STAGES, default=STAGES[0])
    refresh.add_argument("--last", choices=STAGES, default=STAGES[-1])
    resume = add_job_parser("resume", "go on with a refresh that stopped", _refresh)
    extend = add_job_parser(
        "extend", "follow changes to the base tables and exclusions", _refresh
    )
    for subparser in (refresh, resume, extend):
        subparser.add_argument("--source", help=_LOCATION_HELP)
    add_job_parser(
        "label", "label raw tables that are in the destination already", _refresh
    )
    add_job_parser(
        "validate",
        "audit a refreshed destination; the status is 1 if an audit fails",
        _validate,
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on an export folder"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "--output", help="write all rows to this new folder, and show none"
    )
    query.set_defaults(run=_query)
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _settings(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _store(spark: SparkSession, location: str) -> TableStore:
    scheme, _, target = location.partition(":")
    if scheme == "catalog":
        return CatalogStore(spark, target)
    return (
        FolderStore(spark, target, "orc")
        if scheme == "orc"
        else FolderStore(spark, location)
    )


def _refresh(options: argparse.Namespace) -> int:
    spark = start_session()
    source = _store(spark, options.source) if options.source else None
    job = Refresh(source, _store(spark, options.destination), options.settings)
    if options.command == "refresh":
        job.run(options.first, options.last)
    else:
        {"resume": job.resume, "extend": job.extend, "label": job.run_in_place}[
            options.command
        ]()
    report = collect_as_literal_df(job.report())
    report.show(report.count(), truncate=False)
    return 0


def _validate(options: argparse.Namespace) -> int:
    spark = start_session()
    tables = _store(spark, options.destination).tables()
    audit_results = collect_as_literal_df(
        Acceptance(spark, tables, options.settings).verdicts()
    )
    audit_results.show(truncate=False)
    return 0 if audit_results.where("NOT passed").isEmpty() else 1


def _query(options: argparse.Namespace) -> int:
    result = discover_queries()[options.name](start_session(), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return 0


def _list(_options: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0
