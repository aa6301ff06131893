"""Command-line interface to list and run jobs, load delimited extracts and list superseded data."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from hearthledger.jobs import all_jobs
from hearthledger.session import build_session
from hearthledger.settings import Settings
from hearthledger.sources.delimited import load_gift_extract
from hearthledger.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthledger").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthledger", description="Household-level giving analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--sources", default=".", help="folder of the source extracts"
    )
    run_parser.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="SOURCE=TABLE",
        help="take a source from a named table",
    )
    run_parser.add_argument(
        "--publish-as",
        default="",
        metavar="PREFIX",
        help="schema or prefix of the tables' names: dw.",
    )
    run_parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the day the extracts were taken",
    )
    run_parser.add_argument("--warehouse", help="folder of the stored tables")
    run_parser.add_argument(
        "--read-stored", action="store_true", help="build on the stored nightly tables"
    )
    run_parser.add_argument(
        "--rules", type=Path, help="TOML file that overrides business rules"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_job_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    load_parser = subparsers.add_parser(
        "load-gifts", help="land a delimited extract of gift_details as a typed table"
    )
    load_parser.add_argument("extract", help="file or folder of comma-separated files")
    load_parser.add_argument("--warehouse", required=True)
    load_parser.set_defaults(command=_load_gifts)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the data folders that a stored table no longer uses"
    )
    superseded_parser.add_argument("table")
    superseded_parser.add_argument("--warehouse", required=True)
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _parse_job_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is a TOML literal such as 2024, true, 2024-06-30 or "000123"."""
    return next(iter(tomllib.loads(assignment).items()))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    rules = (
        tomllib.loads(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else {}
    )
    settings = Settings(
        as_of=options.as_of,
        warehouse_dir=options.warehouse,
        read_stored=options.read_stored,
        source_tables=dict(assignment.split("=", 1) for assignment in options.source),
        catalog_prefix=options.publish_as,
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in rules.items()
        },
    )
    result_df = all_jobs()[options.job](
        build_session(), options.sources, settings, **dict(options.set)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _load_gifts(options: argparse.Namespace) -> None:
    spark = build_session()
    load_result = load_gift_extract(
        spark, options.extract, Warehouse(spark, options.warehouse)
    )
    load_result.outcomes().groupBy("outcome", "bad_field").count().show()


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in (
        Warehouse(build_session(), options.warehouse)
        .table(options.table)
        .superseded_folders()
    ):
        print(folder)
