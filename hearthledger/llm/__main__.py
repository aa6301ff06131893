"""Run one corpus job: ``python -m hearthledger.llm JOB --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from hearthledger.llm import jobs
from hearthledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hearthledger.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            job_parser.add_argument(
                "--corpus", required=True, help="folder of the corpus tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="new folder for the result as Parquet"
            )
            job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
