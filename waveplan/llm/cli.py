"""Command-line interface for the corpus jobs: ``python -m waveplan.llm JOB --source FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waveplan.llm import jobs
from waveplan.session import build_session, scratch_space, write_parquet

JOBS = (
    jobs.document_languages,
    jobs.document_quality,
    jobs.document_toxicity,
    jobs.benchmark_contamination,
    jobs.shard_manifest,
    jobs.page_texts,
    jobs.texts_without_repeats,
    jobs.source_mix,
    jobs.near_duplicate_groups,
    jobs.secret_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show or write its result, and clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        result = args.job(spark, args.source)
        if args.output:
            write_parquet(result.write, args.output)
        else:
            result.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="waveplan.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="without --output: how many rows to print",
        )
        subparser.set_defaults(job=job)
    return parser
