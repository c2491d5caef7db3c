"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waveplan.labeling.answers import PriceRange
from waveplan.labeling.classifiers import ModelClassifier
from waveplan.labeling.learned import LearnedClassifier
from waveplan.labeling.model_calls import ModelOutageError
from waveplan.labeling.rationales import ModelWriter
from waveplan.operators.snapshots import LookbackError
from waveplan.plans.catalog import JOBS
from waveplan.session import build_session, scratch_space
from waveplan.settings import Settings, Weights, as_utc
from waveplan.sources.namespace import (
    DEFAULT_DATABASE,
    DEFAULT_SCHEMA,
    Namespace,
    TableNameConflictError,
)
from waveplan.sources.store import MissingTableError
from waveplan.sources.tables import SourceTableError

LEARNED = "learned"


def _parse_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_profiles(text: str) -> dict[str, Weights]:
    return {name: Weights(**weights) for name, weights in json.loads(text).items()}


def _load_writer(name: str) -> ModelWriter:
    return ModelWriter(pkgutil.resolve_name(name))


# Explicit argparse options for parameters that cannot be inferred from their default value.
OPTIONS = {
    "classifier": {
        "help": f"a LanguageModel as module:name, or '{LEARNED}' for the target's learned models"
    },
    "writer": {"type": _load_writer, "help": "a LanguageModel as module:name"},
    "model": {"type": pkgutil.resolve_name, "help": "a LanguageModel as module:name"},
    "where": {"type": json.loads, "help": 'JSON such as {"wave": ["Wave 1"]}'},
    "profiles": {
        "type": _parse_profiles,
        "help": 'JSON such as {"people": {"per_user": 50}}',
    },
    "prices": {
        "type": lambda text: PriceRange(**json.loads(text)),
        "help": 'JSON such as {"rationale": [0.02, 0.1]}',
    },
    "cut": {"type": _parse_time},
    "update_from": {"type": _parse_time},
    "access_source": {"help": "folder in which the access log arrives"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or write its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "classifier", None) == LEARNED and not getattr(
        args, "target", None
    ):
        parser.error(f"--classifier {LEARNED} needs a --target that holds the models")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waveplan").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        try:
            result_df = JOBS[args.job](
                spark, args.source, **_build_job_arguments(spark, args)
            )
        except (
            SourceTableError,
            MissingTableError,
            TableNameConflictError,
            LookbackError,
            ModelOutageError,
        ) as error:
            parser.exit(1, f"waveplan: {error}\n")
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="waveplan", description="Plan a data platform migration from its logs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def read_settings(defaults: Settings, path: Path) -> Settings:
    """Return the defaults with overrides from a TOML file, in which weights and waves are TOML tables."""
    return defaults.with_plain(tomllib.loads(path.read_text(encoding="utf-8")))


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.add_argument(
        "--source",
        required=True,
        help="folder of the input tables, or catalog:<schema>",
    )
    subparser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="without --output: how many rows to print"
    )
    for name, parameter in _get_cli_parameters(job).items():
        if name == "settings":
            subparser.add_argument(
                "--settings", type=Path, help="TOML file with fields of Settings"
            )
            subparser.add_argument(
                "--run-time", type=_parse_time, help="ISO 8601; now by default"
            )
            subparser.add_argument("--lookback-days", type=int)
        elif name == "target":
            subparser.add_argument("--target", help="folder of the stored tables")
            subparser.add_argument("--target-database", default=DEFAULT_DATABASE)
            subparser.add_argument("--target-schema", default=DEFAULT_SCHEMA)
            subparser.add_argument(
                "--take-over",
                action="store_true",
                help="repoint tables published from elsewhere",
            )
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **OPTIONS.get(name) or _infer_option_kwargs(parameter.default),
            )


def _get_cli_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters after the session and source. Keyword-only ones are reserved for the Python API."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    }


def _infer_option_kwargs(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return _infer_option_kwargs(default[0]) | {
            "nargs": "*",
            "help": f"default: {' '.join(map(str, default))}",
        }
    return {
        "type": _parse_time if isinstance(default, datetime) else type(default),
        "help": f"default: {default}",
    }


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    parameters = _get_cli_parameters(JOBS[args.job])
    job_kwargs = {
        name: value for name in parameters if (value := getattr(args, name)) is not None
    }
    if "settings" in parameters:
        settings = parameters["settings"].default.but(run_time=datetime.now(UTC))
        if args.settings:
            settings = read_settings(settings, args.settings)
        overrides = {"run_time": args.run_time, "lookback_days": args.lookback_days}
        job_kwargs["settings"] = settings.but(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    if "target" in job_kwargs:
        database_and_schema = args.target_database, args.target_schema
        job_kwargs["target"] = Namespace(
            spark, args.target, *database_and_schema, args.take_over
        )
    if job_kwargs.get("classifier") == LEARNED:
        job_kwargs["classifier"] = LearnedClassifier.load(job_kwargs["target"])
    elif "classifier" in job_kwargs:
        job_kwargs["classifier"] = ModelClassifier(
            pkgutil.resolve_name(job_kwargs["classifier"])
        )
    return job_kwargs
