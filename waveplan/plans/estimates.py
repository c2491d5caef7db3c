"""Jobs that approximate metrics for logs too large to aggregate exactly, and predict idle objects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import idleness, sketches
from waveplan.operators.access import split_path, filter_to_window
from waveplan.operators.daily_usage import overwrite_date_partitions
from waveplan.plans.inputs import DEFAULT_SETTINGS, read_accesses
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_HISTORY,
    QUERY_HISTORY,
    validate_tables,
    read_table,
)

DAILY_SKETCHES_TABLE = "daily_usage_sketches"


def approx_usage_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each object's distinct queries and users in bounded memory."""
    return split_path(
        sketches.estimate_usage_counts(read_accesses(spark, source, settings))
    )


def approx_p95_execution_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each object's 95th percentile of query time in bounded memory."""
    query_log = read_table(spark, source, QUERY_HISTORY)
    return split_path(
        sketches.estimate_p95(read_accesses(spark, source, settings), query_log)
    )


def approx_lookback_usage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    lookbacks: Sequence[int] = (30, 90, 180),
    update_from: datetime | None = None,
) -> DataFrame:
    """Estimate usage over several lookback windows from stored per-object daily sketches.

    The log is read only to backfill a target that has no sketches yet, or to rebuild partitions from ``update_from`` onward.
    """
    target = target or Store.scratch(spark)
    if update_from or not target.exists(DAILY_SKETCHES_TABLE):
        validate_tables(spark, source, [ACCESS_HISTORY])
        accesses = read_accesses(spark, source, settings.but(lookback_days=None))
        if target.exists(DAILY_SKETCHES_TABLE):
            accesses = filter_to_window(accesses, datetime.combine(update_from, time()))
        overwrite_date_partitions(
            target,
            DAILY_SKETCHES_TABLE,
            sketches.build_daily_sketches(accesses),
            "usage_date",
        )
    start_date = settings.run_time.date() - timedelta(days=max(lookbacks))
    partition_dates = {
        day
        for day in target.parts(DAILY_SKETCHES_TABLE)
        if day >= start_date.isoformat()
    }
    daily_sketches = target.read_parts(
        DAILY_SKETCHES_TABLE, partition_dates, sketches.SUMMARY_SCHEMA
    )
    return split_path(
        sketches.estimate_lookback_usage(
            daily_sketches, settings.run_time.date(), lookbacks
        )
    )


def predict_idle_models(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    cut: datetime | None = None,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict which objects will be unused in the days after a cutoff, to identify retirement candidates early.

    The cutoff ``cut`` defaults to ``horizon_days`` before the run date, so each prediction can be backtested
    against the actual outcome. For a true forecast, set ``cut`` to the run time and ignore ``went_idle``.
    """
    cut = cut or datetime.combine(settings.run_time.date(), time()) - timedelta(
        days=horizon_days
    )
    accesses = read_accesses(spark, source, settings.but(lookback_days=None))
    return split_path(idleness.predict_idle(accesses, cut, horizon_days))
