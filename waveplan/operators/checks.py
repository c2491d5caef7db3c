"""Validation checks and summaries for a deployment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.operators.metrics import MODEL_NAME_COLUMNS
from waveplan.settings import DEPRECATE, WAVE_1, WAVE_2, WAVE_3

WAVE_COUNT_COLUMNS = {
    "wave_1": WAVE_1,
    "wave_2": WAVE_2,
    "wave_3": WAVE_3,
    "deprecate": DEPRECATE,
}

# Display text for the deployment summary.
SUMMARY_HEADING = "=== DEPLOYMENT SUMMARY ==="
OBJECTS_CREATED = "4 (1 view, 2 tables, 1 semantic view)"
SUMMARY_LABELS = {
    "total_models": "Total Models Analyzed",
    "wave_1": "Wave 1 Models",
    "wave_2": "Wave 2 Models",
    "wave_3": "Wave 3 Models",
    "deprecate": "Deprecation Candidates",
}


def count_models_by_wave(plan: DataFrame) -> DataFrame:
    """Return one row with the plan's total model count and the count for each wave."""
    wave_counts = (
        F.count_if(F.col("migration_wave") == wave).alias(name)
        for name, wave in WAVE_COUNT_COLUMNS.items()
    )
    return plan.agg(F.count("*").alias("total_models"), *wave_counts)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    count_dfs = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def validate_row_counts(metrics: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row with the metrics row count and `count_models_by_wave`. The two totals should be equal."""
    metrics_row_count = metrics.select(F.count("*")).scalar()
    return count_models_by_wave(plan).select(
        metrics_row_count.alias("metrics_rows"), "*"
    )


def check_key_uniqueness(plan: DataFrame) -> DataFrame:
    """Return one row with the plan's counts of rows, distinct model names and duplicated model names."""
    key_counts_df = plan.groupBy(*MODEL_NAME_COLUMNS).agg(F.count("*").alias("rows"))
    return key_counts_df.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
    )


def build_deployment_summary(plan: DataFrame, database: str, schema: str) -> DataFrame:
    """Return the deployment's target, created objects and model counts as ``summary`` and ``value`` rows."""
    summary_fields = {
        SUMMARY_HEADING: F.lit(None),
        "Database": F.lit(database),
        "Schema": F.lit(schema),
        "Objects Created": F.lit(OBJECTS_CREATED),
        **{label: F.col(count_col) for count_col, label in SUMMARY_LABELS.items()},
    }
    wide_df = count_models_by_wave(plan).select(
        *(value.cast("string").alias(label) for label, value in summary_fields.items())
    )
    return wide_df.unpivot([], None, "summary", "value")
