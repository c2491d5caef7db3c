"""Approximate metrics from mergeable sketches, whose size is bounded regardless of an object's query volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.operators.access import OBJECT_KEY, with_query_date
from waveplan.operators.usage import (
    ELAPSED_TIME_COLUMN,
    PERCENTILE,
    build_weighted_reads,
)

# HyperLogLog with 2^13 registers: at most 8 KB, about 1% standard error, and nearly exact at low cardinality.
HLL_PRECISION_BITS = 13
# KLL quantile sketches of this size have about 0.15% rank error, and are exact for up to this many values.
QUANTILE_SKETCH_SIZE = 2000

SUMMARY_SCHEMA = """
    usage_date date, object_path string, object_type string, accesses bigint, query_sketch binary, user_sketch binary"""


def estimate_usage_counts(accesses: DataFrame) -> DataFrame:
    """Estimate distinct queries and users per object, with exact access count and last use, in one shuffle."""
    return accesses.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("accesses"),
        F.max("query_start_time").alias("last_used_at"),
        F.hll_sketch_estimate(_build_hll_sketch("query_id")).alias("approx_queries"),
        F.hll_sketch_estimate(_build_hll_sketch("user_name")).alias("approx_users"),
    )


def build_daily_sketches(accesses: DataFrame) -> DataFrame:
    """Count accesses and build HLL sketches of queries and users for each object and day."""
    return (
        with_query_date(accesses, "usage_date")
        .groupBy("usage_date", *OBJECT_KEY)
        .agg(
            F.count("*").alias("accesses"),
            _build_hll_sketch("query_id").alias("query_sketch"),
            _build_hll_sketch("user_name").alias("user_sketch"),
        )
    )


def estimate_lookback_usage(
    daily_sketches: DataFrame, today: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Estimate usage per object for each lookback, in days before ``today``, from `build_daily_sketches` output."""
    usage_date = F.col("usage_date")

    def aggregate_window(days: int) -> Column:
        def value_in_window(col_name: str) -> Column:
            return F.when(usage_date >= today - timedelta(days=days), F.col(col_name))

        return F.struct(
            F.lit(days).cast("long").alias("lookback_days"),
            F.sum(value_in_window("accesses")).alias("accesses"),
            F.count(value_in_window("usage_date")).alias("active_days"),
            F.hll_sketch_estimate(
                F.hll_union_agg(value_in_window("query_sketch"))
            ).alias("approx_queries"),
            F.hll_sketch_estimate(
                F.hll_union_agg(value_in_window("user_sketch"))
            ).alias("approx_users"),
        )

    recent_sketches = daily_sketches.where(
        usage_date >= today - timedelta(days=max(lookbacks))
    )
    window_aggregates = recent_sketches.groupBy(*OBJECT_KEY).agg(
        F.array(*map(aggregate_window, lookbacks)).alias("windows")
    )
    usage = window_aggregates.select(*OBJECT_KEY, F.inline("windows")).where(
        F.col("active_days") > 0
    )
    return usage.select("lookback_days", *usage.drop("lookback_days").columns)


def estimate_p95(accesses: DataFrame, query_log: DataFrame) -> DataFrame:
    """Return each object's exact count of execution times, including duplicates, and their estimated p95.

    KLL sketches do not accept weights, and exploding the duplicates is too costly because duplicates in
    the two logs multiply in the join. Instead, each value is added to one sketch per set bit of its
    weight, and the sketch for bit d is merged with itself d times to give it weight 2^d.
    """
    weight = F.when(F.isnotnull(ELAPSED_TIME_COLUMN), F.col("weight"))
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(62)), lambda bit: F.getbit(weight, bit) == 1
    )
    sketches_by_bit = (
        build_weighted_reads(accesses, query_log)
        .withColumn(
            "digit",
            F.explode(F.when(weight > 1, set_bits).otherwise(F.array(F.lit(0)))),
        )
        .groupBy(*OBJECT_KEY, "digit")
        .agg(
            F.kll_sketch_agg_bigint(ELAPSED_TIME_COLUMN, QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
    )
    weighted_sketch = F.aggregate(
        F.array_repeat(F.lit(0), F.col("digit")),
        F.col("sketch"),
        lambda sketch, _: F.kll_sketch_merge_bigint(sketch, sketch),
    )
    merged = sketches_by_bit.groupBy(*OBJECT_KEY).agg(
        F.kll_merge_agg_bigint(weighted_sketch, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    value_count = F.kll_sketch_get_n_bigint("sketch")
    approx_p95 = F.kll_sketch_get_quantile_bigint("sketch", F.lit(PERCENTILE / 100))
    return merged.select(
        *OBJECT_KEY,
        value_count.alias("timed_rows"),
        F.when(value_count > 0, approx_p95.cast("double")).alias("approx_p95_ms"),
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because HLL skips empty strings, which are valid names."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), HLL_PRECISION_BITS
    )
