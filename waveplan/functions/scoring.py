"""Criticality score and wave assignment expressions over the metrics table."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from waveplan.settings import (
    DEPRECATE,
    WAVE_1,
    WAVE_2,
    WAVE_3,
    WAVES,
    WaveRules,
    Weights,
)


def weighted_sum(terms: Mapping[str, float]) -> Column:
    """Compute the exact weighted sum of integer SQL expressions, rounded to 2 decimal places."""
    scaled_terms = (
        f"{expr} * {Decimal(str(weight)).scaleb(2).normalize():f}"
        for expr, weight in terms.items()
    )
    return F.expr(f"CAST(round({' + '.join(scaled_terms)}) AS DOUBLE) / 100")


def criticality_score(weights: Weights) -> Column:
    """Score a model by its weighted query, user and dependent counts, plus a penalty for a high error rate."""
    return weighted_sum(
        {
            "total_queries_90d": weights.per_query,
            "distinct_users_90d": weights.per_user,
            "downstream_object_count": weights.per_dependent,
            f"if(error_rate > {float(weights.tolerated_error_rate)}D, 1, 0)": weights.error_penalty,
        }
    )


def wave_sql(rules: WaveRules) -> str:
    """Return the wave assignment rule as SQL so that it can be used in a catalog view.

    Idle models are deprecated. Heavily used models with few dependents go in wave 1, other regularly
    used models in wave 2, and the rest in wave 3.
    """
    return f"""CASE
        WHEN days_since_last_use > {rules.retire_after_days:d} THEN '{DEPRECATE}'
        WHEN total_queries_90d > {rules.heavy_queries:d}
            AND downstream_object_count <= {rules.few_dependents:d} THEN '{WAVE_1}'
        WHEN total_queries_90d > {rules.regular_queries:d} THEN '{WAVE_2}'
        ELSE '{WAVE_3}'
    END"""


def wave_position(wave: Column | str) -> Column:
    """Return a wave's 1-based position in the schedule. Sorting by name would put DEPRECATE first."""
    return F.array_position(
        F.lit(list(WAVES)), F.col(wave) if isinstance(wave, str) else wave
    ).cast("int")


def wave_at_position(position: Column) -> Column:
    """Return the wave at a 1-based position in the schedule."""
    return F.get(F.lit(list(WAVES)), position - 1)


def earliest_wave(wave: Column | str) -> Column:
    """Aggregate function: return the earliest scheduled wave in a group."""
    return wave_at_position(F.min(wave_position(wave)))
