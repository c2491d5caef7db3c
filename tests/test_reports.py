"""Tests for report sort order and named metric requests."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_reference_sql
from waveplan.operators.named_metrics import (
    DIMENSION_SYNONYMS,
    METRIC_SYNONYMS,
    dimension_named,
    metric_named,
    aggregate_metrics,
)
from waveplan.plans.catalog import JOBS
from waveplan.plans.definitions import load_sql_definition

DESCENDING_SORT_COLUMNS = {
    "high_risk_models": ["criticality_score"],
    "stale_models": ["downstream_object_count"],
    "user_impact": ["distinct_users_90d", "total_queries_90d"],
    "performance_hotspots": ["avg_execution_time_ms"],
    "priority_ranking": ["criticality_score"],
    "migrate_first": ["criticality_score"],
    "high_risk_many_dependencies": ["downstream_object_count"],
    "critical_in_database": ["criticality_score"],
    "most_used_in_schema": ["total_queries_90d"],
}


@pytest.mark.parametrize("name", DESCENDING_SORT_COLUMNS)
def test_reports_are_sorted_descending(spark, sample, deployed, name):
    values = collect_rows(
        JOBS[name](spark, sample, target=deployed).select(
            *DESCENDING_SORT_COLUMNS[name]
        )
    )
    assert len(values) > 1 and values == sorted(values, reverse=True)


@pytest.mark.parametrize("name", ["top_dependencies", "top_priority_models"])
def test_top_n_reports_break_ties_by_name(spark, sample, deployed, name):
    assert collect_rows(
        JOBS[name](spark, sample, target=deployed)
    ) == run_reference_sql(sample, load_sql_definition(name))


def test_wave_summary_and_dependency_ranking_are_sorted(spark, sample, deployed):
    waves = [
        row.migration_wave
        for row in JOBS["wave_summary"](spark, sample, target=deployed).collect()
    ]
    assert waves == ["Wave 1", "Wave 2", "Wave 3"]
    scores = [
        row.criticality_score
        for row in JOBS["dependency_only_ranking"](spark, sample).collect()
    ]
    assert scores == sorted(scores, reverse=True)


def test_each_synonym_resolves_to_one_canonical_name():
    for synonyms_by_name, resolve in (
        (DIMENSION_SYNONYMS, dimension_named),
        (METRIC_SYNONYMS, metric_named),
    ):
        for name, synonyms in synonyms_by_name.items():
            assert {resolve(term.title()) for term in (name, *synonyms)} == {name}


def test_synonyms_return_same_rows_as_canonical_names(deployed):
    plan_df = deployed.read("migration_plan")
    canonical_df = aggregate_metrics(
        plan_df,
        list(DIMENSION_SYNONYMS),
        list(METRIC_SYNONYMS),
        F.col("object_type") == "View",
    )
    synonym_df = aggregate_metrics(
        plan_df,
        [terms[-1] for terms in DIMENSION_SYNONYMS.values()],
        [terms[-1] for terms in METRIC_SYNONYMS.values()],
        {"kind": "View"},
    )
    assert synonym_df.columns == [*DIMENSION_SYNONYMS, *METRIC_SYNONYMS]
    assert_same_rows(collect_rows(synonym_df), collect_rows(canonical_df))
    assert sorted(collect_rows(aggregate_metrics(plan_df, ["wave", "phase"], []))) == [
        ("Wave 1",),
        ("Wave 2",),
        ("Wave 3",),
    ]


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ({"dimensions": ["colour"]}, "Unknown dimension 'colour'"),
        ({"metrics": ["wave"]}, "Unknown metric 'wave'"),
        ({"where": {"score": ["1"]}}, "Unknown dimension 'score'"),
        ({"metrics": []}, "at least one"),
    ],
)
def test_invalid_request_raises_descriptive_error(deployed, request_, message):
    with pytest.raises(ValueError, match=message):
        aggregate_metrics(deployed.read("migration_plan"), **request_)
