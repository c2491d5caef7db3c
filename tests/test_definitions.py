"""Test that each job's output matches its reference SQL definition."""

import inspect

import pytest

from tests.comparing import assert_matches_sql, run_reference_sql
from waveplan.plans import questions, reports, sequencing
from waveplan.plans.catalog import JOBS
from waveplan.plans.definitions import load_sql_definition, has_sql_definition
from waveplan.plans.inputs import DEFAULT_SETTINGS

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]
REPORTS = [
    name
    for name in JOBS_WITH_DEFINITIONS
    if inspect.getmodule(JOBS[name]) in (reports, questions)
    and inspect.signature(JOBS[name]).parameters["settings"].default == DEFAULT_SETTINGS
    and name != "deployed_plan_answers"
] + [name for name in JOBS_WITH_DEFINITIONS if name.startswith("metric_")]
WAVE_JOBS = "user_wave_exposure wave_query_coverage wave_workload wave_order_conflicts dependency_adjusted_waves"


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_edge_cases(spark, messy, name):
    assert run_reference_sql(
        messy, load_sql_definition(name)
    ), "the odd rows should give every job something to return"
    assert_matches_sql(JOBS[name](spark, messy), messy, load_sql_definition(name))


@pytest.mark.parametrize(
    "name", ["model_usage_metrics", "load_access_export", "usage_from_query_text"]
)
def test_job_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_sql(JOBS[name](spark, sample), sample, load_sql_definition(name))


@pytest.mark.parametrize(
    "name", [*REPORTS, "validate_deployment", "plan_key_check", "export_migration_plan"]
)
def test_reports_read_only_deployed_tables(spark, sample, deployed, name):
    assert_matches_sql(
        JOBS[name](spark, "/no/such/folder", target=deployed),
        sample,
        load_sql_definition(name),
    )


@pytest.mark.parametrize("name", WAVE_JOBS.split())
def test_wave_jobs_prefer_deployed_plan_over_passed_settings(
    spark, sample, deployed, name
):
    result_df = getattr(sequencing, name)(
        spark, sample, DEFAULT_SETTINGS.but(lookback_days=1), deployed
    )
    assert_matches_sql(result_df, sample, load_sql_definition(name))
