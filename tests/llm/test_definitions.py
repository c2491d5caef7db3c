"""Tests for the sketch-based jobs against brute-force reference SQL on the sample tables."""

import pytest

from tests.comparing import assert_matches_sql, run_reference_sql
from waveplan.llm import definitions, jobs


@pytest.mark.parametrize(
    ("job", "sql", "flag"),
    [
        (
            jobs.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION_SQL,
            "contaminated",
        ),
        (jobs.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL, "kept"),
    ],
    ids=["contamination", "near duplicates"],
)
def test_job_matches_reference_sql(spark, sample, job, sql, flag):
    assert run_reference_sql(sample, f"SELECT count(DISTINCT {flag}) FROM ({sql})") == [
        (2,)
    ]
    assert_matches_sql(job(spark, sample), sample, sql)
