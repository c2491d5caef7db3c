"""Tests for metrics, criticality scores and wave assignment against hand-computed examples."""

import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.warehouse import NOW, access_row, edge_row, make_df, query_row
from waveplan import Settings, WaveRules, Weights
from waveplan.functions.numbers import rounded_ratio_sql
from waveplan.functions.scoring import criticality_score, wave_sql
from waveplan.operators import lists, planning, usage
from waveplan.operators.access import extract_accesses
from waveplan.operators.checks import check_key_uniqueness
from waveplan.operators.metrics import model_metrics

SETTINGS = Settings(run_time=NOW)


def compute_metrics(spark, accesses, queries=(), edges=(), settings=SETTINGS):
    return model_metrics(
        extract_accesses(make_df(spark, "access_history", accesses), settings),
        make_df(spark, "query_history", list(queries)),
        make_df(spark, "object_dependencies", list(edges)),
        settings,
    )


def test_computes_expected_metrics_for_small_warehouse(spark):
    accesses = [
        access_row(
            "q1",
            "D.CORE.ORDERS",
            ("View", "D.CORE.v_sales"),
            user="ALICE",
            start=datetime(2024, 3, 31, 23, 59),
        ),
        access_row(
            "q2",
            "D.CORE.ORDERS",
            "D.CORE.ORDERS",
            user="BOB",
            start=datetime(2024, 3, 15, 8),
        ),
        access_row("q3", "D.CORE.ORDERS", user="ALICE", start=datetime(2024, 3, 1)),
        access_row(
            "q4",
            ("Materialized View", "D.RAW.EDGE"),
            user="CAROL",
            start=datetime(2024, 1, 2, 12),
        ),
        access_row("q5", "D.RAW.OLD", user="CAROL", start=datetime(2024, 1, 1, 12)),
        access_row("q6", "D.CORE.ORDERS", user="SYSADMIN"),
        access_row(None, "D.CORE.NO_ID"),
    ]
    queries = [
        query_row("q1", 100, 1000, 10),
        query_row("q2", 400, 4000, 41, "FAIL"),
        query_row("q5", 50, 500, 5, None),
    ]
    edges = [
        edge_row("D.CORE.ORDERS", "D.CORE.V_SALES"),
        edge_row("D.CORE.ORDERS", "D.MART.V_SALES"),
        edge_row("D.CORE.ORDERS", "D.MART.T_COPY", "TABLE"),
        edge_row("D.CORE.ORDERS", "D.MART.MV_DAY", "MATERIALIZED VIEW"),
        edge_row("D.CORE.V_SALES", "D.MART.V_TOP"),
        edge_row("D.CORE.UNUSED", "D.MART.V_X"),
    ]
    settings = SETTINGS.but(lookback_days=180)
    metrics_df = compute_metrics(spark, accesses, queries, edges, settings).withColumn(
        "wave", F.expr(wave_sql(settings.waves))
    )
    expected = {
        "model_name": ["EDGE", "OLD", "ORDERS", "v_sales"],
        "total_queries_90d": [1, 1, 3, 1],
        "distinct_users_90d": [1, 1, 2, 1],
        "users_list": ["CAROL", "CAROL", "ALICE, BOB", "ALICE"],
        "days_since_last_use": [90, 91, 1, 1],
        "avg_execution_time_ms": [None, 50.0, 300.0, 100.0],
        "p95_execution_time_ms": [None, 50.0, 400.0, 100.0],
        "avg_bytes_scanned": [None, 500, 3000, 1000],
        "avg_rows_returned": [None, 5, 31, 10],
        "error_rate": [0.0, 0.0, 0.5, 0.0],
        "downstream_object_count": [0, 0, 3, 1],
        "downstream_view_count": [0, 0, 1, 1],
        "downstream_table_count": [0, 0, 1, 0],
        "downstream_objects_list": [None, None, "MV_DAY, T_COPY, V_SALES", "V_TOP"],
        "criticality_score": [15.4, 15.4, 101.2, 35.4],
        "wave": ["Wave 3", "DEPRECATE", "Wave 3", "Wave 3"],
    }
    assert (
        metrics_df.orderBy("model_name").select(*expected).toArrow().to_pydict()
        == expected
    )


def test_case_variants_and_object_types_produce_separate_rows(spark):
    accesses = [access_row("q", "D.S.T", "D.S.U", ("View", "D.S.U"))]
    plan_df = planning.build_plan(
        compute_metrics(
            spark,
            accesses,
            edges=[edge_row("D.S.T", "D.S.A"), edge_row("D.S.t", "D.S.B")],
        ),
        SETTINGS,
    )
    assert collect_rows(check_key_uniqueness(plan_df)) == [(4, 2, 2)]


def test_duplicates_in_both_logs_are_weighted_without_join_explosion(spark):
    copies = F.explode(
        F.sequence(F.lit(1), F.when(F.col("query_id") == "stuck", 300_000).otherwise(1))
    )
    access_log_df = make_df(
        spark,
        "access_history",
        [access_row("stuck", "D.S.T"), access_row("other", "D.S.T")],
    )
    queries_df = make_df(
        spark,
        "query_history",
        [
            query_row("stuck", 10, 2**62, status="FAIL"),
            query_row("other", 10**9, 2**62),
        ],
    )
    metrics_df = usage.query_metrics(
        extract_accesses(access_log_df.withColumn("n", copies), SETTINGS),
        queries_df.withColumn("n", copies),
    )
    columns = [
        "total_queries_90d",
        "avg_execution_time_ms",
        "p95_execution_time_ms",
        "avg_bytes_scanned",
        "error_rate",
    ]
    assert collect_rows(metrics_df.select(*columns)) == [(2, 10.01, 10.0, 2**62, 1.0)]


def test_query_id_equal_to_object_path_does_not_match_null_ids(spark):
    metrics_df = compute_metrics(
        spark,
        [access_row(None, "D.S.T"), access_row("q", "D.S.T")],
        [query_row("D.S.T", 500)],
    )
    assert collect_rows(metrics_df.select("avg_execution_time_ms")) == [(None,)]


def test_p95_is_exact(spark):
    rng = random.Random(3)
    timings = {
        "known": [100, 100, 300, 1000],
        "tie": [1] * 23 + [0] * 17,
        "extremes": [-(2**63), 2**63 - 1],
    }
    for size in (*range(1, 45), 200, 1001):
        timings[f"n{size}"] = [
            rng.randrange(-2, rng.choice([3, 5000, 10**12])) for _ in range(size)
        ]
    executions = [
        (f"{name}-{n}", name, ms)
        for name, values in timings.items()
        for n, ms in enumerate([*values, None])
    ]
    metrics_df = compute_metrics(
        spark,
        [access_row(query_id, f"D.S.{name}") for query_id, name, _ in executions],
        [query_row(query_id, elapsed) for query_id, _, elapsed in executions],
    )

    def p95(values):
        sorted_values = sorted(values) + [0]
        lower_index, fraction = divmod(Fraction(95, 100) * (len(values) - 1), 1)
        return float(
            sorted_values[lower_index] * (1 - fraction)
            + sorted_values[lower_index + 1] * fraction
        )

    actual = dict(
        collect_rows(metrics_df.select("model_name", "p95_execution_time_ms"))
    )
    assert actual["known"] == 895.0
    assert actual == pytest.approx(
        {name: p95(values) for name, values in timings.items()}, rel=1e-15
    )


def test_ratios_round_half_away_from_zero(spark):
    cases = {
        (23, 40, 2): 0.58,
        (-23, 40, 2): -0.58,
        (5, 2, 0): 3,
        (1, 20000, 4): 0.0001,
    }
    cases |= {(1, 3, 2): 0.33, (1, 0, 2): None}
    ratios = (
        rounded_ratio_sql(str(total), str(count), scale)
        for total, count, scale in cases
    )
    assert tuple(spark.range(1).selectExpr(*ratios).first()) == tuple(cases.values())


def test_wave_thresholds_are_exclusive_and_configurable(spark):
    models_df = spark.sql(
        """SELECT * FROM VALUES (91, 500, 0), (90, 101, 3), (0, 101, 4), (0, 100, 0), (0, 21, 9), (0, 20, 0)
        AS models(days_since_last_use, total_queries_90d, downstream_object_count)"""
    )
    default_waves, lenient_waves = zip(
        *models_df.selectExpr(
            wave_sql(WaveRules()), wave_sql(WaveRules(120, 50, 4, 10))
        ).collect()
    )
    assert default_waves == (
        "DEPRECATE",
        "Wave 1",
        "Wave 2",
        "Wave 2",
        "Wave 2",
        "Wave 3",
    )
    assert lenient_waves == ("Wave 1", "Wave 1", "Wave 1", "Wave 1", "Wave 2", "Wave 2")


def test_error_penalty_applies_above_five_percent(spark):
    models_df = spark.sql(
        """SELECT * FROM VALUES (10, 2, 1, 0.05D), (10, 2, 1, 0.0501D)
        AS models(total_queries_90d, distinct_users_90d, downstream_object_count, error_rate)"""
    )
    scores_df = models_df.select(
        criticality_score(Weights()), criticality_score(Weights(0.0005, 0, 1, 2))
    )
    assert [tuple(row) for row in scores_df.collect()] == [(54.0, 1.01), (64.0, 3.01)]


@pytest.mark.parametrize("limit", [0, 1, 7, 90, 100_000])
def test_truncated_list_is_prefix_of_full_list(spark, monkeypatch, limit):
    monkeypatch.setattr(lists, "SHARDS", 3)
    names = ["", "𝒜", "\uffff", "a, b", *(f"u{i}" for i in range(300))]
    members_df = spark.range(1).select(
        "id", F.explode(F.lit(names)).alias("name"), F.lit(1).alias("members")
    )
    truncated_df = lists.aggregate_member_list(
        members_df, ["id"], "name", {"members": F.sum}, limit
    )
    assert collect_rows(truncated_df) == [
        (0, ", ".join(sorted(names))[:limit], len(names))
    ]


def test_apportioned_costs_sum_to_query_totals(spark):
    accesses = [
        access_row("q1", "D.S.A", "D.S.B", "D.S.B"),
        access_row("q1", "D.S.C"),
        access_row("q2", "D.S.A"),
        access_row("q3", "D.S.X"),
    ]
    queries_df = make_df(
        spark,
        "query_history",
        [query_row("q1", 90, None)] * 2 + [query_row("q2", 5, 7)],
    )
    costs_df = usage.apportion_costs(
        extract_accesses(make_df(spark, "access_history", accesses), SETTINGS),
        queries_df,
    )
    expected = [("D.S.A", 2, 35, 7), ("D.S.B", 1, 30, 0), ("D.S.C", 1, 30, 0)]
    assert sorted(collect_rows(costs_df.drop("object_type"))) == expected
