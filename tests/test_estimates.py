"""Test approximate metrics against exact values and backtest the idle forecast."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows, run_reference_sql
from tests.warehouse import access_row, append_file, make_df, query_row, write_tables
from waveplan.functions.times import moment
from waveplan.operators import idleness, sketches
from waveplan.operators.access import extract_accesses
from waveplan.plans import estimates
from waveplan.plans.definitions import load_sql_definition
from waveplan.plans.inputs import DEFAULT_SETTINGS, read_accesses

OBJECT_COLUMNS_SQL = "database_name, schema_name, object_name, object_type"
DISTINCT_COUNTS_SQL = "count(DISTINCT query_id), count(DISTINCT user_name)"
CUTOFF = datetime(2024, 3, 2)


def assert_close_counts(actual, expected):
    """Assert that rows match, allowing a tolerance on the last two columns, which are estimates."""
    estimates_by_key = {row[:-2]: row[-2:] for row in actual}
    assert len(actual) == len(expected)
    for row in expected:
        assert estimates_by_key[row[:-2]] == pytest.approx(row[-2:], rel=0.05, abs=0.5)


def assert_near_p95(count, estimate, sorted_values):
    assert count == len(sorted_values)
    if sorted_values:
        assert (
            sorted_values[max(int(0.94 * count), 1) - 1]
            <= estimate
            <= sorted_values[math.ceil(0.96 * count) - 1]
        )
    else:
        assert estimate is None


def test_approx_usage_counts_on_edge_cases(spark, messy):
    exact_sql = f"""SELECT {OBJECT_COLUMNS_SQL}, count(*), max(query_start_time), {DISTINCT_COUNTS_SQL}
        FROM ({load_sql_definition("object_access")}) GROUP BY ALL"""
    assert_close_counts(
        collect_rows(estimates.approx_usage_counts(spark, messy)),
        run_reference_sql(messy, exact_sql),
    )


def test_approx_lookback_usage_on_edge_cases(spark, messy):
    exact_sql = f"""SELECT days, {OBJECT_COLUMNS_SQL}, count(*), count(DISTINCT query_start_time::DATE), {DISTINCT_COUNTS_SQL}
        FROM ({load_sql_definition("all_time_entries")}), (VALUES (30), (90), (180)) lookbacks(days)
        WHERE query_start_time >= DATE '2024-04-01' - days GROUP BY ALL"""
    assert_close_counts(
        collect_rows(estimates.approx_lookback_usage(spark, messy)),
        run_reference_sql(messy, exact_sql),
    )


def test_stored_sketches_are_reused_and_updated_incrementally_by_day(
    spark, tmp_path, store
):
    rows = [access_row("q1", "D.S.T", start=CUTOFF), access_row("q2", "D.S.T")]
    source = write_tables(tmp_path / "in", access_history=rows)

    def get_access_counts(source, **kwargs):
        usage_df = estimates.approx_lookback_usage(
            spark, source, target=store, **kwargs
        )
        return dict(collect_rows(usage_df.select("lookback_days", "accesses")))

    assert get_access_counts(source, lookbacks=[7]) == {7: 1}
    assert get_access_counts("/no/such/folder", lookbacks=[45]) == {45: 2}
    earlier_partition = store.parts(estimates.DAILY_SKETCHES_TABLE)["2024-03-02"]
    append_file(source, "access_history", [access_row("q3", "D.S.T")])
    assert get_access_counts(
        source, lookbacks=[7, 45], update_from=datetime(2024, 3, 31, 18)
    ) == {7: 2, 45: 3}
    assert earlier_partition in store.parts(estimates.DAILY_SKETCHES_TABLE).values()


def test_approx_p95_on_edge_cases(spark, messy):
    exact_sql = f"SELECT {OBJECT_COLUMNS_SQL}, list(total_elapsed_time) FROM ({load_sql_definition('paired_rows')}) GROUP BY ALL"
    timings = {
        row[:4]: sorted(ms for ms in row[4] if ms is not None)
        for row in run_reference_sql(messy, exact_sql)
    }
    actual = collect_rows(estimates.approx_p95_execution_time(spark, messy))
    assert sorted(row[:4] for row in actual) == sorted(timings)
    for row in actual:
        assert_near_p95(*row[4:], timings[row[:4]])


def test_sketches_stay_small_and_accurate_for_hot_key(spark):
    hot_key_df = spark.range(400_000).selectExpr(
        "'D.S.T' AS object_path",
        "'Table' AS object_type",
        "string(id % 300000) AS query_id",
        "string(id % 50021) AS user_name",
        "timestampadd(DAY, -(id % 10), TIMESTAMP_NTZ '2024-04-01') AS query_start_time",
    )
    sketches_df = sketches.build_daily_sketches(hot_key_df)
    assert (
        max(
            len(value)
            for row in sketches_df.collect()
            for value in row
            if isinstance(value, bytes)
        )
        < 10_000
    )
    usage_df = sketches.estimate_lookback_usage(sketches_df, date(2024, 4, 1), [30])
    assert_close_counts(
        collect_rows(usage_df), [(30, "D.S.T", "Table", 400_000, 10, 300_000, 50_021)]
    )

    timings_df = spark.range(300_000).selectExpr(
        "string(id) AS query_id", "id AS total_elapsed_time"
    )
    query_log_df = make_df(spark, "query_history", []).unionByName(
        timings_df, allowMissingColumns=True
    )
    [(*_, count, estimate)] = collect_rows(
        sketches.estimate_p95(hot_key_df, query_log_df)
    )
    assert_near_p95(count, estimate, sorted(i % 300_000 for i in range(400_000)))


def test_p95_weights_duplicate_join_keys_without_row_explosion(spark):
    copy_index = F.explode(
        F.sequence(
            F.lit(1), F.when(F.col("query_id") == "fast", 200_001).otherwise(30_000)
        )
    )
    access_log_df = make_df(
        spark,
        "access_history",
        [access_row("fast", "D.S.T"), access_row("slow", "D.S.T")],
    ).withColumn("n", copy_index)
    query_log_df = make_df(
        spark, "query_history", [query_row("fast", 5), query_row("slow", 900)]
    ).withColumn("n", copy_index)
    actual = collect_rows(
        sketches.estimate_p95(
            extract_accesses(access_log_df, DEFAULT_SETTINGS), query_log_df
        )
    )
    assert actual == [("D.S.T", "Table", 200_001**2 + 30_000**2, 5.0)]


def test_forecast_ranks_idle_objects_above_active_objects(spark, sample):
    actual = collect_rows(estimates.predict_idle_models(spark, sample))
    before_cutoff = f"query_start_time >= TIMESTAMP '{CUTOFF}' - INTERVAL 90 DAY AND query_start_time < '{CUTOFF}'"
    after_cutoff = f"query_start_time >= '{CUTOFF}' AND query_start_time < TIMESTAMP '{CUTOFF}' + INTERVAL 30 DAY"
    exact_sql = f"""SELECT {OBJECT_COLUMNS_SQL}, count(DISTINCT query_id) FILTER ({before_cutoff}), NOT bool_or({after_cutoff})
        FROM ({load_sql_definition("all_time_entries")}) GROUP BY ALL HAVING bool_or({before_cutoff})"""
    assert sorted(row[:-1] for row in actual) == sorted(
        run_reference_sql(sample, exact_sql)
    )

    idle_probs, active_probs = (
        sorted(row[-1] for row in actual if row[-2] == is_idle)
        for is_idle in (True, False)
    )
    concordant_pairs = (
        sum(
            bisect_left(active_probs, prob) + bisect_right(active_probs, prob)
            for prob in idle_probs
        )
        / 2
    )
    assert concordant_pairs / (len(idle_probs) * len(active_probs)) >= 0.8
    assert 0 <= min(idle_probs + active_probs) and max(idle_probs + active_probs) <= 1


def test_forecast_does_not_leak_data_after_cutoff(spark, messy):
    accesses_df = read_accesses(spark, messy, DEFAULT_SETTINGS.but(lookback_days=None))
    with_future, without_future = (
        {
            row[:2]: row[-1]
            for row in collect_rows(idleness.predict_idle(df, CUTOFF, 30))
        }
        for df in (
            accesses_df,
            accesses_df.where(F.col("query_start_time") < moment(CUTOFF)),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_forecast_probability_is_one_half_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path,
        access_history=[
            access_row(None, "D.S.T", start=CUTOFF - timedelta(microseconds=1))
        ],
    )
    assert collect_rows(estimates.predict_idle_models(spark, source)) == [
        ("D", "S", "T", "Table", 0, True, 0.5)
    ]
