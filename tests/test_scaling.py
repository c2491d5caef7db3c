"""Tests for physical query plans and the helpers that mitigate data skew."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.warehouse import (
    NOW,
    access_row,
    make_df,
    messy_tables,
    query_row,
    write_tables,
)
from waveplan.operators import graph, history, prefilter, skew, usage
from waveplan.operators.access import with_query_date
from waveplan.operators.metrics import select_window_metrics
from waveplan.plans import (
    figures,
    maintenance,
    measures,
    questions,
    reports,
    sequencing,
    steps,
    streams,
)
from waveplan.plans.definitions import load_sql_definition
from waveplan.plans.inputs import (
    DEFAULT_SETTINGS,
    PLAN_SOURCE_TABLES,
    compute_metrics_from_logs,
    read_accesses,
)
from waveplan.settings import SideBySide
from waveplan.sources.tables import QUERY_HISTORY, read_table
from waveplan.streaming import log_join

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(conf, capsys):
    conf(LARGE_DATA_CONF)

    def explain_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def test_metrics_plan_uses_pushdown_and_avoids_expensive_operators(
    spark, messy, plan_of
):
    plan = plan_of(compute_metrics_from_logs(spark, messy, DEFAULT_SETTINGS))
    assert "GreaterThanOrEqual(query_start_time,2024-01-02T12:00)" in plan
    assert not re.search("query_text|loaded_at|referencing_schema", plan)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


def test_prunes_partitions_before_lookback_window(spark, tmp_path):
    log_path = tmp_path / "access_history.parquet"
    rows = [
        access_row("old", "D.S.T", start=datetime(2023, 5, 1)),
        access_row("edge", "D.S.T", start=DEFAULT_SETTINGS.window_start),
    ]
    with_query_date(make_df(spark, "access_history", rows)).write.partitionBy(
        "query_date"
    ).parquet(str(log_path))
    assert streams.stream_last_use(
        spark, str(tmp_path)
    ).first().first_used_at == datetime(2023, 5, 1)

    for file in log_path.glob("query_date=2023-05-01/*.parquet"):
        file.write_bytes(b"deliberately corrupted for the test")
    assert collect_rows(
        measures.object_access(spark, str(tmp_path)).select("query_id")
    ) == [("edge",)]
    assert collect_rows(
        steps.filter_lookback(spark, str(tmp_path)).select("query_id")
    ) == [("edge",)]


@pytest.mark.parametrize("band_bits", [0, 7])
def test_banded_percentile_matches_reference_sql(spark, messy, monkeypatch, band_bits):
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    monkeypatch.setattr(usage, "BAND_BITS", band_bits)
    assert_matches_sql(
        compute_metrics_from_logs(spark, messy, DEFAULT_SETTINGS),
        messy,
        load_sql_definition("model_usage_metrics"),
    )


@pytest.mark.parametrize(("share", "band_bits"), [(0, 0), (0, 7), (0.5, 7)])
def test_large_log_metrics_are_independent_of_hot_key_threshold(
    spark, messy, conf, monkeypatch, share, band_bits
):
    conf(LARGE_DATA_CONF)
    key_counts = sorted(
        count
        for _, count in read_accesses(spark, messy, DEFAULT_SETTINGS)
        .groupBy("object_path")
        .count()
        .collect()
    )
    monkeypatch.setattr(
        skew, "ROWS_PER_SALT", [1, *key_counts][int(share * len(key_counts))]
    )
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    monkeypatch.setattr(usage, "BAND_BITS", band_bits)
    assert_matches_sql(
        compute_metrics_from_logs(spark, messy, DEFAULT_SETTINGS),
        messy,
        load_sql_definition("model_usage_metrics"),
    )


def test_large_log_is_shuffled_once_by_query_and_once_by_object(
    spark, messy, monkeypatch, plan_of
):
    captured_dfs = []
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    monkeypatch.setattr(
        usage, "write_and_reread", lambda df: captured_dfs.append(df) or df
    )
    object_count = measures.query_metrics(spark, messy).count()
    [subtotals_df] = captured_dfs
    access_shuffles, cost_shuffles = 2, 1
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(subtotals_df)))
        == access_shuffles + cost_shuffles
    )
    assert subtotals_df.count() == object_count


def test_multi_lookback_plans_share_query_and_object_shuffles(
    spark, messy, monkeypatch, plan_of
):
    captured_dfs = []
    original_write_and_reread = usage.write_and_reread
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    monkeypatch.setattr(
        usage,
        "write_and_reread",
        lambda df: captured_dfs.append(df) or original_write_and_reread(df),
    )
    assert_matches_sql(
        questions.deployed_plan_answers(spark, messy),
        messy,
        load_sql_definition("deployed_plan_answers"),
    )
    [subtotals_df] = captured_dfs
    access_shuffles, cost_shuffles = 2, 1
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(subtotals_df)))
        == access_shuffles + cost_shuffles
    )


@pytest.mark.parametrize(
    ("large_from", "percentile", "lookbacks", "changes"),
    [
        (usage.BANDS_FROM_BYTES, True, (180, 90), {}),
        (0, True, (90, None, 90), {"count_unknown_users": True}),
        (0, False, (0, 180), {"list_limit": 20, "databases": ("PROD_DB", "D")}),
    ],
)
def test_multi_lookback_metrics_match_single_lookback_metrics(
    spark, tmp_path, monkeypatch, large_from, percentile, lookbacks, changes
):
    tables = messy_tables()
    settings = DEFAULT_SETTINGS.but(**changes)
    boundary_rows = [
        access_row(query_id, "D.S.EDGE", user=user, start=NOW - timedelta(days=days))
        for query_id in ("astride", "D.S.EDGE", None)
        for user, days in [
            ("ANA", 90),
            ("ANA", 91),
            ("BO", 91),
            ("BO", 91),
            (None, 1),
            ("CY", 181),
        ]
    ]
    extra_rows = {
        "access_history": boundary_rows,
        "query_history": [query_row("astride", 7, status="FAIL")] * 2
        + [query_row("D.S.EDGE")],
    }
    source = write_tables(
        tmp_path,
        **{name: rows + extra_rows.get(name, []) for name, rows in tables.items()},
    )
    expected_per_lookback = [
        collect_rows(
            compute_metrics_from_logs(
                spark, source, settings.but(lookback_days=days), percentile
            )
        )
        for days in lookbacks
    ]

    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", large_from)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    combined_df = compute_metrics_from_logs(
        spark, source, SideBySide.of(settings, lookbacks), percentile
    )
    for window_index, expected in enumerate(expected_per_lookback):
        assert_same_rows(
            collect_rows(select_window_metrics(combined_df, window_index)), expected
        )


def test_multi_lookback_plans_are_deployed_even_if_empty(spark, tmp_path):
    for name, rows in {
        "none": [],
        "old": [access_row("q", "D.S.T", start=NOW - timedelta(days=100))],
    }.items():
        source = write_tables(tmp_path / name, access_history=rows)
        assert_matches_sql(
            questions.deployed_plan_answers(spark, source),
            source,
            load_sql_definition("deployed_plan_answers"),
        )


def test_only_high_frequency_keys_are_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(1_000).selectExpr(
        "CASE WHEN id < 400 THEN 0 WHEN id >= 800 THEN id END AS key"
    )
    assert set(collect_rows(df.where(skew.is_in_hot_bucket(df, "key")))) == {
        (0,),
        (None,),
    }
    assert df.where(skew.is_in_hot_bucket(df.distinct(), "key")).isEmpty()


def test_single_pass_finds_separate_hot_buckets_per_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(1_000).selectExpr(
        "CASE WHEN id < 60 THEN 0 WHEN id >= 200 THEN id END AS key", "id"
    )
    key_buckets, weighted_key_buckets, id_buckets = skew.find_hot_buckets(
        df, ("key", 1), ("key", 2), ("id", 1)
    )
    assert set(
        collect_rows(
            df.where(skew.is_in_hot_bucket(df, "key", key_buckets)).select("key")
        )
    ) == {(None,)}
    assert set(
        collect_rows(
            df.where(skew.is_in_hot_bucket(df, "key", weighted_key_buckets)).select(
                "key"
            )
        )
    ) == {(0,), (None,)}
    assert id_buckets == [] and skew.find_hot_buckets(
        df.limit(0), ("key", 1), ("id", 1)
    ) == [[], []]


def test_detects_hot_queries_and_hot_objects_in_single_scan(spark, messy, monkeypatch):
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    accesses_df = read_accesses(spark, messy, DEFAULT_SETTINGS)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    collect_rows(
        usage.query_metrics(
            accesses_df.where(count_rows_udf()), read_table(spark, messy, QUERY_HISTORY)
        )
    )
    hot_key_scan_rows = cost_scan_rows = user_scan_rows = accesses_df.count()
    assert rows_read.value == hot_key_scan_rows + cost_scan_rows + user_scan_rows


def test_upsert_from_large_skewed_log_matches_reference_sql(spark, messy, monkeypatch):
    monkeypatch.setattr(usage, "BANDS_FROM_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    assert_matches_sql(
        maintenance.upsert_query_metrics(spark, messy),
        messy,
        load_sql_definition("upsert_query_metrics"),
    )


def test_historical_scores_shuffle_accesses_once_without_per_run_columns(
    spark, messy, plan_of
):
    def get_shuffle_column_counts(weeks):
        tables = (read_table(spark, messy, table) for table in PLAN_SOURCE_TABLES)
        plan = plan_of(
            history.compute_historical_scores(
                *tables, DEFAULT_SETTINGS, history.get_weekly_run_times(NOW, weeks)
            )
        )
        exchanges = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan)
        return [
            column_count
            for column_count, columns in exchanges
            if "query_id" in columns and "object_path" in columns
        ]

    [column_count] = get_shuffle_column_counts(14)
    assert get_shuffle_column_counts(2) == [column_count]


@pytest.mark.parametrize("rows_per_salt", [3, skew.ROWS_PER_SALT])
def test_query_counts_once_per_run_that_includes_any_of_its_rows(
    spark, tmp_path, monkeypatch, store, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    # Each pair is (days since the query started, days since the row was loaded).
    row_ages = {
        "GAP": [(170, 170), (10, 10)],
        "NESTED": [(85, 85), (140, 70), (110, 40), (110, 40)],
        "OVERLAP": [(150, 150), (120, 120), (120, 50), (40, 40)],
        "UNSEEN": [(170, 10)],
    }
    accesses = [
        access_row(
            query_id,
            f"D.S.{name}",
            start=NOW - timedelta(days_since_start),
            loaded_at=NOW - timedelta(days_since_load),
        )
        for name, ages in row_ages.items()
        for days_since_start, days_since_load in ages
        for query_id in ("failed", f"D.S.{name}", None)
    ]
    accesses += [
        access_row("unloaded", "D.S.GAP", loaded_at=None),
        access_row("untimed", "D.S.GAP", start=None, loaded_at=NOW),
    ]
    failed_queries = [
        query_row("failed", status="FAIL", loaded_at=NOW - timedelta(45))
    ] * 2
    source = write_tables(
        tmp_path / "in", access_history=accesses, query_history=failed_queries
    )
    for job in (maintenance.weekly_plan_history, maintenance.wave_changes):
        assert_matches_sql(
            job(spark, source, target=store), source, load_sql_definition(job.__name__)
        )

    run_times = history.get_weekly_run_times(
        maintenance.WEEKLY_RUN_SETTINGS.run_time, 14
    )
    tables = (read_table(spark, source, table) for table in PLAN_SOURCE_TABLES)
    unordered_runs_df = history.compute_historical_scores(
        *tables, DEFAULT_SETTINGS, run_times[::2] + run_times[1::2]
    )
    assert_matches_sql(
        unordered_runs_df, source, load_sql_definition("weekly_plan_history")
    )


def test_historical_scores_truncate_user_last_use_to_date(spark, messy, plan_of):
    tables = (read_table(spark, messy, table) for table in PLAN_SOURCE_TABLES)
    run_times = history.get_weekly_run_times(
        maintenance.WEEKLY_RUN_SETTINGS.run_time, 14
    )
    scores_df = history.compute_historical_scores(*tables, DEFAULT_SETTINGS, run_times)
    plan = plan_of(scores_df)
    assert (
        re.search(r"cast\(query_start_time#\d+ as date\)", plan)
        and "THEN query_start_time" not in plan
    )
    assert_matches_sql(scores_df, messy, load_sql_definition("weekly_plan_history"))


def test_hot_query_spanning_many_weeks_is_joined_as_one_row_per_object(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(
        history,
        "join_costs",
        lambda *args: captured_dfs.append(args[0]) or usage.join_costs(*args),
    )
    accesses = [
        access_row("stuck", "D.S.A", "D.S.B", start=NOW - timedelta(days))
        for days in range(100)
    ]
    source = write_tables(
        tmp_path, access_history=[*accesses, access_row("other", "D.S.A")]
    )
    assert_matches_sql(
        maintenance.wave_changes(spark, source),
        source,
        load_sql_definition("wave_changes"),
    )
    assert [df.count() for df in captured_dfs] == [2]


def test_empty_logs_have_no_wave_changes(spark, tmp_path):
    assert maintenance.wave_changes(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (2**19, 2_020)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, conf, words, most
):
    conf({"spark.waveplan.filterWords": str(words)})
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS key", "id AS filter_word")
    keys_df = spark.range(0, 20_000, 10).selectExpr(
        "int(id) AS key", "'found' AS value"
    )
    assert 2_000 <= prefilter.apply_bloom_filter(df, keys_df, "key").count() <= most
    assert prefilter.bloom_semi_join(df, keys_df, "key").count() == 2_000
    assert_same_rows(
        collect_rows(prefilter.sparse_left_join(df, keys_df, "key")),
        collect_rows(df.join(keys_df, "key", "left")),
    )


def test_row_index_and_group_aggregates_match_window_functions(
    spark, conf, monkeypatch
):
    conf(LARGE_DATA_CONF)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(3000).selectExpr("if(id % 3 > 0, 0, id % 400) AS key", "id")
    expected_index_df = df.selectExpr("*", "row_number() OVER (ORDER BY key, id) - 1")
    assert_same_rows(
        collect_rows(skew.with_row_index(df, "key", "id")),
        collect_rows(expected_index_df),
    )
    expected_aggregates_df = df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "sum(id) OVER (PARTITION BY key)"
    )
    assert_same_rows(
        collect_rows(skew.with_group_aggregates(df, "key", F.sum("id").alias("sum"))),
        collect_rows(expected_aggregates_df),
    )


def test_unused_metrics_are_pruned_from_query_plan(spark, messy, plan_of):
    assert not re.search(
        "collect_list|Window|bytes_scanned",
        plan_of(questions.migrate_first(spark, messy)),
    )
    assert "query_history" not in plan_of(figures.migration_wave(spark, messy))


def test_top_n_report_avoids_global_sort(spark, sample, deployed, plan_of):
    plan = plan_of(reports.top_priority_models(spark, sample, target=deployed))
    assert (
        "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
        and "users_list" not in plan
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, conf, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    conf(LARGE_DATA_CONF)
    df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id % 101) AS key", "id")
    lookup_df = (
        df.where("key < 100")
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.max("id").alias("value"))
    )
    joined_df = skew.salted_join(
        df, lookup_df.drop("rows"), "key", skew.find_hot_keys(lookup_df, "key", "rows")
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df.drop("rows"), "key"))
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


@pytest.mark.parametrize("name", ["user_wave_exposure", "wave_query_coverage"])
def test_schedule_too_large_to_broadcast_matches_reference_sql(
    spark, messy, conf, monkeypatch, name
):
    conf(LARGE_DATA_CONF)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    assert_matches_sql(
        getattr(sequencing, name)(spark, messy), messy, load_sql_definition(name)
    )


def test_aqe_splits_skewed_join_with_prepared_aggregate(spark, conf, plan_of):
    threshold_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    conf({f"spark.sql.adaptive.{key}": "4k" for key in threshold_keys})
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = df.join(skew.prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(collect_rows(joined_df)) == 50_000
    assert "skew=true" in plan_of(joined_df)


def rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("ends", [graph.ENDPOINT_COLUMNS, graph.ENDPOINT_COLUMNS[::-1]])
def test_label_endpoints_distributes_hub_edges_across_partitions(
    spark, conf, monkeypatch, ends
):
    conf(LARGE_DATA_CONF)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    edges_df = spark.range(1, 9_001).selectExpr("0L", "id").toDF(*ends)
    labels_df = spark.range(9_001).selectExpr("id AS node", "-id AS label")
    partition_sizes = rows_per_partition(
        graph.label_endpoints(
            edges_df, labels_df, "label", hubs=graph.find_hubs(edges_df, 9_000)
        )
    )
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 3_000


def test_outcome_join_distributes_hot_query_id_across_partitions(
    spark, conf, monkeypatch
):
    conf(LARGE_DATA_CONF)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    loaded_at_expr = "TIMESTAMP_NTZ '2024-03-01' AS loaded_at"
    accesses_df = spark.range(9_000).selectExpr(
        "id AS object_path", "if(id < 8000, 'q', NULL) AS query_id", loaded_at_expr
    )
    queries_df = spark.range(2).selectExpr(
        "'q' AS query_id",
        loaded_at_expr,
        *(f"1 AS {name}" for name in log_join.OUTCOME_COLUMNS),
    )
    joined_df = log_join.join_query_outcomes(
        accesses_df, queries_df, timedelta(hours=3)
    )
    partition_sizes = rows_per_partition(joined_df)
    assert (sum(partition_sizes), joined_df.where("matched").count()) == (
        9_000,
        8_000,
    ) and max(partition_sizes) < 3_000


def test_with_lag_matches_window_lag_when_hot_key_spans_partitions(spark, conf):
    conf(LARGE_DATA_CONF)
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, 0, id % 400) AS key", "id % 7 AS day", "id"
    )
    expected_df = df.withColumn(
        "previous", F.lag("id").over(Window.partitionBy("key").orderBy("day", "id"))
    )
    assert_same_rows(
        collect_rows(skew.with_lag(df, ["key"], ["day", "id"], "id")),
        collect_rows(expected_df),
    )


def test_with_rank_matches_window_rank(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, 15.4, (id % 900 - 50) * 1.01D) AS score"
    )
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    )
    assert_same_rows(
        collect_rows(skew.with_rank(df, ["key"], "score", "place")),
        collect_rows(expected_df),
    )
