"""Tests that streaming jobs match the batch result regardless of batching, arrival order and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, collect_rows
from tests.warehouse import (
    NOW,
    YESTERDAY,
    access_row,
    append_file,
    messy_tables,
    query_row,
    write_tables,
)
from waveplan import Store
from waveplan.plans import streams
from waveplan.plans.definitions import load_sql_definition
from waveplan.plans.inputs import DEFAULT_SETTINGS
from waveplan.sources import access_store
from waveplan.sources.tables import stream_table
from waveplan.streaming import last_use, log_join, promotions, usage_metrics

STREAMING_JOB_INPUTS = {
    "incremental_usage_metrics": ["access_history"],
    "stream_access_export": ["access_export"],
    "stream_join_logs": ["access_history", "query_history"],
    "stream_rolling_usage": ["access_history"],
    "stream_last_use": ["access_history"],
    "stream_wave_promotions": ["access_history"],
}
RESULT_TABLES = {
    "model_usage_metrics",
    "exported_accesses",
    "costed_accesses",
    "rolling_usage",
    "last_use",
    "promotion_alerts",
}


class CrashAfterWriteStore(Store):
    """Simulates a worst-case crash: after the result is written but before Spark commits the micro-batch."""

    def replace(self, table, *args):
        return self._stop_after(table, super().replace(table, *args))

    def replace_parts(self, table, *args):
        return self._stop_after(table, super().replace_parts(table, *args))

    def _stop_after(self, table, result):
        if table in RESULT_TABLES:
            raise ConnectionError("stopped")
        return result


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, store, name
):
    tables = dict(messy_tables())
    streamed_tables = {
        table: list(tables.pop(table)) for table in STREAMING_JOB_INPUTS[name]
    }
    source = write_tables(tmp_path / "in", **tables)
    for rows in streamed_tables.values():
        random.Random(1).shuffle(rows)
    job = getattr(streams, name)

    for table, rows in streamed_tables.items():
        append_file(source, table, rows[: len(rows) * 2 // 3])
    job(spark, source, target=store)
    for table, rows in streamed_tables.items():
        append_file(source, table, rows[len(rows) * 2 // 3 :])
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, source, target=CrashAfterWriteStore(spark, store.location))

    assert_matches_sql(
        job(spark, source, target=store), source, load_sql_definition(name)
    )


def test_accesses_expire_from_window_without_rereading_source_files(
    spark, tmp_path, store
):
    rows = [
        access_row("q1", "D.S.OLD", "D.S.T", start=NOW - timedelta(days=89)),
        access_row("q2", "D.S.T"),
    ]
    source = write_tables(tmp_path / "in", access_history=rows)

    def compute_query_counts(settings):
        metrics_df = streams.incremental_usage_metrics(spark, source, settings, store)
        return dict(collect_rows(metrics_df.select("model_name", "total_queries_90d")))

    assert compute_query_counts(DEFAULT_SETTINGS) == {"OLD": 1, "T": 2}
    for file in (tmp_path / "in" / "access_history.parquet").iterdir():
        file.write_bytes(b"deliberately corrupted for the test")
    assert compute_query_counts(
        DEFAULT_SETTINGS.but(run_time=NOW + timedelta(days=7))
    ) == {"T": 1}


def test_unmatched_access_stays_pending_as_query_log_advances(spark, tmp_path, store):
    deadline = YESTERDAY + timedelta(hours=3)
    source = write_tables(
        tmp_path / "in",
        access_history=[access_row(name, "D.S.T") for name in ("on", "past", "late")],
    )

    def ingest_queries(*queries):
        append_file(source, "query_history", list(queries))
        joined_df = streams.stream_join_logs(spark, source, target=store)
        return (
            sorted(collect_rows(joined_df.select("query_id", "matched"))),
            log_join.read_pending_accesses(store).count(),
        )

    assert ingest_queries() == ([("late", False), ("on", False), ("past", False)], 3)
    expected = [("late", False), ("on", True), ("past", False)]
    past_deadline_query = query_row(
        "past", loaded_at=deadline + timedelta(microseconds=1)
    )
    assert ingest_queries(query_row("on", loaded_at=deadline), past_deadline_query) == (
        expected,
        2,
    )
    far_future = NOW + timedelta(days=30)
    assert ingest_queries(
        query_row("wrong_clock", loaded_at=far_future), query_row("on_time")
    ) == (expected, 2)
    pending_partition = store.parts(log_join.COSTED_ACCESSES_TABLE)[
        f"{log_join.PENDING_PREFIX}{YESTERDAY.date()}"
    ]
    assert ingest_queries(query_row("other", loaded_at=far_future)) == (expected, 2)
    assert pending_partition in store.parts(log_join.COSTED_ACCESSES_TABLE).values()
    assert ingest_queries(query_row("late")) == ([("late", True), *expected[1:]], 1)


def test_small_batch_recomputes_metrics_only_for_affected_objects(
    spark, tmp_path, store, monkeypatch
):
    rows = [
        access_row("q1", "D.S.A", start=NOW - timedelta(days=9)),
        access_row("q2", "D.S.B"),
    ]
    source = write_tables(
        tmp_path / "in",
        access_history=rows,
        query_history=[query_row("q2", 5), query_row("q3", 70)],
    )
    recomputed_objects = []
    original_model_metrics = usage_metrics.model_metrics

    def spy_model_metrics(accesses, *args):
        recomputed_objects.append({row.object_path for row in accesses.collect()})
        return original_model_metrics(accesses, *args)

    def refresh():
        metrics_df = streams.incremental_usage_metrics(spark, source, target=store)
        assert_matches_sql(
            metrics_df, source, load_sql_definition("incremental_usage_metrics")
        )
        return store.parts(access_store.ACCESS_STORE_TABLE)

    monkeypatch.setattr(usage_metrics, "model_metrics", spy_model_metrics)
    initial_partitions = refresh()
    append_file(source, "access_history", [access_row("q3", "D.S.B")])
    assert initial_partitions.items() < refresh().items()
    append_file(source, "query_history", [query_row("q1", 9)])
    append_file(source, "access_history", [access_row("q4", "D.S.B")])
    refresh()
    assert recomputed_objects == [{"D.S.A", "D.S.B"}, {"D.S.B"}, {"D.S.A", "D.S.B"}]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_last_use, last_use.LAST_USE_TABLE),
        (streams.stream_wave_promotions, promotions.FIRST_QUERIES_TABLE),
    ],
)
def test_single_row_batch_rewrites_one_bucket(spark, tmp_path, store, job, table):
    source = write_tables(
        tmp_path / "in",
        access_history=[access_row("q1", *(f"D.S.T{n}" for n in range(99)))],
    )
    job(spark, source, target=store)
    initial_buckets = set(store.parts(table).values())
    append_file(source, "access_history", [access_row("q2", "D.S.T1", start=NOW)])
    job(spark, source, target=store)
    assert (
        len(initial_buckets),
        len(initial_buckets & set(store.parts(table).values())),
    ) == (8, 7)


def test_stream_stays_active_with_processing_time_trigger(spark, tmp_path, store):
    source = write_tables(
        tmp_path / "in", access_history=[access_row("q1", "D.S.T", user="BO")]
    )
    query = last_use.start_last_use_stream(
        stream_table(spark, source, "access_history", 1),
        DEFAULT_SETTINGS,
        store,
        every="0 seconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_rows(
            last_use.read_last_use(store, NOW).select(
                "last_user", "days_since_last_use"
            )
        ) == [("BO", 1)]
    finally:
        query.stop()
