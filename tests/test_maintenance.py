"""Tests that merges and backfills are idempotent and rewrite only the affected data."""

from datetime import datetime
from pathlib import Path

from tests.comparing import assert_matches_sql, collect_rows
from tests.warehouse import access_row, append_file, make_df, write_tables
from waveplan.operators import daily_usage, history
from waveplan.operators.access import extract_accesses, with_query_date
from waveplan.plans import maintenance
from waveplan.plans.definitions import load_sql_definition
from waveplan.plans.inputs import DEFAULT_SETTINGS
from waveplan.sources import access_store
from waveplan.sources.tables import LoadInterval


def test_late_batch_merge_is_idempotent_and_updates_only_affected_partitions(
    spark, store
):
    march_1 = datetime(2024, 3, 1, 9)
    march_2 = datetime(2024, 3, 2, 9)

    def merge_batch(day, *rows):
        interval = LoadInterval(datetime(2024, 3, day), datetime(2024, 3, day + 1))
        batch_df = make_df(
            spark,
            "access_history",
            [row | {"loaded_at": interval.start} for row in rows],
        )
        daily_usage.merge_delivery(
            extract_accesses(batch_df, DEFAULT_SETTINGS), interval, store
        )
        return sorted(
            collect_rows(
                daily_usage.read_daily_usage(store).select(
                    "usage_date", "accesses", "queries", "users"
                )
            )
        )

    assert merge_batch(1) == []
    merge_batch(
        2,
        access_row("q1", "D.S.T", start=march_1),
        access_row("q2", "D.S.T", start=march_2),
    )
    unaffected_partition = store.parts(daily_usage.DAILY_USAGE_TABLE)["2024-03-02"]

    late_rows = [
        access_row("q1", "D.S.T", start=march_1),
        access_row("q3", "D.S.T", user="BO", start=march_1),
    ]
    expected = [(march_1.date(), 3, 2, 2), (march_2.date(), 1, 1, 1)]
    assert merge_batch(9, *late_rows) == merge_batch(9, *late_rows) == expected
    assert (
        store.parts(daily_usage.DAILY_USAGE_TABLE)["2024-03-02"] == unaffected_partition
    )


def test_merge_result_is_independent_of_batch_boundaries(spark, tmp_path, store):
    march_dates = [datetime(2024, 3, day) for day in range(1, 9)]
    rows = [
        access_row(f"q{n}", "D.S.T", start=march_dates[n % 3], loaded_at=march_dates[n])
        for n in range(2, 8)
    ]
    source = write_tables(
        tmp_path / "in",
        access_history=[*rows, access_row("q", "D.S.T", loaded_at=None)],
    )
    for days in ([4, 7], [4], [3, 5, 6], []):
        boundaries = [datetime(2024, 3, day) for day in days]
        merged_df = maintenance.merge_late_daily_usage(
            spark, source, target=store, cuts=boundaries
        )
        assert_matches_sql(
            merged_df, source, load_sql_definition("merge_late_daily_usage")
        )


def test_maintenance_expires_and_compacts_only_affected_partitions(spark, store):
    def append_batch(batch_id, *days):
        batch_df = make_df(
            spark,
            "access_history",
            [
                access_row(batch_id, "D.S.T", start=datetime(2024, 1, day))
                for day in days
            ],
        )
        access_store.append(
            store,
            with_query_date(extract_accesses(batch_df, DEFAULT_SETTINGS)),
            batch_id,
        )

    def run_maintenance():
        retained_df = maintenance.maintain_access_store(
            spark, "/no/such/folder", DEFAULT_SETTINGS.but(lookback_days=83), store
        )
        return sorted(
            (row.query_date.day, row.query_id) for row in retained_df.collect()
        )

    def get_files_by_day():
        return {
            file.parent.name[13:15]: file
            for file in Path(store.location).rglob("*.parquet")
        }

    append_batch("a", 8, 9, 10, 10)
    append_batch("b", 8, 10)
    files_before = get_files_by_day()
    assert run_maintenance() == [(9, "a"), (10, "a"), (10, "a"), (10, "b")]
    files_after = get_files_by_day()
    assert (
        files_after.keys() == {"09", "10"} and files_after["09"] == files_before["09"]
    )
    assert len(list(Path(store.location).rglob("*.parquet"))) == 2
    append_batch("b", 8, 10)
    assert len(run_maintenance()) == 4 and get_files_by_day() == files_after


def test_upsert_updates_table_and_is_idempotent(spark, messy, store):
    first_run_df = maintenance.upsert_query_metrics(spark, messy, target=store)
    assert {row.change_kind for row in first_run_df.collect()} == {
        "insert",
        "update",
        "delete",
        "unchanged",
    }
    assert_matches_sql(
        store.read(maintenance.USAGE_TABLE), messy, load_sql_definition("query_metrics")
    )
    second_run_df = maintenance.upsert_query_metrics(spark, messy, target=store)
    assert {row.change_kind for row in second_run_df.collect()} == {"unchanged"}


def test_weekly_runs_follow_daylight_saving_time():
    run_times = [
        datetime(2024, 2, 26, 14),
        datetime(2024, 3, 4, 14),
        datetime(2024, 3, 11, 13),
    ]
    assert history.get_weekly_run_times(datetime(2024, 3, 11, 13), 2) == run_times[1:]
    assert (
        history.get_weekly_run_times(datetime(2024, 3, 11, 12, 59), 2) == run_times[:2]
    )
    assert history.get_weekly_run_times(datetime(2024, 3, 17), 3) == run_times


def test_backfill_fills_missing_weeks_and_recomputes_only_on_request(
    spark, tmp_path, store
):
    start = datetime(2024, 3, 1)
    source = write_tables(
        tmp_path / "in", access_history=[access_row("q1", "D.S.T", start=start)]
    )

    def backfill_weekly_query_counts(**kwargs):
        snapshots_df = maintenance.weekly_plan_history(
            spark, source, target=store, **kwargs
        )
        return [
            row.total_queries_90d for row in snapshots_df.orderBy("scored_at").collect()
        ]

    assert backfill_weekly_query_counts(weeks=2) == [1, 1]
    append_file(source, "access_history", [access_row("q2", "D.S.T", start=start)])
    assert backfill_weekly_query_counts(weeks=6) == [2, 2, 2, 1, 1]
    assert backfill_weekly_query_counts(weeks=1, redo=True) == [2]

    partitions = store.parts(history.HISTORY_TABLE)
    assert backfill_weekly_query_counts(weeks=6) == [2, 2, 2, 1, 2]
    assert store.parts(history.HISTORY_TABLE) == partitions and len(partitions) == 6
