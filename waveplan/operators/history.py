"""Point-in-time scores and migration waves for past runs, and the changes between runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from itertools import batched, pairwise, starmap
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.functions.scoring import criticality_score, earliest_wave, wave_sql
from waveplan.functions.times import days_since, moment
from waveplan.operators.access import (
    OBJECT_KEY,
    extract_accesses,
    in_window,
    split_path,
    with_query_date,
)
from waveplan.operators.dependencies import compute_dependency_metrics, join_dependents
from waveplan.operators.metrics import MODEL_KEY_COLUMNS, filter_queried_models
from waveplan.operators.skew import is_in_hot_bucket
from waveplan.operators.usage import (
    error_rate_sql,
    repartition_by_query,
    join_costs,
    join_prepartitioned_costs,
    get_query_costs,
)
from waveplan.settings import Settings, as_utc
from waveplan.sources.store import Store

HISTORY_TABLE = "plan_history"
HISTORY_SCHEMA = """
    scored_at timestamp_ntz, database_name string, schema_name string, model_name string,
    object_type string, total_queries_90d bigint, distinct_users_90d bigint,
    days_since_last_use bigint, criticality_score double, migration_wave string"""

# Weekly run schedule: Mondays at 06:00 Los Angeles time.
RUN_WEEKDAY = 0
RUN_TIME_OF_DAY = time(6, tzinfo=ZoneInfo("America/Los_Angeles"))

RUNS_PER_PASS = 16


def get_weekly_run_times(until: datetime, weeks: int) -> list[datetime]:
    """Return the last ``weeks`` weekly run times at or before ``until``, oldest first. All times are UTC."""
    latest_run_date = until.date() - timedelta(days=(until.weekday() - RUN_WEEKDAY) % 7)
    run_dates = (
        latest_run_date - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks + 1)
    )
    run_times = (
        as_utc(datetime.combine(run_date, RUN_TIME_OF_DAY)) for run_date in run_dates
    )
    return sorted([run_time for run_time in run_times if run_time <= until][:weeks])


def is_loaded_by(run_time: datetime) -> Column:
    """Return a predicate for log rows loaded at or before ``run_time``."""
    return F.col("loaded_at") <= moment(run_time)


def compute_historical_scores(
    access_log: DataFrame,
    query_log: DataFrame,
    dependencies: DataFrame,
    settings: Settings,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Compute each model's score and wave as of each run, using only the log rows loaded by then.

    The lookback windows of consecutive runs overlap almost entirely, so all runs share every scan and shuffle.
    Each object gets one set of aggregates per run and is exploded into one row per run only after aggregation.
    """
    run_times = sorted(run_times)
    is_loaded = is_loaded_by(max(run_times))
    accesses = extract_accesses(
        access_log.where(is_loaded), settings.but(run_time=min(run_times))
    )
    run_filters = [
        is_loaded_by(run_time) & in_window(settings.but(run_time=run_time).window_start)
        for run_time in run_times
    ]
    query_metrics = _aggregate_queries_by_run(
        accesses, query_log.where(is_loaded), run_times, run_filters
    )
    user_metrics = _aggregate_users_by_run(accesses, run_times, run_filters)
    object_metrics = join_dependents(
        query_metrics.join(user_metrics, OBJECT_KEY),
        compute_dependency_metrics(dependencies),
    )
    run_structs = (
        F.struct(
            moment(run_time).alias("scored_at"), f"traffic_{n}.*", f"audience_{n}.*"
        )
        for n, run_time in enumerate(run_times)
    )
    model_metrics = split_path(object_metrics, "model_name")
    models = filter_queried_models(
        model_metrics.select(
            *MODEL_KEY_COLUMNS,
            "downstream_object_count",
            F.inline(F.array(*run_structs)),
        )
    )
    with_error_rate = models.withColumn(
        "error_rate", F.expr(error_rate_sql("failures", "paired_rows"))
    )
    return with_error_rate.select(
        "scored_at",
        *MODEL_KEY_COLUMNS,
        "total_queries_90d",
        "distinct_users_90d",
        "days_since_last_use",
        criticality_score(settings.weights).alias("criticality_score"),
        F.expr(wave_sql(settings.waves)).alias("migration_wave"),
    )


def backfill(
    access_log: DataFrame,
    query_log: DataFrame,
    dependencies: DataFrame,
    settings: Settings,
    run_times: Sequence[datetime],
    store: Store,
    redo: bool = False,
) -> DataFrame:
    """Write any missing snapshots for ``run_times`` and return the snapshots of all those runs.

    With ``redo``, their existing snapshots are overwritten too. Snapshots of other runs are left unchanged.
    """
    existing_partitions = set() if redo else set(store.parts(HISTORY_TABLE))
    partition_names = {
        run_time: f"{run_time:%Y-%m-%dT%H%M%S}" for run_time in run_times
    }
    for batch in batched(
        (
            run_time
            for run_time, name in partition_names.items()
            if name not in existing_partitions
        ),
        RUNS_PER_PASS,
    ):
        scores = compute_historical_scores(
            access_log, query_log, dependencies, settings, batch
        )
        partition_map = F.create_map(
            *(
                entry
                for run_time in batch
                for entry in (moment(run_time), F.lit(partition_names[run_time]))
            )
        )
        store.replace_parts(
            HISTORY_TABLE,
            scores,
            partition_map[F.col("scored_at")],
            [partition_names[run_time] for run_time in batch],
        )
    return store.read(HISTORY_TABLE, HISTORY_SCHEMA).where(
        F.col("scored_at").isin(*map(moment, run_times))
    )


def wave_changes(history: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return the models whose wave changed between consecutive runs; a null wave means not in the plan."""

    def get_wave_at(run_time: datetime) -> Column:
        return earliest_wave(
            F.when(F.col("scored_at") == moment(run_time), F.col("migration_wave"))
        )

    transitions = [
        F.struct(
            moment(current_run).alias("scored_at"),
            get_wave_at(previous_run).alias("old_wave"),
            get_wave_at(current_run).alias("new_wave"),
        )
        for previous_run, current_run in pairwise(sorted(run_times))
    ]
    if not transitions:
        raise ValueError("Changes need at least two runs")
    model_transitions = (
        history.groupBy(*MODEL_KEY_COLUMNS)
        .agg(F.array(*transitions).alias("steps"))
        .select(*MODEL_KEY_COLUMNS, F.inline("steps"))
    )
    changed = model_transitions.where(~F.col("old_wave").eqNullSafe(F.col("new_wave")))
    return changed.select("scored_at", *MODEL_KEY_COLUMNS, "old_wave", "new_wave")


def _aggregate_queries_by_run(
    accesses: DataFrame,
    query_log: DataFrame,
    run_times: Sequence[datetime],
    run_filters: Sequence[Column],
) -> DataFrame:
    """Aggregate each object's query, joined-row and failure counts as of run n into ``traffic_<n>``."""
    is_skewed = is_in_hot_bucket(accesses, F.coalesce("query_id", "object_path"))
    # A successful query logged once contributes the same as an unmatched one, so it can be left out of the join.
    failed_or_duplicated = get_query_costs(query_log).where(
        F.col("failed") | (F.col("copies") > 1)
    )
    unskewed_reads = _prepare_unskewed_reads(
        accesses.where(~is_skewed), failed_or_duplicated, run_filters
    )
    reads = unskewed_reads.unionByName(
        _prepare_skewed_reads(
            accesses.where(is_skewed), failed_or_duplicated, run_filters
        ),
        allowMissingColumns=True,
    )

    def build_run_metrics(n: int, run_time: datetime) -> Column:
        access_count = F.col(f"repeats_{n}")
        joined_row_count = access_count * F.when(
            is_loaded_by(run_time), F.col("copies")
        ).otherwise(1)
        return F.struct(
            F.count_if(F.isnotnull("query_id") & F.col(f"counted_{n}")).alias(
                "total_queries_90d"
            ),
            F.sum(joined_row_count).alias("paired_rows"),
            F.sum(
                F.when(
                    is_loaded_by(run_time) & F.col("failed"), joined_row_count
                ).otherwise(0)
            ).alias("failures"),
        ).alias(f"traffic_{n}")

    return reads.groupBy(*OBJECT_KEY).agg(
        *starmap(build_run_metrics, enumerate(run_times))
    )


def _prepare_skewed_reads(
    accesses: DataFrame, costs: DataFrame, run_filters: Sequence[Column]
) -> DataFrame:
    """Like `_prepare_unskewed_reads`, but pre-aggregate by query and object before a query's rows are shuffled to one task."""
    reads = accesses.groupBy("query_id", *OBJECT_KEY).agg(
        *(
            F.count_if(is_visible).alias(f"repeats_{n}")
            for n, is_visible in enumerate(run_filters)
        )
    )
    return join_costs(reads, costs).withColumns(
        {f"counted_{n}": F.col(f"repeats_{n}") > 0 for n in range(len(run_filters))}
    )


def _prepare_unskewed_reads(
    accesses: DataFrame, costs: DataFrame, run_filters: Sequence[Column]
) -> DataFrame:
    """Join accesses to costs, adding an access count ``repeats_<n>`` and a distinct-query flag ``counted_<n>`` for run n.

    An access is visible from when it is loaded until it leaves the window, so only its first and last run index are
    shuffled. A query counts once per object and run: ``new_from`` is the first of a row's runs not already covered by
    an earlier row for the same query and object.
    """
    run_indices = [F.when(is_visible, n) for n, is_visible in enumerate(run_filters)]
    run_ranges = accesses.select(
        "query_id",
        *OBJECT_KEY,
        F.coalesce(*run_indices).alias("first_run"),
        F.coalesce(*reversed(run_indices)).alias("last_run"),
        F.lit(1).cast("long").alias("repeats"),
    )
    query_object_window = Window.partitionBy(
        "cost_key", "identified", *OBJECT_KEY
    ).orderBy("first_run")
    last_covered_run = F.max("last_run").over(
        query_object_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repartitioned = repartition_by_query(run_ranges, ["repeats"], hot_queries=[])
    return join_prepartitioned_costs(
        repartitioned.withColumn(
            "new_from", F.greatest("first_run", last_covered_run + 1)
        ),
        costs,
    ).selectExpr(
        "*",
        *(
            f"if({n} BETWEEN first_run AND last_run, repeats, 0) AS repeats_{n}"
            for n in range(len(run_filters))
        ),
        *(
            f"{n} BETWEEN new_from AND last_run AS counted_{n}"
            for n in range(len(run_filters))
        ),
    )


def _aggregate_users_by_run(
    accesses: DataFrame, run_times: Sequence[datetime], run_filters: Sequence[Column]
) -> DataFrame:
    """Aggregate each object's distinct users and days since last use as of run n into ``audience_<n>``."""
    dated_accesses = with_query_date(accesses, "day")
    last_use_by_user = dated_accesses.groupBy(*OBJECT_KEY, "user_name").agg(
        *(
            F.max(F.when(is_visible, F.col("day"))).alias(f"last_use_{n}")
            for n, is_visible in enumerate(run_filters)
        )
    )

    def build_run_metrics(n: int, run_time: datetime) -> Column:
        return F.struct(
            F.count_if(F.isnotnull("user_name") & F.isnotnull(f"last_use_{n}")).alias(
                "distinct_users_90d"
            ),
            days_since(F.max(f"last_use_{n}"), run_time).alias("days_since_last_use"),
        ).alias(f"audience_{n}")

    return last_use_by_user.groupBy(*OBJECT_KEY).agg(
        *starmap(build_run_metrics, enumerate(run_times))
    )
