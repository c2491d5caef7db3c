"""Per-object usage metrics: query volume, users and cost.

The log can be heavily skewed towards one object, user or query. Every metric is therefore pre-aggregated
on a finer key than the object, using Spark's map-side combine, and duplicates are shuffled as weights
rather than rows. An object's final aggregation task sees one row per distinct user or duration bucket.
Those row counts depend on the number of accounts and on the longest query, not on query volume.

On a large log, most of the finer keys are unique, so pre-aggregation adds a shuffle without reducing
the data. In that case hot queries and objects are detected first, and only they go through the extra stages.
All other reads are shuffled once by query, to join their costs, and once by object.

When ``window_starts`` lists several time windows, they share the same scans and shuffles. The result then
has one row per object and window, with the window's index in ``window_starts`` stored in `WINDOW_COLUMN`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.functions.numbers import rounded_ratio_sql, widen_integer_sql
from waveplan.operators.access import OBJECT_KEY, in_window
from waveplan.operators.lists import aggregate_member_list
from waveplan.operators.skew import find_hot_buckets, is_in_hot_bucket
from waveplan.session import (
    estimate_size_bytes,
    get_target_parallelism,
    write_and_reread,
)

SUCCESS = "SUCCESS"
PERCENTILE = 95
# Query logs of at least this size count as large; percentiles of hot objects then use buckets of 2^BAND_BITS ms.
BANDS_FROM_BYTES, BAND_BITS = 16 * 2**20, 12

WINDOW_COLUMN = "window_number"
WindowStarts = Sequence[datetime | None]

ELAPSED_TIME_COLUMN = "total_elapsed_time"
COST_COLUMNS = [ELAPSED_TIME_COLUMN, "bytes_scanned", "rows_produced"]
USAGE_COLUMNS = [
    "total_queries_90d",
    "distinct_users_90d",
    "users_list",
    "last_used_at",
    "avg_execution_time_ms",
    "p95_execution_time_ms",
    "avg_bytes_scanned",
    "avg_rows_returned",
    "error_rate",
]

_COST_KEY_SQL = "coalesce(query_id, object_path)"
_PERCENTILE_OVERLAP_SQL = "(least(own_end, stretch_start + 100) - greatest(own_end - 100 * timed, stretch_start))"
_PERCENTILE_CONTRIBUTION_SQL = f"if({_PERCENTILE_OVERLAP_SQL} > 0, {widen_integer_sql(ELAPSED_TIME_COLUMN)} * {_PERCENTILE_OVERLAP_SQL}, NULL)"


def get_query_costs(query_log: DataFrame) -> DataFrame:
    """Deduplicate the query log by ``query_id``, keeping each query's costs and its row count in ``copies``."""
    return query_log.groupBy("query_id").agg(
        F.count("*").alias("copies"),
        *(F.max(name).alias(name) for name in COST_COLUMNS),
        F.bool_or(F.col("execution_status") != SUCCESS).alias("failed"),
        *(
            [F.min("loaded_at").alias("loaded_at")]
            if "loaded_at" in query_log.columns
            else []
        ),
    )


def join_costs(
    reads: DataFrame, costs: DataFrame, key: str = _COST_KEY_SQL
) -> DataFrame:
    """Left join the output of `get_query_costs` to rows that have a ``query_id`` and an object.

    Rows with a null id never match, and are partitioned by object to avoid null-key skew.
    If the input is already partitioned that way, pass its partitioning column as ``key``.
    """
    join_condition = F.expr(f"{key} = costed_id AND query_id IS NOT NULL")
    return reads.join(
        costs.withColumnRenamed("query_id", "costed_id"), join_condition, "left"
    ).drop("costed_id")


def repartition_by_query(
    reads: DataFrame, count_columns: Sequence[str], hot_queries: list[int] | None = None
) -> DataFrame:
    """Repartition rows that have a ``query_id`` and an object by the `join_costs` join key, added as ``cost_key``.

    The key contains the id, so ``query_id`` is replaced by the ``identified`` flag. Hot query rows that differ only
    in ``count_columns`` are pre-aggregated. ``hot_queries`` is the `find_hot_buckets` result for the key, if known.
    """
    key = F.expr(_COST_KEY_SQL)
    is_hot = is_in_hot_bucket(reads, key, hot_queries)
    hot_groups = reads.where(is_hot).groupBy(*reads.drop(*count_columns).columns)
    preaggregated = hot_groups.agg(*(F.sum(name).alias(name) for name in count_columns))
    partitioned = reads.where(~is_hot).unionByName(preaggregated).repartition(key)
    return partitioned.withColumns(
        {"cost_key": key, "identified": F.isnotnull("query_id")}
    ).drop("query_id")


def join_prepartitioned_costs(
    partitioned_reads: DataFrame, costs: DataFrame
) -> DataFrame:
    """Restore ``query_id`` on the output of `repartition_by_query` and join costs without reshuffling it."""
    return join_costs(
        partitioned_reads.withColumn(
            "query_id", F.expr("if(identified, cost_key, NULL)")
        ),
        costs,
        "cost_key",
    )


def build_weighted_reads(
    accesses: DataFrame,
    query_log: DataFrame,
    window_starts: WindowStarts = (),
    hot_queries: list[int] | None = None,
) -> DataFrame:
    """Return one row per object and query, with the query's costs.

    ``weight`` is the number of rows a plain left join of the two logs would produce for that pair.
    With ``window_starts``, each window gets a ``weight_<n>`` column instead, which is 0 for reads outside it.
    For ``hot_queries``, see `repartition_by_query`.
    """
    costs = get_query_costs(query_log)
    weight_conditions = _get_weight_conditions(window_starts)
    reads = accesses.select(
        "query_id",
        *OBJECT_KEY,
        *(
            condition.cast("long").alias(name)
            for name, condition in weight_conditions.items()
        ),
    )
    weight_sums = [F.sum(name).alias(name) for name in weight_conditions]
    if _is_large_log(query_log):
        partitioned = repartition_by_query(reads, list(weight_conditions), hot_queries)
        joined = join_prepartitioned_costs(
            partitioned.groupBy("cost_key", "identified", *OBJECT_KEY).agg(
                *weight_sums
            ),
            costs,
        )
    else:
        joined = join_costs(
            reads.groupBy("query_id", *OBJECT_KEY).agg(*weight_sums), costs
        )
    weights = (f"{name} * coalesce(copies, 1) AS {name}" for name in weight_conditions)
    return joined.selectExpr(*OBJECT_KEY, "query_id", *COST_COLUMNS, "failed", *weights)


def count_queries(accesses: DataFrame) -> DataFrame:
    """Return each object's access count, distinct query count and last use. Does not need the query log."""
    return accesses.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("accesses"),
        F.count_distinct("query_id").alias("total_queries_90d"),
        F.max("query_start_time").alias("last_used_at"),
    )


def object_users(accesses: DataFrame) -> DataFrame:
    """Return one row per object and user, with the user's latest access time."""
    return accesses.groupBy(*OBJECT_KEY, "user_name").agg(
        F.max("query_start_time").alias("last_used_at")
    )


def compute_user_metrics(
    accesses: DataFrame, list_limit: int | None = None, window_starts: WindowStarts = ()
) -> DataFrame:
    """Return each object's distinct user count, user list and latest access time."""
    users = object_users(accesses).withColumn(
        "distinct_users_90d", F.isnotnull("user_name").cast("long")
    )
    # Windows have no upper bound, so a user is in a window if their latest query is.
    last_queries = users.withColumn("query_start_time", F.col("last_used_at"))
    users = _explode_by_window(
        last_queries, [in_window(start).cast("long") for start in window_starts]
    )
    aggregations = {"distinct_users_90d": F.sum, "last_used_at": F.max}
    user_metrics = aggregate_member_list(
        users, _get_grouping_keys(window_starts), "user_name", aggregations, list_limit
    )
    return user_metrics.withColumnRenamed("user_name", "users_list")


def performance(
    accesses: DataFrame,
    query_log: DataFrame,
    percentile: bool = True,
    window_starts: WindowStarts = (),
) -> DataFrame:
    """Return each object's query count, mean costs, p95 execution time and error rate.

    The exact percentile requires sorting each object's durations, which costs an extra
    shuffle. Pass ``percentile=False`` to skip it.
    """
    keys = _get_grouping_keys(window_starts)
    use_salting = percentile and _is_large_log(query_log)
    hot_queries = hot_objects = None
    if use_salting:
        hot_queries, hot_objects = find_hot_buckets(
            accesses,
            (F.expr(_COST_KEY_SQL), 1),
            ("object_path", len(window_starts) or 1),
        )
    reads = build_weighted_reads(
        accesses, query_log, window_starts, hot_queries
    ).withColumn("identified", F.isnotnull("query_id"))
    sum_terms = {
        "queries": "if(identified, 1, 0)",
        "weight": "weight",
        "failures": "if(failed, weight, 0)",
        **_mean_terms("bytes_scanned"),
        **_mean_terms("rows_produced"),
    }
    metric_exprs = [
        "queries AS total_queries_90d",
        f"{_mean_sql(ELAPSED_TIME_COLUMN, 2)} AS avg_execution_time_ms",
        f"{_mean_sql('bytes_scanned', 0)} AS avg_bytes_scanned",
        f"{_mean_sql('rows_produced', 0)} AS avg_rows_returned",
        f"{error_rate_sql('failures', 'weight')} AS error_rate",
    ]
    if use_salting:
        sum_terms |= _mean_terms(ELAPSED_TIME_COLUMN)
        reads = _compute_partial_aggregates(
            reads,
            sum_terms,
            is_in_hot_bucket(accesses, "object_path", hot_objects),
            window_starts,
        )
    elif percentile:
        histogram = _with_timing_count(
            _explode_reads_by_window(reads, window_starts)
            .groupBy(*keys, ELAPSED_TIME_COLUMN)
            .agg(*_build_sum_columns(sum_terms))
        )
        reads = _with_percentile_bounds(
            histogram, ELAPSED_TIME_COLUMN, keys
        ).withColumn("p95_hundredths", F.expr(_PERCENTILE_CONTRIBUTION_SQL))
    else:
        reads = _explode_reads_by_window(reads, window_starts)
    if percentile:
        sum_terms = {name: name for name in [*sum_terms, "p95_hundredths"]}
        metric_exprs.append(
            "CAST(p95_hundredths AS DOUBLE) / 100 AS p95_execution_time_ms"
        )
    return (
        reads.groupBy(*keys)
        .agg(*_build_sum_columns(_mean_terms(ELAPSED_TIME_COLUMN) | sum_terms))
        .selectExpr(*keys, *metric_exprs)
    )


def error_rate_sql(failures: str, total_rows: str) -> str:
    """Return SQL for the ratio of failed rows to all joined rows. An unknown status counts as a success."""
    return f"if({failures} = 0, 0, {rounded_ratio_sql(failures, total_rows, 4)})"


def query_metrics(
    accesses: DataFrame,
    query_log: DataFrame,
    list_limit: int | None = None,
    percentile: bool = True,
    window_starts: WindowStarts = (),
) -> DataFrame:
    """Compute all usage metrics per object. A query's full cost is attributed to every object it read."""
    performance_metrics = performance(accesses, query_log, percentile, window_starts)
    usage = compute_user_metrics(accesses, list_limit, window_starts).join(
        performance_metrics, _get_grouping_keys(window_starts)
    )
    return usage.selectExpr(
        *_get_grouping_keys(window_starts),
        *(name for name in USAGE_COLUMNS if name in usage.columns),
    )


def apportion_costs(accesses: DataFrame, query_log: DataFrame) -> DataFrame:
    """Split each query's time and bytes evenly across the objects it read, giving additive per-object totals."""
    reads = (
        accesses.select("query_id", *OBJECT_KEY)
        .distinct()
        .join(get_query_costs(query_log), "query_id")
    )
    with_object_count = reads.withColumn(
        "objects", F.count("*").over(Window.partitionBy("query_id"))
    )
    return with_object_count.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("matched_queries"),
        F.sum(F.zeroifnull(ELAPSED_TIME_COLUMN) / F.col("objects")).alias("elapsed_ms"),
        F.sum(F.zeroifnull("bytes_scanned") / F.col("objects")).alias("scanned_bytes"),
    )


def _build_sum_columns(sum_terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()]


def _mean_terms(cost_column: str) -> dict[str, str]:
    return {
        f"{cost_column}_sum": f"{widen_integer_sql(cost_column)} * weight",
        f"{cost_column}_count": f"if({cost_column} IS NULL, 0, weight)",
    }


def _mean_sql(cost_column: str, places: int) -> str:
    return rounded_ratio_sql(f"{cost_column}_sum", f"{cost_column}_count", places)


def _is_large_log(query_log: DataFrame) -> bool:
    return estimate_size_bytes(query_log) >= BANDS_FROM_BYTES


def _get_grouping_keys(window_starts: WindowStarts) -> list[str]:
    return [*OBJECT_KEY, WINDOW_COLUMN] if window_starts else OBJECT_KEY


def _get_weight_conditions(window_starts: WindowStarts) -> dict[str, Column]:
    """Map each weight column of `build_weighted_reads` to the condition an access must meet to be counted in it."""
    return {
        f"weight_{n}": in_window(start) for n, start in enumerate(window_starts)
    } or {"weight": F.lit(True)}


def _explode_by_window(df: DataFrame, weights: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per window with a positive ``weight``. No-op if there are no windows."""
    if not weights:
        return df
    return df.select(
        "*", F.posexplode(F.array(*weights)).alias(WINDOW_COLUMN, "weight")
    ).where("weight > 0")


def _explode_reads_by_window(
    weighted_reads: DataFrame, window_starts: WindowStarts
) -> DataFrame:
    return _explode_by_window(
        weighted_reads, [F.col(f"weight_{n}") for n in range(len(window_starts))]
    )


def _compute_partial_aggregates(
    weighted_reads: DataFrame,
    sum_terms: dict[str, str],
    is_hot: Column,
    window_starts: WindowStarts,
) -> DataFrame:
    """Compute per-object partial sums of ``sum_terms`` and ``p95_hundredths``, shuffling the raw costs only once.

    A non-hot object is fully aggregated in one task, and only its totals are materialized. A hot object is salted
    using the ``lane`` column, and its sums are materialized per salt value and duration.
    """
    keys = _get_grouping_keys(window_starts)
    num_partitions = get_target_parallelism(weighted_reads.sparkSession) * (
        len(window_starts) or 1
    )
    salted = weighted_reads.withColumn(
        "lane", F.when(is_hot, F.pmod(F.xxhash64("query_id"), F.lit(num_partitions)))
    )
    group = [*keys, "lane"]
    if window_starts:
        # Shuffle each read once, then explode it by window. This multiplies the rows, so the partition count scales too.
        partitioned = salted.withColumn(
            "route", F.xxhash64(*OBJECT_KEY, "lane")
        ).repartition(num_partitions, "route")
        salted = _explode_reads_by_window(partitioned, window_starts)
        group = ["route", *group]
    with_bounds = _with_percentile_bounds(
        _with_timing_count(salted), ELAPSED_TIME_COLUMN, group
    )
    sums = _build_sum_columns(
        sum_terms
        | {
            "timed": "timed",
            "p95_hundredths": f"if(lane IS NULL, {_PERCENTILE_CONTRIBUTION_SQL}, NULL)",
        }
    )
    duration = F.when(F.isnotnull("lane"), F.col(ELAPSED_TIME_COLUMN)).alias("duration")
    partial_sums = write_and_reread(
        with_bounds.groupBy(*group, duration).agg(*sums).drop("route")
    )
    histogram = partial_sums.where("duration IS NOT NULL").groupBy(
        *keys, F.col("duration").alias(ELAPSED_TIME_COLUMN)
    )
    percentile_contributions = _compute_banded_percentile(
        histogram.agg(F.sum("timed").alias("timed")), keys
    )
    return partial_sums.unionByName(percentile_contributions, allowMissingColumns=True)


def _compute_banded_percentile(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each duration's contribution (``p95_hundredths``) to its object's percentile.

    A hot object in a large log can have millions of distinct durations. To avoid sorting them all, cumulative counts are
    computed over coarse buckets (``band``), and only the one or two that overlap the percentile interval are sorted.
    """
    bucketed = histogram.withColumn(
        "band", F.shiftright(ELAPSED_TIME_COLUMN, BAND_BITS)
    )
    buckets = _with_percentile_bounds(
        bucketed.groupBy(*keys, "band").agg(F.sum("timed").alias("timed")), "band", keys
    )
    bucket_start_sql = "own_end - 100 * timed AS edge"
    overlapping_buckets = buckets.where(f"{_PERCENTILE_OVERLAP_SQL} > 0").selectExpr(
        *keys, "band", "stretch_start", bucket_start_sql
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(ELAPSED_TIME_COLUMN)
    end_offset = F.col("edge") + 100 * F.sum("timed").over(bucket_window)
    with_bounds = bucketed.join(overlapping_buckets, [*keys, "band"]).withColumn(
        "own_end", end_offset
    )
    return with_bounds.selectExpr(
        *keys, f"{_PERCENTILE_CONTRIBUTION_SQL} AS p95_hundredths"
    )


def _with_timing_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "timed", F.expr(f"if({ELAPSED_TIME_COLUMN} IS NULL, 0, weight)")
    )


def _with_percentile_bounds(
    df: DataFrame, order_column: str, group: Sequence[str]
) -> DataFrame:
    """Add each row's cumulative end offset (``own_end``) and its group's percentile interval start (``stretch_start``).

    A group's n sorted observations (counted by ``timed``) are treated as consecutive intervals of width 100. The
    interpolated percentile is the mean over the interval of width 100 starting at ``PERCENTILE * (n - 1)``, so each
    duration is weighted by its overlap with that interval. Integer arithmetic keeps the result exact.
    """
    window_spec_prefix = f"PARTITION BY {', '.join(group)} ORDER BY {order_column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return df.selectExpr(
        "*",
        f"100 * sum(timed) OVER ({window_spec_prefix} CURRENT ROW) AS own_end",
        f"{PERCENTILE} * (sum(timed) OVER ({window_spec_prefix} UNBOUNDED FOLLOWING) - 1) AS stretch_start",
    )
