"""Data quality audits of the logs, and coverage gaps in the migration plan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.names import has_object_name, path_part
from waveplan.functions.times import seconds_between
from waveplan.operators import access
from waveplan.operators.access import OBJECT_KEY
from waveplan.operators.lists import concat_sorted
from waveplan.operators.skew import prepare_for_skew_join
from waveplan.settings import Settings
from waveplan.sources.tables import ACCESS_HISTORY, QUERY_HISTORY

# Documented maximum latency between a query's start and its row arriving in each log.
DOCUMENTED_DELAYS = {
    ACCESS_HISTORY: timedelta(hours=3),
    QUERY_HISTORY: timedelta(minutes=45),
}


def summarize_filter_outcomes(access_log: DataFrame, settings: Settings) -> DataFrame:
    """Count access log entries and queries by the first filter that rejects them, or as 'kept' if none does."""
    filters = {
        "no_time": F.isnotnull("query_start_time"),
        "before_window": access.in_window(settings.window_start),
        "no_user": F.isnotnull("user_name") | settings.count_unknown_users,
        "excluded_user": access.is_counted_user(settings),
        "no_objects": F.col("listed") > 0,
        "other_domain": access.is_model(settings.domains),
        "bad_name": has_object_name("logged_name"),
        "out_of_scope": access.path_in_scope(settings),
    }
    rejection_reasons = (
        F.when(~condition.eqNullSafe(True), outcome)
        for outcome, condition in filters.items()
    )
    entries_df = access.explode_accessed_objects(
        access_log.withColumn("listed", F.size("base_objects_accessed")),
        keep_empty=True,
    )
    return entries_df.groupBy(
        F.coalesce(*rejection_reasons, F.lit("kept")).alias("outcome")
    ).agg(F.count("*").alias("entries"), F.count_distinct("query_id").alias("queries"))


def reconcile_logs(access_log: DataFrame, query_log: DataFrame) -> DataFrame:
    """Count the queries in both logs, in only one, and duplicated in each, by their earliest start date."""
    columns = ["query_id", "query_start_time"]
    combined_df = access_log.select(
        *columns, F.lit(True).alias("is_access")
    ).unionByName(query_log.select(*columns, F.lit(False).alias("is_access")))
    queries_df = (
        combined_df.where(F.isnotnull("query_id"))
        .groupBy("query_id")
        .agg(
            F.min("query_start_time").cast("date").alias("usage_date"),
            F.count_if("is_access").alias("in_access"),
            F.count_if(~F.col("is_access")).alias("in_query"),
        )
    )
    access_log_count = F.col("in_access")
    query_log_count = F.col("in_query")
    return queries_df.groupBy("usage_date").agg(
        F.count("*").alias("queries"),
        F.count_if((access_log_count > 0) & (query_log_count > 0)).alias("matched"),
        F.count_if(query_log_count == 0).alias("access_only"),
        F.count_if(access_log_count == 0).alias("query_only"),
        F.count_if(access_log_count > 1).alias("repeated_in_access"),
        F.count_if(query_log_count > 1).alias("repeated_in_query"),
    )


def delivery_latency(
    log_df: DataFrame, source_name: str, max_delay: timedelta
) -> DataFrame:
    """Summarize a log's ingestion lag per load date, including the number of rows that exceed ``max_delay``."""
    lags_df = log_df.select(
        F.lit(source_name).alias("source_name"),
        F.col("loaded_at").cast("date").alias("load_date"),
        seconds_between(F.col("query_start_time"), F.col("loaded_at")).alias("lag"),
    )
    return (
        lags_df.where(F.isnotnull("lag"))
        .groupBy("source_name", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag") > max_delay.total_seconds()).alias("late_rows"),
            (F.sum("lag").cast("double") / F.count("*")).alias("avg_lag_seconds"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
        )
    )


def compare_reads(logged_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Compute the recall and precision of derived (query, object) pairs against the logged ones, per database."""
    combined_df = logged_df.select(
        "query_id", "object_path", F.lit(True).alias("is_logged")
    ).unionByName(
        derived_df.select("query_id", "object_path", F.lit(False).alias("is_logged"))
    )
    pairs_df = (
        access.with_full_name(combined_df.where(F.isnotnull("query_id")))
        .groupBy("query_id", "full_name")
        .agg(
            F.bool_or("is_logged").alias("logged"),
            F.bool_or(~F.col("is_logged")).alias("derived"),
        )
    )
    counts_df = pairs_df.groupBy(path_part("full_name", 1).alias("database_name")).agg(
        F.count_if("logged").alias("logged_reads"),
        F.count_if("derived").alias("derived_reads"),
        F.count_if(F.col("logged") & F.col("derived")).alias("agreed_reads"),
    )
    return counts_df.withColumns(
        {
            "share_found": F.try_divide("agreed_reads", "logged_reads"),
            "share_confirmed": F.try_divide("agreed_reads", "derived_reads"),
        }
    )


def find_service_only_objects(access_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the objects read only by excluded accounts, along with those accounts."""
    all_users_settings = settings.but(
        excluded_users=(), excluded_user_patterns=(), count_unknown_users=False
    )
    is_excluded = access.is_excluded_user(settings)
    # Reads by non-excluded users only disqualify an object, so they collapse to one row before the shuffle.
    reads_df = (
        access.extract_accesses(access_log, all_users_settings)
        .groupBy(
            *OBJECT_KEY,
            F.when(is_excluded, F.col("user_name")).alias("account"),
            F.when(is_excluded, F.col("query_id")).alias("service_query"),
        )
        .agg(F.max("query_start_time").alias("last_used_at"))
    )
    objects_df = reads_df.groupBy(*OBJECT_KEY).agg(
        F.every(F.isnotnull("account")).alias("service_only"),
        F.count_distinct("service_query").alias("queries"),
        F.collect_set("account").alias("accounts"),
        F.max("last_used_at").alias("last_used_at"),
    )
    return objects_df.where("service_only").select(
        *OBJECT_KEY,
        "queries",
        F.size("accounts").cast("long").alias("accounts"),
        concat_sorted(F.col("accounts")).alias("accounts_list"),
        "last_used_at",
    )


def find_unqueried_objects(accesses: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the dependency graph objects not read by any query with a non-null id, with their neighbour counts."""
    valid_accesses_df = accesses.where(F.isnotnull("query_id"))
    queried_df = access.with_full_name(valid_accesses_df).select("full_name").distinct()
    flagged_edges_df = edges_df.join(
        prepare_for_skew_join(queried_df),
        F.col("dependent") == F.col("full_name"),
        "left",
    ).select(
        "source", "dependent", F.isnotnull("full_name").alias("dependent_is_queried")
    )
    endpoints_df = flagged_edges_df.unpivot(
        "dependent_is_queried", ["source", "dependent"], "end", "full_name"
    )
    is_source = F.col("end") == "source"
    objects_df = endpoints_df.groupBy("full_name").agg(
        F.count_if(is_source).alias("direct_dependents"),
        F.count_if(is_source & F.col("dependent_is_queried")).alias(
            "queried_dependents"
        ),
        F.count_if(~is_source).alias("direct_sources"),
    )
    return objects_df.join(queried_df, "full_name", "left_anti")
