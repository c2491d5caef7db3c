"""Incrementally maintained daily usage per object, handling late-arriving and redelivered rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.operators.access import OBJECT_KEY, split_path, with_query_date
from waveplan.session import repartition_for_write, write_and_reread
from waveplan.sources.store import Store
from waveplan.sources.tables import LoadInterval

DAILY_USAGE_TABLE = "daily_usage"
DAILY_USAGE_SCHEMA = """
    usage_date date, database_name string, schema_name string, object_name string, object_type string,
    accesses bigint, queries bigint, users bigint, last_used_at timestamp_ntz"""
DELIVERIES_TABLE = "daily_usage_deliveries"
DATE_COLUMN = "usage_date"


def aggregate_daily_usage(dated_accesses: DataFrame) -> DataFrame:
    """Aggregate access count, distinct queries, distinct users and last use per date and object."""
    totals = dated_accesses.groupBy("usage_date", *OBJECT_KEY).agg(
        F.count("*").alias("accesses"),
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        F.max("query_start_time").alias("last_used_at"),
    )
    return split_path(totals)


def merge_delivery(accesses: DataFrame, delivery: LoadInterval, store: Store) -> None:
    """Merge a delivery's accesses into the stored table, replacing all rows loaded in the same interval.

    Distinct counts are not additive, so the raw accesses are stored too and used to recompute the dates
    that gain or lose rows. Other date partitions are not rewritten. The merge is therefore idempotent
    and independent of how the log is split into deliveries. The raw accesses are written last, so a
    retry after a failure finds the same affected dates.
    """
    dated_accesses = with_query_date(
        accesses.select(
            *OBJECT_KEY, "user_name", "query_id", "query_start_time", "loaded_at"
        ),
        DATE_COLUMN,
    )
    incoming = write_and_reread(
        dated_accesses.withColumn(
            "delivery", F.lit(delivery.name)
        ).sortWithinPartitions(DATE_COLUMN)
    )
    partitions = store.parts(DELIVERIES_TABLE)
    overlapping_partitions = {
        name for name in partitions if LoadInterval.named(name).overlaps(delivery)
    }
    existing = store.read_parts(
        DELIVERIES_TABLE, overlapping_partitions, incoming.schema
    )

    affected_dates = collect_distinct_dates(
        incoming.unionByName(existing.where(delivery.holds()))
    )
    retained = store.read_parts(DELIVERIES_TABLE, partitions, incoming.schema).where(
        F.col(DATE_COLUMN).isin(affected_dates) & ~delivery.holds()
    )
    overwrite_date_partitions(
        store,
        DAILY_USAGE_TABLE,
        aggregate_daily_usage(retained.unionByName(incoming)),
        DATE_COLUMN,
        affected_dates if overlapping_partitions else (),
    )
    merged = incoming.unionByName(existing.where(~delivery.holds()))
    store.replace_parts(
        DELIVERIES_TABLE,
        merged,
        F.col("delivery"),
        {delivery.name, *overlapping_partitions},
    )


def read_daily_usage(store: Store) -> DataFrame:
    """Read the daily usage table, reflecting all deliveries merged so far."""
    return store.read(DAILY_USAGE_TABLE, DAILY_USAGE_SCHEMA)


def collect_distinct_dates(df: DataFrame, date_column: str = DATE_COLUMN) -> list[date]:
    """Collect the distinct dates to the driver; the result is small, at one value per calendar day."""
    return [day for (day,) in df.select(date_column).distinct().collect()]


def overwrite_date_partitions(
    store: Store,
    table: str,
    df: DataFrame,
    date_column: str,
    dates_to_clear: Iterable[date] = (),
) -> None:
    """Overwrite the date partitions present in ``df``, plus ``dates_to_clear`` even if they have no new rows."""
    partition_key = F.col(date_column).cast("date").cast("string")
    store.replace_parts(
        table,
        repartition_for_write(df, date_column),
        partition_key,
        [day.isoformat() for day in dates_to_clear],
    )
