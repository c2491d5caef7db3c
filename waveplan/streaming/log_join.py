"""Streaming join that enriches accesses with query cost and status when the two logs arrive with different delays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waveplan.functions.times import to_utc_date
from waveplan.operators.access import ACCESS_COLUMNS, extract_accesses, split_path
from waveplan.operators.skew import auto_salted_join
from waveplan.operators.usage import COST_COLUMNS
from waveplan.session import repartition_for_write
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.streaming import micro_batches

ARRIVED_LOG_ROWS_TABLE = "arrived_log_rows"
COSTED_ACCESSES_TABLE = "costed_accesses"
PENDING_PREFIX = "waiting-"

OUTCOME_COLUMNS = [*COST_COLUMNS, "execution_status"]
ACCESS = [
    "object_path",
    "object_type",
    "user_name",
    "query_id",
    "query_start_time",
    "loaded_at",
]
COSTED_ACCESSES_SCHEMA = """
    object_path string, object_type string, user_name string, query_id string,
    query_start_time timestamp_ntz, loaded_at timestamp_ntz, matched boolean,
    total_elapsed_time bigint, bytes_scanned bigint, rows_produced bigint, execution_status string"""


def start_log_join_stream(
    access_stream: DataFrame,
    query_stream: DataFrame,
    settings: Settings,
    store: Store,
    every: str | None = None,
    tolerance: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Start a stream that joins accesses to query log rows on ``query_id``, with load times within ``tolerance``.

    Each access is written immediately and finalized once its query log row arrives. Until then it stays
    unmatched, with no expiry, in the `PENDING_PREFIX` partition for its load date, and is retried by any
    batch with a query log row loaded near that date. A watermarked stream-stream join would instead drop
    late files and withhold the most recent unmatched accesses until later rows advanced the watermark.
    """
    extracted_stream = extract_accesses(access_stream, settings).select(*ACCESS)
    outcome_stream = query_stream.select(
        "query_id",
        "loaded_at",
        *OUTCOME_COLUMNS,
        to_utc_date("loaded_at").alias("outcome_day"),
    )
    combined_stream = extracted_stream.unionByName(
        outcome_stream, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name not in store.parts(COSTED_ACCESSES_TABLE):
            _join_batch(
                store.append(ARRIVED_LOG_ROWS_TABLE, batch_df, batch_name),
                batch_name,
                store,
                tolerance,
            )

    return micro_batches.start(
        combined_stream, store, COSTED_ACCESSES_TABLE, process_batch, every
    )


def join_query_outcomes(
    accesses_df: DataFrame, query_log_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join accesses to the deduplicated query log, adding ``matched`` and the `OUTCOME_COLUMNS`.

    Skewed query IDs are salted across tasks, and accesses with a null ``query_id`` bypass the shuffle.
    """
    outcomes_df = query_log_df.select(
        "query_id", F.col("loaded_at").alias("landed"), *OUTCOME_COLUMNS
    ).distinct()
    within_tolerance = F.col("landed").between(
        F.col("loaded_at") - tolerance, F.col("loaded_at") + tolerance
    )
    joined_df = auto_salted_join(
        accesses_df.where(F.isnotnull("query_id")), outcomes_df, "query_id", "left"
    )
    return joined_df.unionByName(
        accesses_df.where(F.isnull("query_id")), allowMissingColumns=True
    ).select(
        *accesses_df.columns,
        within_tolerance.eqNullSafe(True).alias("matched"),
        *(
            F.when(within_tolerance, F.col(name)).alias(name)
            for name in OUTCOME_COLUMNS
        ),
    )


def costed_accesses(store: Store) -> DataFrame:
    """Read one row per ingested access, with its query's cost and status where available."""
    return split_path(store.read(COSTED_ACCESSES_TABLE, COSTED_ACCESSES_SCHEMA)).select(
        *ACCESS_COLUMNS, "matched", *OUTCOME_COLUMNS
    )


def read_pending_accesses(store: Store) -> DataFrame:
    """Read the unmatched accesses whose query log row may still arrive."""
    pending_partitions = {
        name
        for name in store.parts(COSTED_ACCESSES_TABLE)
        if name.startswith(PENDING_PREFIX)
    }
    return store.read_parts(
        COSTED_ACCESSES_TABLE, pending_partitions, COSTED_ACCESSES_SCHEMA
    ).select(*ACCESS)


def _join_batch(
    batch_df: DataFrame, batch_name: str, store: Store, tolerance: timedelta
) -> None:
    """Write the batch's finalized accesses and overwrite the affected pending partitions in one atomic write."""
    is_access = F.isnotnull("object_path")
    loaded_at = F.col("loaded_at")
    dates_in_tolerance = F.sequence(
        to_utc_date(loaded_at - tolerance), to_utc_date(loaded_at + tolerance)
    )
    date_ranges = (
        batch_df.where(loaded_at.isNotNull())
        .select(is_access, to_utc_date(loaded_at), dates_in_tolerance)
        .distinct()
        .collect()
    )
    # New accesses need all query log rows within the tolerance; pending accesses need only the new ones.
    query_load_dates: set[date] = {
        day for is_access_row, _, days in date_ranges if is_access_row for day in days
    }
    pending_partitions = {
        f"{PENDING_PREFIX}{day}"
        for is_access_row, load_date, days in date_ranges
        for day in ([load_date] if is_access_row else days)
    }
    pending_partitions &= store.parts(COSTED_ACCESSES_TABLE).keys()

    accesses_df = batch_df.where(is_access).select(*ACCESS)
    query_log_df = store.read(ARRIVED_LOG_ROWS_TABLE, batch_df.schema).where(
        F.col("outcome_day").isin(query_load_dates)
    )
    if pending_partitions:
        accesses_df = accesses_df.unionByName(
            store.read_parts(
                COSTED_ACCESSES_TABLE, pending_partitions, COSTED_ACCESSES_SCHEMA
            ).select(*ACCESS)
        )
        query_log_df = query_log_df.unionByName(batch_df.where(~is_access))

    is_pending = ~F.col("matched") & F.isnotnull("query_id") & loaded_at.isNotNull()
    partition_col = F.when(
        is_pending, F.concat(F.lit(PENDING_PREFIX), to_utc_date(loaded_at))
    ).otherwise(batch_name)
    joined_df = join_query_outcomes(accesses_df, query_log_df, tolerance).withColumn(
        "part", partition_col
    )
    store.replace_parts(
        COSTED_ACCESSES_TABLE,
        repartition_for_write(joined_df, "part"),
        F.col("part"),
        {batch_name, *pending_partitions},
    )
