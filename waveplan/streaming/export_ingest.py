"""Streaming ingestion of exported JSON lines into a deduplicated access table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waveplan.operators.access import (
    ACCESS_COLUMNS,
    extract_accesses,
    split_path,
    with_query_date,
)
from waveplan.operators.daily_usage import collect_distinct_dates
from waveplan.settings import Settings
from waveplan.sources.access_export import filter_valid_records, screened
from waveplan.sources.store import Store
from waveplan.sources.tables import QUERY_DATE
from waveplan.streaming import micro_batches

EXPORTED_ACCESSES_TABLE = "exported_accesses"
EXPORTED_ACCESSES_SCHEMA = """
    object_type string, database_name string, schema_name string, object_name string,
    user_name string, query_id string, query_start_time timestamp_ntz"""


def start_export_ingest(
    line_stream: DataFrame, settings: Settings, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends new accesses and quarantines each rejected line once.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the target table to
    avoid unbounded streaming state. Only stored rows for the dates in the batch are compared.
    """

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with screened(batch_df, store) as parsed_df:
            accesses_df = with_query_date(
                split_path(
                    extract_accesses(filter_valid_records(parsed_df), settings)
                ).select(*ACCESS_COLUMNS)
            )
            new_df = accesses_df.distinct()
            if store.exists(EXPORTED_ACCESSES_TABLE):
                date_filter = F.col(QUERY_DATE).isin(
                    collect_distinct_dates(accesses_df, QUERY_DATE)
                )
                new_df = new_df.subtract(
                    store.read(EXPORTED_ACCESSES_TABLE, accesses_df.schema).where(
                        date_filter
                    )
                )
            store.append(
                EXPORTED_ACCESSES_TABLE, new_df.sortWithinPartitions(QUERY_DATE)
            )

    return micro_batches.start(
        line_stream, store, EXPORTED_ACCESSES_TABLE, process_batch, every
    )


def read_exported_accesses(store: Store) -> DataFrame:
    """Read the accesses ingested so far."""
    return store.read(EXPORTED_ACCESSES_TABLE, EXPORTED_ACCESSES_SCHEMA)
