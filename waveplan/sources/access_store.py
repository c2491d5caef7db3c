"""Stored accesses, partitioned by date and delivery ID, so that refreshes do not have to rescan the log."""

from __future__ import annotations

import logging
from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.session import repartition_for_write
from waveplan.sources.store import Store
from waveplan.sources.tables import QUERY_DATE

log = logging.getLogger(__name__)

ACCESS_STORE_TABLE = "kept_accesses"
ACCESS_STORE_SCHEMA = """
    query_date date, object_type string, object_path string,
    user_name string, query_id string, query_start_time timestamp_ntz"""
ACCESS_STORE_COLUMNS = [column.split()[0] for column in ACCESS_STORE_SCHEMA.split(",")]


def append(store: Store, accesses: DataFrame, delivery_id: str) -> None:
    """Atomically append a delivery's accesses, partitioned by date. Skip deliveries that are already stored."""
    if not any(
        _parse_delivery_id(part) == delivery_id
        for part in store.parts(ACCESS_STORE_TABLE)
    ):
        part = F.concat_ws("_", QUERY_DATE, F.lit(delivery_id))
        store.replace_parts(
            ACCESS_STORE_TABLE,
            repartition_for_write(accesses.select(*ACCESS_STORE_COLUMNS), QUERY_DATE),
            part,
        )


def read(
    store: Store, start_date: date | None = None, delivery_id: str | None = None
) -> DataFrame:
    """Read accesses, optionally filtered by start date and delivery. Files in pruned partitions are never listed.

    If a delivery has been compacted into a date partition, that whole partition is read in its place.
    """
    parts = [
        part
        for part in store.parts(ACCESS_STORE_TABLE)
        if not start_date or _parse_partition_date(part) >= start_date.isoformat()
    ]
    if delivery_id:
        parts = [
            name
            for part in parts
            if _parse_delivery_id(part) == delivery_id
            for name in (part, _parse_partition_date(part))
        ]
    return store.read_parts(ACCESS_STORE_TABLE, set(parts), ACCESS_STORE_SCHEMA)


def expire_and_compact(store: Store, start_date: date | None) -> None:
    """Drop partitions before ``start_date`` and compact each remaining date's deliveries into well-sized files.

    Both happen in one atomic write, so an interruption changes nothing. Dates with one partition are not rewritten.
    `Store.release` then deletes this run's unreferenced files and reports the others for a retention policy.
    """
    store.newest_version(ACCESS_STORE_TABLE)
    parts_by_date = defaultdict(list)
    for part in store.filled_parts(ACCESS_STORE_TABLE):
        parts_by_date[_parse_partition_date(part)].append(part)
    expired = {
        part
        for day, parts in parts_by_date.items()
        if start_date and day < start_date.isoformat()
        for part in parts
    }
    fragmented = {
        part for parts in parts_by_date.values() if len(parts) > 1 for part in parts
    } - expired
    if expired or fragmented:
        compacted = repartition_for_write(
            store.read_parts(ACCESS_STORE_TABLE, fragmented, ACCESS_STORE_SCHEMA),
            QUERY_DATE,
        )
        store.replace_parts(
            ACCESS_STORE_TABLE,
            compacted,
            F.col(QUERY_DATE).cast("string"),
            expired | fragmented,
        )
    for path in store.release(ACCESS_STORE_TABLE):
        log.info("No longer read: %s", path)


def _parse_partition_date(part: str) -> str:
    return part.partition("_")[0]


def _parse_delivery_id(part: str) -> str:
    return part.partition("_")[2]
