"""Parse, validate and load access records exported as JSON lines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions import strict_json
from waveplan.functions.strict_json import (
    STRING_MARKER,
    may_be_other_than_string,
    with_json_object,
)
from waveplan.functions.times import parse_instant
from waveplan.session import repartition_small_input
from waveplan.sources.merges import insert_new
from waveplan.sources.store import Store
from waveplan.sources.tables import ACCESSED_OBJECTS_TYPE

RECORDS_TABLE = "access_records"
QUARANTINE_TABLE = "access_quarantine"
MERGED_LOG_TABLE = "access_log"

RECORD_COLUMNS = ["query_id", "query_start_time", "user_name", "base_objects_accessed"]

# Any JSON value parses as a string, so these three fields never cause a schema mismatch.
_SCALAR_FIELDS_SCHEMA = "query_id string, query_start_time string, user_name string"
_RECORD_SCHEMA = (
    f"{_SCALAR_FIELDS_SCHEMA}, base_objects_accessed {ACCESSED_OBJECTS_TYPE}"
)
_OBJECT_FIELDS = ("objectDomain", "objectName")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the four record columns, which are null for rejected lines.

    Only lines that do not match the record schema are reparsed, without the objects array,
    to determine the reject reason.
    """
    payload = F.col("payload")
    is_malformed = F.isnull("record")
    parsed = with_json_object(
        repartition_small_input(lines), "record", payload, _RECORD_SCHEMA
    )
    parsed = with_json_object(
        parsed, "head", F.when(is_malformed, payload), _SCALAR_FIELDS_SCHEMA
    ).withColumns(
        {
            "query_id": F.coalesce("record.query_id", "head.query_id"),
            "query_start_time": parse_instant(
                F.coalesce("record.query_start_time", "head.query_start_time")
            ),
            "user_name": F.col("record.user_name"),
            "base_objects_accessed": F.col("record.base_objects_accessed"),
        }
    )
    parsed = _preserve_numeric_literals(_nullify_non_string_ids(parsed))
    reject_reason = (
        F.when(is_malformed & F.isnull("head"), "bad_json")
        .when(F.coalesce("query_id", F.lit("")) == "", "no_query_id")
        .when(F.isnull("query_start_time"), "bad_time")
        .when(is_malformed, "bad_objects")
    )
    record_cols = (
        F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
        for name in RECORD_COLUMNS
    )
    return parsed.withColumn("reject_reason", reject_reason).select(
        *lines.columns, "reject_reason", *record_cols
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed.where(F.col("reject_reason").isNull()).select(
        "line_id", *RECORD_COLUMNS
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with the columns needed to locate and fix them."""
    invalid_lines = parsed.where(F.col("reject_reason").isNotNull())
    return invalid_lines.select("line_id", "file_name", "payload", "reject_reason")


@contextmanager
def screened(lines: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Quarantine rejected lines idempotently and yield all parsed lines, cached until the context exits."""
    parsed = parse_lines(lines)
    parsed = parsed.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )
    parsed.persist()
    try:
        insert_new(store, QUARANTINE_TABLE, rejected(parsed).distinct(), ["line_id"])
        yield parsed
    finally:
        parsed.unpersist()


def load_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Load new lines into the store and return all stored lines, both valid and quarantined."""
    with screened(lines, store) as parsed:
        insert_new(store, RECORDS_TABLE, filter_valid_records(parsed), ["line_id"])
    records = store.read(RECORDS_TABLE, filter_valid_records(parsed).schema)
    quarantine = store.read(QUARANTINE_TABLE, rejected(parsed).schema)
    all_lines = records.unionByName(quarantine, allowMissingColumns=True)
    return all_lines.select("line_id", "reject_reason", *RECORD_COLUMNS)


def merge_into_log(
    access_log: DataFrame, records: DataFrame, store: Store
) -> DataFrame:
    """Insert one record per ``query_id`` missing from the stored log, and return the merged log.

    The first merge initializes the stored log from ``access_log``. Later merges only append.
    """
    log_records = access_log.select(
        *RECORD_COLUMNS,
        F.lit("log").alias("origin"),
        F.lit(None).cast("long").alias("line_id"),
    )
    if not store.exists(MERGED_LOG_TABLE):
        store.append(MERGED_LOG_TABLE, log_records, "log")
    deduplicated = (
        records.groupBy("query_id")
        .agg(
            F.min_by(F.struct(*RECORD_COLUMNS[1:], "line_id"), "line_id").alias("first")
        )
        .select("query_id", "first.*", F.lit("export").alias("origin"))
    )
    insert_new(
        store, MERGED_LOG_TABLE, deduplicated.select(*log_records.columns), ["query_id"]
    )
    return store.read(MERGED_LOG_TABLE, log_records.schema)


def _nullify_non_string_ids(parsed: DataFrame) -> DataFrame:
    """Set ``query_id`` to null where it was not a JSON string. Only ambiguous lines are reparsed."""
    is_ambiguous = may_be_other_than_string(F.col("query_id"))
    marked_payload = F.when(is_ambiguous, strict_json.mark_strings(F.col("payload")))
    parsed = with_json_object(
        parsed, "marked", marked_payload, f"{STRING_MARKER}query_id string"
    )
    validated_id = strict_json.unmark_string(F.col(f"marked.{STRING_MARKER}query_id"))
    return parsed.withColumn(
        "query_id", F.when(is_ambiguous, validated_id).otherwise(F.col("query_id"))
    )


def _preserve_numeric_literals(parsed: DataFrame) -> DataFrame:
    """Preserve the original text of JSON numbers in the user and object fields. Only ambiguous lines are reparsed."""
    payload = F.col("payload")
    objects = F.col("base_objects_accessed")
    field_values = F.concat(
        F.array("user_name"),
        *(F.coalesce(objects[name], F.array()) for name in _OBJECT_FIELDS),
    )
    sentinel = F.concat(F.lit("x"), F.md5(payload))
    parsed = parsed.withColumn(
        "doubtful", F.explode(F.array(F.exists(field_values, may_be_other_than_string)))
    )
    quoted_payload = F.when(
        F.col("doubtful"), strict_json.quote_numbers(payload, sentinel)
    )
    parsed = with_json_object(parsed, "exact", quoted_payload, _RECORD_SCHEMA)

    def unquote_entry(entry: Column) -> Column:
        fields = (
            strict_json.unquote_numbers(entry[name], sentinel).alias(name)
            for name in _OBJECT_FIELDS
        )
        return F.when(entry.isNotNull(), F.struct(*fields))

    restored_cols = {
        "user_name": strict_json.unquote_numbers(F.col("exact.user_name"), sentinel),
        "base_objects_accessed": F.transform(
            "exact.base_objects_accessed", unquote_entry
        ),
    }
    return parsed.withColumns(
        {name: F.coalesce(value, name) for name, value in restored_cols.items()}
    )
