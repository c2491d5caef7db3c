"""Readers and declared schemas for the input tables.

A *source* is the location of the tables: either a directory containing ``<table>.parquet`` as a file
or a directory of files, or ``catalog:<schema>`` for tables and views in the session catalog.

A large access log should be partitioned by ``query_date``, the UTC date on which the query started,
so that partition pruning skips dates before the lookback window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from waveplan.functions.times import EPOCH, moment

ACCESS_HISTORY = "access_history"
QUERY_HISTORY = "query_history"
OBJECT_DEPENDENCIES = "object_dependencies"
ACCESS_EXPORT = "access_export"
CLASSIFIER_REPLIES = "classifier_replies"

ACCESSED_OBJECTS_TYPE = "array<struct<objectDomain:string,objectName:string>>"

SCHEMAS = {
    ACCESS_HISTORY: f"""
        query_id string, query_start_time timestamp_ntz, user_name string,
        base_objects_accessed {ACCESSED_OBJECTS_TYPE}, loaded_at timestamp_ntz""",
    QUERY_HISTORY: """
        query_id string, query_start_time timestamp_ntz, user_name string, query_text string,
        total_elapsed_time bigint, bytes_scanned bigint, rows_produced bigint,
        execution_status string, loaded_at timestamp_ntz""",
    OBJECT_DEPENDENCIES: """
        referenced_database string, referenced_schema string, referenced_object_name string,
        referencing_database string, referencing_schema string, referencing_object_name string,
        referencing_object_domain string""",
    ACCESS_EXPORT: "line_id bigint, file_name string, payload string",
    CLASSIFIER_REPLIES: """
        reply_id bigint, requested_at timestamp_ntz, label_kind string, database_name string,
        schema_name string, model_name string, prompt string, reply string""",
}

QUERY_DATE = "query_date"
CATALOG_PREFIX = "catalog:"


class SourceTableError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table with its declared columns, followed by its partition columns."""
    if source.startswith(CATALOG_PREFIX):
        return _cast_to_declared_schema(
            spark.table(_qualified_table_name(source, table)), table
        )
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def stream_table(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.startswith(CATALOG_PREFIX):
        return _cast_to_declared_schema(
            reader.table(_qualified_table_name(source, table)), table
        )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.schema(SCHEMAS[table]).parquet(
        f"{source}/{{{table}.parquet}}", recursiveFileLookup=True
    )


@dataclass(frozen=True)
class LoadInterval:
    """A load time range ``[start, end)``. Rows with a null ``loaded_at`` belong to an interval with no upper bound."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def named(cls, name: str) -> LoadInterval:
        """Parse an interval from its `name`."""
        return cls(
            *(
                datetime.min + timedelta(microseconds=int(bound))
                for bound in name.split("-")
            )
        )

    @property
    def name(self) -> str:
        """Both bounds, encoded as a valid directory name."""
        return "-".join(
            str((bound - datetime.min) // timedelta(microseconds=1))
            for bound in (self.start, self.end)
        )

    def holds(self) -> Column:
        """Return a predicate for the rows in this interval. It never evaluates to null."""
        at_or_after_start = (
            F.lit(True)
            if self.start == datetime.min
            else F.col("loaded_at") >= moment(self.start)
        )
        if self.end == datetime.max:
            return F.isnull("loaded_at") | at_or_after_start
        return (
            F.isnotnull("loaded_at")
            & at_or_after_start
            & (F.col("loaded_at") < moment(self.end))
        )

    def overlaps(self, other: LoadInterval) -> bool:
        """Return whether the two intervals overlap."""
        return self.start < other.end and other.start < self.end


def split_by_load_time(
    log_df: DataFrame, split_times: Sequence[datetime]
) -> Iterator[tuple[LoadInterval, DataFrame]]:
    """Split a log at the given load times, yielding each interval with its rows."""
    for bounds in pairwise(sorted({datetime.min, *split_times, datetime.max})):
        yield LoadInterval(*bounds), log_df.where(LoadInterval(*bounds).holds())


def compute_source_fingerprint(
    spark: SparkSession, source: str, tables: Iterable[str]
) -> int | None:
    """Hash the tables' file metadata to detect changes. Return None for a catalog source, where it is unavailable."""
    if source.startswith(CATALOG_PREFIX):
        return None
    files_df = spark.read.load(
        [f"{source}/{table}.parquet" for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def validate_tables(spark: SparkSession, source: str, tables: Iterable[str]) -> None:
    """Raise `SourceTableError` listing all errors if any table is unreadable or does not match its declared schema.

    Without this check, a column missing from the files would silently be read as null.
    """
    errors = [
        f"{table}: {error}"
        for table in tables
        for error in _find_schema_errors(spark, source, table)
    ]
    if errors:
        raise SourceTableError(
            f"Cannot use the tables in {source}. " + "; ".join(errors)
        )


def _find_schema_errors(spark: SparkSession, source: str, table: str) -> list[str]:
    try:
        if source.startswith(CATALOG_PREFIX):
            df = read_table(spark, source, table)
        else:
            df = spark.read.parquet(f"{source}/{table}.parquet")
    except AnalysisException as error:
        return [f"not readable ({error.getCondition()})"]
    actual_types = dict(_flatten_schema(df.schema))
    return [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _flatten_schema(StructType.fromDDL(SCHEMAS[table]))
        if actual_types.get(name) != expected_type
    ]


def _flatten_schema(schema: StructType, prefix: str = "") -> Iterable[tuple[str, str]]:
    for field in schema:
        name = prefix + field.name.lower()
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            yield from _flatten_schema(field.dataType.elementType, f"{name}.")
        else:
            yield name, field.dataType.simpleString()


def _qualified_table_name(source: str, table: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"


def _cast_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a catalog table to its declared schema.

    Connectors return arrays as JSON strings, timestamps with a time zone and counts as decimals.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    if QUERY_DATE in map(str.lower, df.columns):
        declared_schema.add(QUERY_DATE, DateType())
    df = df.select(*declared_schema.names)
    return df.select(
        *(
            _cast_column(*field_pair).alias(field_pair[1].name)
            for field_pair in zip(df.schema, declared_schema)
        )
    )


def _cast_column(actual_field: StructField, declared_field: StructField) -> Column:
    column = F.col(actual_field.name)
    if actual_field.dataType == declared_field.dataType:
        return column
    if isinstance(declared_field.dataType, ArrayType):
        return F.from_json(
            column if actual_field.dataType == StringType() else F.to_json(column),
            declared_field.dataType,
        )
    if actual_field.dataType == TimestampType():
        return F.timestamp_add("MICROSECOND", F.unix_micros(column), moment(EPOCH))
    return column.cast(declared_field.dataType)
