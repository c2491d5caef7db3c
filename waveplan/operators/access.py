"""Convert the raw access log into *accesses*: one row per model read by a query from a counted user.

An access identifies its model by ``object_path`` and ``object_type``, and keeps the other columns of its
log row. None of these transformations shuffle, so they also work on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions import names
from waveplan.functions.times import to_utc_date, moment
from waveplan.settings import Settings
from waveplan.sources.tables import QUERY_DATE

OBJECT_KEY = ["object_path", "object_type"]
OBJECT_COLUMNS = ["database_name", "schema_name", "object_name", "object_type"]
ACCESS_COLUMNS = [
    "object_type",
    "database_name",
    "schema_name",
    "object_name",
    "user_name",
    "query_id",
    "query_start_time",
]


def in_window(window_start: datetime | None) -> Column:
    """Check whether a query started at or after the given time. There is no upper bound."""
    start_time = F.col("query_start_time")
    return (
        start_time.isNotNull()
        if window_start is None
        else start_time >= moment(window_start)
    )


def filter_to_window(df: DataFrame, window_start: datetime | None) -> DataFrame:
    """Keep the rows that satisfy `in_window`. If `QUERY_DATE` is present, earlier days are pruned from the scan."""
    if window_start and QUERY_DATE in df.columns:
        df = df.where(F.col(QUERY_DATE) >= window_start.date())
    return df.where(in_window(window_start))


def with_query_date(df: DataFrame, output_col: str = QUERY_DATE) -> DataFrame:
    """Add the UTC date on which each query started."""
    return df.withColumn(output_col, to_utc_date("query_start_time"))


def is_system_user(user_names: Sequence[str]) -> Column:
    """Check whether the user is one of the named accounts."""
    return F.col("user_name").isin(*user_names) if user_names else F.lit(False)


def is_service_user(patterns: Sequence[str]) -> Column:
    """Check whether the user matches one of the LIKE patterns."""
    user, matched = F.col("user_name"), F.lit(False)
    for pattern in patterns:
        # A pattern with '_' is evaluated as a regular expression. Relaxing it to '%' gives a cheap
        # prefix or suffix check, which short-circuits the regex for nearly every row.
        relaxed_pattern = pattern if "\\" in pattern else re.sub("[%_]+", "%", pattern)
        matched |= user.like(relaxed_pattern) & user.like(pattern)
    return matched


def is_excluded_user(settings: Settings) -> Column:
    """Check whether the user is a system or service account."""
    return is_system_user(settings.excluded_users) | is_service_user(
        settings.excluded_user_patterns
    )


def is_counted_user(settings: Settings) -> Column:
    """Check whether the user's reads count towards usage."""
    user = F.col("user_name")
    is_included = ~is_excluded_user(settings)
    return (
        user.isNull() | is_included
        if settings.count_unknown_users
        else user.isNotNull() & is_included
    )


def is_model(domains: Sequence[str]) -> Column:
    """Check whether the object type is one of the given domains (case-sensitive)."""
    return F.col("object_type").isin(*domains)


def in_scope(database: Column, schema: Column, settings: Settings) -> Column:
    """Check whether an object passes the database allow-list and the schema deny-list."""
    allowed = (
        F.lit(True)
        if settings.databases is None
        else database.isin(*settings.databases)
    )
    return (
        allowed & ~schema.isin(*settings.excluded_schemas)
        if settings.excluded_schemas
        else allowed
    )


def path_in_scope(settings: Settings) -> Column:
    """Apply `in_scope` to the database and schema in ``object_path``."""
    return in_scope(
        names.path_part("object_path", 1), names.path_part("object_path", 2), settings
    )


def explode_accessed_objects(
    access_log: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per accessed object, including duplicates, with ``logged_name`` and the `OBJECT_KEY` columns.

    With ``keep_empty``, a log row with no accessed objects is kept as a single row.
    """
    explode = F.explode_outer if keep_empty else F.explode
    entries_df = access_log.withColumn("entry", explode("base_objects_accessed"))
    return entries_df.withColumns(
        {
            "object_type": F.col("entry.objectDomain"),
            "logged_name": F.col("entry.objectName"),
            "object_path": names.extract_object_path(F.col("entry.objectName")),
        }
    ).drop("entry", "base_objects_accessed")


def extract_counted_entries(access_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the accessed objects that pass the time, user and object type filters, without validating names."""
    filtered_df = filter_to_window(access_log, settings.window_start).where(
        is_counted_user(settings)
    )
    return explode_accessed_objects(filtered_df).where(is_model(settings.domains))


def extract_accesses(access_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the counted entries that have a valid object name and are in scope."""
    is_valid_object = names.has_object_name("logged_name") & path_in_scope(settings)
    return (
        extract_counted_entries(access_log, settings)
        .where(is_valid_object)
        .drop("logged_name")
    )


def extract_quoted_name_accesses(
    access_log: DataFrame, settings: Settings
) -> DataFrame:
    """Return accesses with `OBJECT_COLUMNS`, treating a dot inside double quotes as part of the identifier."""
    logged_name = F.col("logged_name")
    path_parts = {
        column: names.unquoted_path_part(logged_name, n)
        for n, column in enumerate(OBJECT_COLUMNS[:3], 1)
    }
    return (
        extract_counted_entries(access_log, settings)
        .where(names.is_quoted_path(logged_name))
        .withColumns(path_parts)
        .where(in_scope(F.col("database_name"), F.col("schema_name"), settings))
        .select(*ACCESS_COLUMNS)
    )


def split_path(df: DataFrame, name_col: str = "object_name") -> DataFrame:
    """Replace ``object_path`` with database, schema and object name columns at the same position."""
    column_names = ("database_name", "schema_name", name_col)
    path_parts = [
        names.path_part("object_path", n).alias(column)
        for n, column in enumerate(column_names, 1)
    ]
    path_index = df.columns.index("object_path")
    return df.select(
        *df.columns[:path_index], *path_parts, *df.columns[path_index + 1 :]
    )


def with_full_name(df: DataFrame) -> DataFrame:
    """Add ``full_name``, a normalized key that identifies an object regardless of letter case and object type."""
    return df.withColumn("full_name", F.upper("object_path"))
