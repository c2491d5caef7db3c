"""Column expressions for parsing and building object names.

A *path* is ``database.schema.name`` as it appears in the access log. It stays a single string
through large shuffles and is split into parts only after the row count is reduced. A *full name* is
the upper-cased path, used as the join key between the access log and the dependency list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENTIFIER_PATTERN = r'([^."]++|"(?:[^"]++|"")++")'
_QUOTED_PATH_PATTERN = (
    rf"\A{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\z"
)


def extract_object_path(raw_name: Column) -> Column:
    """Return the first three dot-separated parts of a name. Dots inside quotes also count as separators."""
    return F.substring_index(raw_name, ".", 3)


def path_part(path: Column | str, position: int) -> Column:
    """Return the database (1), schema (2) or name (3) of a path, or an empty string if that part is missing."""
    return F.split_part(path, F.lit("."), F.lit(position))


def has_object_name(raw_name: str) -> Column:
    """Check that a name has a non-empty third part, searching only the first two parts."""
    after_second_dot = F.length(F.substring_index(raw_name, ".", 2)) + 2
    return ~F.substring(raw_name, after_second_dot, 1).isin("", ".")


def build_path(
    database: Column | str, schema: Column | str, name: Column | str
) -> Column:
    """Concatenate database, schema and name into a path; null if any part is null."""
    return F.concat(database, F.lit("."), schema, F.lit("."), name)


def full_name(
    database: Column | str, schema: Column | str, name: Column | str
) -> Column:
    """Return the upper-cased path as a case-insensitive object key; null if any part is null."""
    return F.upper(build_path(database, schema, name))


def is_quoted_path(raw_name: Column) -> Column:
    """Check that a name has exactly three non-empty parts, each either unquoted or double-quoted."""
    return raw_name.rlike(_QUOTED_PATH_PATTERN)


def unquoted_path_part(raw_name: Column, position: int) -> Column:
    """Extract and unquote one part of a name that satisfies `is_quoted_path`."""
    raw_part = F.regexp_extract(raw_name, _QUOTED_PATH_PATTERN, position)
    unquoted_part = F.replace(
        F.regexp_replace(raw_part, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    plain_part = F.substring_index(F.substring_index(raw_name, ".", position), ".", -1)
    return F.when(raw_name.contains('"'), unquoted_part).otherwise(plain_part)
