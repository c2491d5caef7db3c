"""Derive an approximate access log from SQL query text, for accounts without a native access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.session import repartition_small_input

# The letter above U+FFFF is redundant in the character class, but makes Java's lookbehind use whole code points.
_IDENTIFIER_CHAR_PATTERN = "[\\p{L}0-9_$\U00020000]"
_IDENTIFIER_PATTERN = f"{_IDENTIFIER_CHAR_PATTERN}++"
# FROM or JOIN, not preceded by an identifier character. Matching the first letter first speeds up the regex scan.
_KEYWORD_PATTERN = f"[FfJj](?<!{_IDENTIFIER_CHAR_PATTERN}.)(?i:(?<=F)ROM|(?<=J)OIN)"
_TABLE_REFERENCE_PATTERN = rf"{_KEYWORD_PATTERN}[ \t\r\n]++({_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN})"


def derive_access_log(query_log: DataFrame) -> DataFrame:
    """Return one access log row per query, listing the three-part names after FROM or JOIN as tables.

    This uses a regex rather than a SQL parser: it also matches names in comments and literals, and misses
    quoted names, partially qualified names and names after a comma. Names are extracted before
    deduplication, so the query text is not part of that shuffle.
    """
    matches = F.regexp_extract_all(
        F.coalesce("query_text", F.lit("")), F.lit(_TABLE_REFERENCE_PATTERN), 1
    )
    uppercase_names = F.array_remove(
        F.split(F.upper(F.array_join(matches, " ")), " "), ""
    )
    object_names = F.sort_array(F.array_distinct(uppercase_names)).alias("objectName")
    object_domains = F.array_repeat(F.lit("Table"), F.size("objectName")).alias(
        "objectDomain"
    )
    passthrough_cols = ["query_id", "query_start_time", "user_name"]
    queries = (
        repartition_small_input(query_log, splits_per_core=0.5)
        .select(*passthrough_cols, object_names)
        .distinct()
    )
    return queries.select(
        *passthrough_cols,
        F.arrays_zip(object_domains, "objectName").alias("base_objects_accessed"),
    )
