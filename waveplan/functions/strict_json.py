"""JSON parsing that accepts well-formed objects only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
STRING_MARKER = "s_"
_STRING_BODY_PATTERN = r'(?s:[^"\\]++|\\.)*+'


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse the JSON object in ``text`` into a struct column ``output_col`` with schema ``fields_ddl``.

    The column is null unless the text is exactly one well-formed object that matches the schema.
    ``from_json`` alone ignores trailing content after the first value, so the text is wrapped in
    an envelope ending in its own checksum and is accepted only if the parser reaches that checksum.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"body":['), text, F.lit('],"end":'), checksum.cast("string"), F.lit("}")
    )
    parse_expr = F.from_json(
        envelope,
        f"body array<struct<{fields_ddl}>>, end bigint, broken string",
        JSON_OPTIONS,
    )
    parsed = F.col(output_col)
    is_valid = (
        parsed["broken"].isNull()
        & (parsed["end"] == checksum)
        & (F.size(parsed["body"]) == 1)
    )
    # The explode stops Catalyst from inlining from_json into every filter and projection that uses it.
    parsed_df = df.withColumn(output_col, F.explode(F.array(parse_expr)))
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(parsed["body"], 0)))


def mark_strings(text: Column) -> Column:
    """Prefix every string in the JSON text, including object keys, with `STRING_MARKER`.

    Any JSON value can be parsed as a string. The marker shows whether it was originally a JSON string.
    """
    return F.regexp_replace(text, f'"({_STRING_BODY_PATTERN})"', f'"{STRING_MARKER}$1"')


def unmark_string(value: Column) -> Column:
    """Strip the marker added by `mark_strings`, or return null if the value was not a JSON string."""
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def may_be_other_than_string(value: Column) -> Column:
    """Check whether a value parsed as a string could be the serialized form of another JSON type."""
    return value.rlike(r'\A(?:["\[{]|(?:true|false|-?\d++(?:\.\d++)?(?:E-?\d++)?)\z)')


def quote_numbers(text: Column, sentinel: Column) -> Column:
    """Convert each number in well-formed JSON to a string wrapped in ``sentinel`` to avoid precision loss."""
    prefix_pattern = f'((?:"{_STRING_BODY_PATTERN}"|[^"0-9-]++)*+)'
    replacement = F.concat(F.lit('$1"'), sentinel, F.lit("$2"), sentinel, F.lit('"'))
    return F.regexp_replace(
        text, F.lit(rf"\G{prefix_pattern}([0-9-][0-9.eE+-]*+)"), replacement
    )


def unquote_numbers(value: Column, sentinel: Column) -> Column:
    """Restore the original number literals in a value parsed from the output of `quote_numbers`."""
    return F.regexp_replace(
        value, F.concat(F.lit('"?'), sentinel, F.lit('"?')), F.lit("")
    )
