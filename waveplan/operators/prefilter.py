"""Bloom filter prefiltering to drop non-matching rows before a join's shuffle.

One side's join keys are aggregated into a blocked Bloom filter, with all bits for a key in one 64-bit word.
The filter has at most `BLOOM_FILTER_WORDS` rows regardless of key count, so it can always be broadcast.
It has no false negatives. The false positive rate is about 1 in 30 at 4 million keys and over half at
25 million; on larger clusters, increase the size with ``spark.waveplan.filterWords``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 2**19
BITS_PER_KEY = 4


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in ``keys_df``, plus some false positives, without shuffling ``df``."""
    return df.join(*_build_bloom_filter(keys_df, key, df), "left_semi")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join with a Bloom prefilter, so little more than the result is shuffled. Scans ``keys_df`` twice."""
    return apply_bloom_filter(df, keys_df, key).join(
        keys_df.select(key), key, "left_semi"
    )


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join wide rows with a low match rate, shuffling only the candidate matches. Scans both sides twice."""
    unmatched = df.join(*_build_bloom_filter(lookup, key, df), "left_anti")
    return (
        apply_bloom_filter(df, lookup, key)
        .join(lookup, key, "left")
        .unionByName(unmatched, allowMissingColumns=True)
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit ``bit_index`` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _build_bloom_filter(
    keys_df: DataFrame, key: str, probe_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter for ``keys_df`` and the join condition that tests ``probe_df`` against it."""
    num_words = int(
        probe_df.sparkSession.conf.get(
            "spark.waveplan.filterWords", str(BLOOM_FILTER_WORDS)
        )
    )
    word_col, bits_col = (
        unique_column_name(probe_df, name) for name in ("filter_word", "filter_bits")
    )
    key_hash = F.xxhash64(F.col(key).try_cast(probe_df.select(key).schema[0].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(num_words))
    key_mask = reduce(
        Column.bitwiseOR,
        (bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY)),
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    return F.broadcast(bloom_filter), (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
