"""Skew-resistant joins and window functions for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.session import checkpoint_to_storage, write_and_reread

ROWS_PER_SALT = 200_000
MAX_SALTED_KEYS = 20_000
NUM_KEY_BUCKETS = 2**14
MAX_BROADCAST_BYTES = 32 * 2**20
BANDS_PER_DOUBLING = 64


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    """
    return aggregated.hint("rebalance")


def find_hot_keys(key_counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of ``salts`` each needs.

    At most `MAX_SALTED_KEYS` are returned; a key cut off by this limit has under ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    hot_keys = (
        key_counts.where(F.col(count_col) > ROWS_PER_SALT)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_SALTED_KEYS)
    )
    return hot_keys.select(key, F.ceil(F.col(count_col) / ROWS_PER_SALT).alias("salts"))


def find_hot_buckets(
    df: DataFrame, *key_fanouts: tuple[Column | str, int]
) -> list[list[int]]:
    """Return each key's hash buckets that have too many rows for one task, in a single pass over ``df``.

    Each key is paired with its fan-out: the number of rows a task produces per input row. Rows are counted
    eagerly in `NUM_KEY_BUCKETS` buckets per key, so no key values are shuffled or collected.
    """
    bucket_structs = (
        F.struct(
            (key_index * NUM_KEY_BUCKETS + _hash_bucket(key)).alias("number"),
            F.lit(fanout).alias("copies"),
        )
        for key_index, (key, fanout) in enumerate(key_fanouts)
    )
    bucket_sizes = (
        df.select(F.inline(F.array(*bucket_structs)))
        .groupBy("number")
        .agg(F.sum("copies").alias("size"))
    )
    hot_buckets = [
        divmod(bucket_id, NUM_KEY_BUCKETS)
        for bucket_id, _ in bucket_sizes.where(F.col("size") > ROWS_PER_SALT).collect()
    ]
    return [
        [
            bucket
            for bucket_key_index, bucket in hot_buckets
            if bucket_key_index == key_index
        ]
        for key_index in range(len(key_fanouts))
    ]


def is_in_hot_bucket(
    df: DataFrame, key: Column | str, hot_buckets: list[int] | None = None
) -> Column:
    """Return a predicate that matches all keys in hot buckets, including every key with too many rows for one task.

    Counts the rows eagerly unless ``hot_buckets`` from `find_hot_buckets` is provided.
    """
    if hot_buckets is None:
        [hot_buckets] = find_hot_buckets(df, (key, 1))
    return _hash_bucket(key).isin(hot_buckets) if hot_buckets else F.lit(False)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on a key, salting the keys from `find_hot_keys` to spread their rows across tasks, even exact duplicates.

    Only the bounded list of hot keys is broadcast. Their lookup rows are replicated for each salt,
    so a right join may also return such a row as unmatched.
    """
    num_salts = F.coalesce("salts", F.lit(1))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn("salt", salt)
    replicated_lookup = lookup.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated_lookup.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def auto_salted_join(
    materialized_df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run `salted_join`, detecting hot keys by counting rows per key. Scans ``materialized_df`` twice."""
    return salted_join(
        materialized_df,
        lookup,
        key,
        find_hot_keys(materialized_df.groupBy(key).count(), key, "count"),
        how,
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join to a lookup table that has one row per key and the number of matching rows in ``count_col``.

    Broadcasts the lookup table if its estimated size is at most `MAX_BROADCAST_BYTES`, and salts the join otherwise.
    """
    lookup = checkpoint_to_storage(lookup)
    lookup_values = lookup.drop(count_col)
    row_bytes = F.octet_length(
        F.struct(*lookup_values.columns).cast("string")
    ) + 16 * len(lookup_values.columns)
    if (lookup_values.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_values), key)
    return salted_join(df, lookup_values, key, find_hot_keys(lookup, key, count_col))


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    having: Column | str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add ``group_rows`` and other per-key aggregates, like a window aggregation but with hot keys salted.

    Rows with a null key, or in groups that fail ``having``, are dropped by an inner join and get null
    aggregates in a left join. Scans ``df`` twice.
    """
    group_stats = write_and_reread(
        df.groupBy(key).agg(F.count("*").alias("group_rows"), *aggregates).where(having)
    )
    return salted_join(
        df, group_stats, key, find_hot_keys(group_stats, key, "group_rows"), how
    )


def with_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the zero-based row index in sort order. Only partition sizes are collected to the driver."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These IDs store the partition ID in the upper bits and the row index within the partition in the lower 33.
    indexed = write_and_reread(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", 33).cast("int")
    local_index = F.col("position").bitwiseAND(2**33 - 1)
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return indexed.withColumn(
        "position", F.get(F.lit(list(partition_offsets)), partition_id) + local_index
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, equivalent to ``lag(value_col)`` within each key. Requires a unique order and non-null values.

    Rows are range-partitioned evenly, splitting a key across partitions if needed. Only each key's
    first and last row per partition are brought together to fill in the lag across partition boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "stretch", F.spark_partition_id()
    )
    local_window = Window.partitionBy(*keys, "stretch").orderBy(*order_by)
    lagged = partitioned.withColumns(
        {
            "previous": F.lag(value_col).over(local_window),
            "next": F.lead("stretch").over(local_window),
        }
    )
    # Interior rows keep their partition ID. Boundary rows get null, which puts them in one window partition per key.
    interior_partition_id = F.when(
        F.isnotnull("previous") & F.isnotnull("next"), F.col("stretch")
    )
    boundary_window = Window.partitionBy(*keys, interior_partition_id).orderBy(
        *order_by
    )
    filled = lagged.withColumn(
        "previous", F.coalesce("previous", F.lag(value_col).over(boundary_window))
    )
    return filled.drop("stretch", "next")


def with_rank(df: DataFrame, keys: Sequence[str], score: str, rank: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with the same key and a higher score. Scores must not be null.

    Avoids putting all of a key's rows in one window partition. Rows are counted per distinct score, scores
    are ranked within narrow logarithmic bands, and only the band totals are accumulated across a key.
    """
    band = F.floor(F.signum(score) * F.log2(F.abs(score) + 1) * BANDS_PER_DOUBLING)
    score_counts = checkpoint_to_storage(
        df.groupBy(*keys, score)
        .agg(F.count("*").alias("tied"))
        .withColumn("band", band)
    )

    def count_higher_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        descending_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col)
        )
        return F.sum("tied").over(descending_window) - F.col("tied")

    band_counts = score_counts.groupBy(*keys, "band").agg(F.sum("tied").alias("tied"))
    band_offsets = band_counts.select(
        *keys, "band", count_higher_rows(keys, "band").alias("offset")
    )
    ranks = score_counts.join(band_offsets, [*keys, "band"]).select(
        *keys,
        score,
        (1 + F.col("offset") + count_higher_rows([*keys, "band"], score)).alias(rank),
    )
    return df.join(ranks, [*keys, score]).select(*df.columns, rank)


def _hash_bucket(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_KEY_BUCKETS))
