"""Aggregate a group's members, such as an object's users, into a sorted, comma-separated list."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = ", "
SHARDS = 256


def concat_sorted(members: Column) -> Column:
    """Sort an array of names in code point order and join it into one string."""
    return F.array_join(F.sort_array(members), SEPARATOR)


def aggregate_member_list(
    members: DataFrame,
    keys: Sequence[str],
    member_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    max_chars: int | None = None,
) -> DataFrame:
    """Aggregate one row per key and distinct member into one row per key.

    ``member_col`` becomes the list, and each column in ``aggregations`` is aggregated over all members
    with its function, such as ``F.sum``.

    With ``max_chars``, the list is truncated without being fully materialized. A name can fall within
    the limit of the full list only if it does so within its own shard, so each shard emits just that
    prefix and the final aggregation receives at most `SHARDS` short lists per key.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    if max_chars is None:
        return members.groupBy(*keys).agg(
            concat_sorted(F.collect_list(member_col)).alias(member_col), *agg_exprs
        )

    preceding_window = (
        Window.partitionBy(*keys, "shard")
        .orderBy(member_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(
        F.sum(F.length(member_col) + len(SEPARATOR)).over(preceding_window)
    )
    shard_prefixes = (
        members.withColumn("shard", F.pmod(F.xxhash64(member_col), F.lit(SHARDS)))
        .withColumn(
            "leading", F.when(offset - len(SEPARATOR) < max_chars, F.col(member_col))
        )
        .groupBy(*keys, "shard")
        .agg(F.collect_list("leading").alias("head"), *agg_exprs)
    )
    truncated_list = F.left(
        concat_sorted(F.flatten(F.collect_list("head"))), F.lit(max_chars)
    )
    return shard_prefixes.groupBy(*keys).agg(
        truncated_list.alias(member_col), *agg_exprs
    )
