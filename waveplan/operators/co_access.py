"""Find pairs of objects that are frequently read by the same query.

Counts are exact, yet a query that scans thousands of objects does not explode into millions of rows. A
*narrow* query has a small, bounded number of pairs, which are counted directly. For *wide* queries, a prefix
filter excludes each object's widest queries, which are looked up only for pairs that can still reach the
threshold. The remaining reads are self-joined in tiles of bounded size, distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveplan.operators.access import with_full_name
from waveplan.session import (
    checkpoint_to_storage,
    get_target_parallelism,
    write_and_reread,
)

MAX_NARROW_QUERY_OBJECTS = 16
BLOCK_OBJECTS = 256

PAIR_COLUMNS = ["object_a", "object_b"]


def find_co_accessed_pairs(
    accesses: DataFrame,
    min_shared: int,
    max_narrow_objects: int = MAX_NARROW_QUERY_OBJECTS,
) -> DataFrame:
    """Return every object pair read by at least ``min_shared`` queries, with that count and its Jaccard similarity."""
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    baskets_df = write_and_reread(_build_baskets(accesses, max_narrow_objects))
    frequent_objects_df = write_and_reread(
        baskets_df.select(F.explode("objects").alias("full_name"), "is_wide")
        .groupBy("full_name")
        .agg(F.count("*").alias("queries"), F.count_if("is_wide").alias("wide_queries"))
        .where(F.col("queries") >= min_shared)
    )
    wide_reads_df = write_and_reread(
        _deduplicate_wide_queries(baskets_df.where("is_wide"))
    )
    wide_reads_df = write_and_reread(
        _apply_prefix_filter(wide_reads_df, frequent_objects_df, min_shared)
    )

    pairs_df = _generate_narrow_pairs(baskets_df.where("NOT is_wide")).unionByName(
        _generate_wide_pairs(wide_reads_df.where("NOT aside"))
    )
    pair_counts_df = pairs_df.groupBy(*PAIR_COLUMNS).agg(
        F.sum("paired").alias("paired")
    )
    for side in "ab":
        pair_counts_df = pair_counts_df.join(
            frequent_objects_df.toDF(
                f"object_{side}", f"queries_{side}", f"wide_{side}"
            ),
            f"object_{side}",
        )
    candidates_df = checkpoint_to_storage(
        pair_counts_df.where(
            F.col("paired") + F.least("wide_a", "wide_b") >= min_shared
        )
    )

    shared_count = F.col("paired") + F.zeroifnull("unpaired")
    jaccard = shared_count / (F.col("queries_a") + F.col("queries_b") - shared_count)
    return (
        candidates_df.join(
            _count_excluded_shared_queries(candidates_df, wide_reads_df),
            PAIR_COLUMNS,
            "left",
        )
        .where(shared_count >= min_shared)
        .select(
            *PAIR_COLUMNS,
            shared_count.alias("shared_queries"),
            jaccard.alias("overlap"),
        )
    )


def _build_baskets(accesses: DataFrame, max_narrow_objects: int) -> DataFrame:
    """Return one row per narrow query with its sorted ``objects``, and one row per object for each wide query."""
    reads_df = (
        with_full_name(accesses.where(F.isnotnull("query_id")))
        .select("query_id", "full_name")
        .distinct()
    )
    flagged_df = reads_df.withColumn(
        "is_wide",
        F.count("*").over(Window.partitionBy("query_id")) > max_narrow_objects,
    )
    grouped = flagged_df.groupBy(
        "query_id",
        "is_wide",
        F.when(F.col("is_wide"), F.col("full_name")).alias("full_name"),
    )
    return grouped.agg(F.sort_array(F.collect_list("full_name")).alias("objects"))


def _generate_narrow_pairs(baskets_df: DataFrame) -> DataFrame:
    exploded_df = baskets_df.select(
        "objects", F.posexplode("objects").alias("place", "object_a")
    )
    remaining_objects = F.slice("objects", F.col("place") + 2, F.size("objects"))
    return exploded_df.select(
        "object_a",
        F.explode(remaining_objects).alias("object_b"),
        F.lit(1).alias("paired"),
    )


def _deduplicate_wide_queries(reads_df: DataFrame) -> DataFrame:
    """Deduplicate queries that read the same objects, such as dashboard refreshes, and count them in ``runs``.

    Object sets are compared by their size and a 192-bit digest, so they never have to be collected.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "full_name")) for seed in range(3))
    )
    distinct_queries_df = (
        reads_df.groupBy("query_id")
        .agg(F.count("*").alias("width"), digest.alias("digest"))
        .groupBy("width", "digest")
        .agg(F.min("query_id").alias("query_id"), F.count("*").alias("runs"))
    )
    return reads_df.join(distinct_queries_df, "query_id").select(
        "query_id", "full_name", "width", "runs"
    )


def _apply_prefix_filter(
    wide_reads_df: DataFrame, frequent_objects_df: DataFrame, min_shared: int
) -> DataFrame:
    """Return the wide reads of frequent objects, flagging each object's widest queries as excluded (``aside``).

    Two objects with t shared queries still share one after each excludes its t - 1 widest (the prefix
    filter of set similarity joins). A few queries that scan every object therefore generate no candidate pairs.
    """
    reads_df = wide_reads_df.join(frequent_objects_df, "full_name", "left_semi")
    width_desc_window = Window.partitionBy("full_name").orderBy(
        F.desc("width"), "query_id"
    )
    # The row number limit is applied before the shuffle, so the running sum processes only a few rows.
    widest_df = reads_df.withColumn(
        "place", F.row_number().over(width_desc_window)
    ).where(F.col("place") < min_shared)
    exclusion_flags_df = widest_df.select(
        "query_id",
        "full_name",
        (F.sum("runs").over(width_desc_window) < min_shared).alias("aside"),
    )
    return reads_df.join(exclusion_flags_df, ["query_id", "full_name"], "left").fillna(
        {"aside": False}
    )


def _generate_wide_pairs(reads_df: DataFrame) -> DataFrame:
    """Generate the object pairs within each query by hashing objects into blocks and self-joining on block pairs."""
    num_blocks = F.ceil(F.col("width") / BLOCK_OBJECTS)
    object_block = F.pmod(F.xxhash64("full_name"), num_blocks)
    partner_block = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    tiled_df = reads_df.select(
        "query_id", object_block, partner_block, "full_name", "runs"
    )
    join_keys = ["query_id", "block_a", "block_b"]
    left_df = tiled_df.toDF(*join_keys, "object_a", "paired").repartition(
        get_target_parallelism(reads_df.sparkSession), *join_keys
    )
    right_df = tiled_df.drop("runs").toDF("query_id", "block_b", "block_a", "object_b")
    return (
        left_df.join(right_df.hint("shuffle_hash"), join_keys)
        .where("object_a < object_b")
        .select(*PAIR_COLUMNS, "paired")
    )


def _count_excluded_shared_queries(
    candidates_df: DataFrame, wide_reads_df: DataFrame
) -> DataFrame:
    """Count each pair's shared queries skipped by the prefix filter (``unpaired``), using the few excluded reads."""
    both_directions = F.array(
        *(
            F.struct(F.col(a).alias("full_name"), F.col(b).alias("other"))
            for a, b in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
        )
    )
    probes_df = candidates_df.where(F.least("wide_a", "wide_b") > 0).select(
        *PAIR_COLUMNS, F.inline(both_directions)
    )
    other_reads_df = wide_reads_df.select("query_id", "full_name", "aside").toDF(
        "query_id", "other", "other_aside"
    )
    matched_df = probes_df.join(wide_reads_df.where("aside"), "full_name").join(
        other_reads_df, ["query_id", "other"]
    )
    deduplicated_df = matched_df.where("NOT other_aside OR full_name = object_a")
    return deduplicated_df.groupBy(*PAIR_COLUMNS).agg(F.sum("runs").alias("unpaired"))
