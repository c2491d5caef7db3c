"""Test shard assignment against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, sharding


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = list(prefix_sums)
    for _ in range(num_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize(
    ("groups", "shards", "key_range", "giant"),
    [
        (300, 16, 2**62, 0),
        (300, 7, 1_000, 0),
        (200, 16, 2**30, 20_000),
        (5, 16, 10, 0),
        (40, 1, 100, 0),
    ],
)
def test_plan_shards_minimizes_max_shard_size(spark, groups, shards, key_range, giant):
    rng = random.Random(groups + shards)
    keys = sorted({rng.randrange(-key_range, key_range) for _ in range(groups)})
    sizes = [rng.randint(1, 400) + giant * (i == 150) for i in range(len(keys))]
    rows = [
        (key, row_size)
        for key, size in zip(keys, sizes)
        for row_size in (size // 2, size - size // 2)
        if row_size
    ]
    plan = sharding.plan_shards(
        spark.createDataFrame(rows, "group_key long, size long"), shards
    )

    shard_sizes = Counter()
    for key, size in zip(keys, sizes):
        shard_sizes[sum(first_key <= key for first_key in plan.first_keys)] += size
    assert (
        plan.capacity
        == max(shard_sizes.values())
        == optimal_max_shard_size(sizes, shards)
    )
    assert sorted(shard_sizes) == list(range(min(shards, len(keys))))
    if giant:
        assert sorted(shard_sizes.values())[-2] < 1.5 * min(shard_sizes.values())


def test_shard_manifest_handles_edge_cases_and_large_duplicate_group(spark, tmp_path):
    docs = [
        (n, generate_text(n, 1 + n % 90, "cc") if n % 3 else "the same")
        for n in range(600)
    ] + edge_case_documents()
    rows = jobs.shard_manifest(spark, write_source(tmp_path, documents=docs)).collect()
    texts = {n: (text or "").encode() for n, text, *_ in docs}
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[text or row.doc_id].add(row.shard)
    assert len(rows) == len(docs) and sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def test_write_shards_writes_all_rows_in_slot_order_regardless_of_partitioning(
    spark, tmp_path
):
    docs_df = make_df(spark, [(n, generate_text(n % 70)) for n in range(100)])
    assigned_df = sharding.assign_shards(docs_df, 3)
    sharding.write_shards(
        sharding.assign_shards(docs_df.repartition(5), 3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    written = [
        (row["doc_id"], row["text"], row["lane"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert written == [
        (row.doc_id, row.text, "extra")
        for row in assigned_df.orderBy("shard", "slot").collect()
    ]
