"""Tests for training data sampling, the holdout split and document replication."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import make_df
from waveplan.llm import corpus


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = make_df(
        spark, [(n, str(n), "rare" if n % 100 == 0 else "common") for n in range(2_000)]
    )
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = corpus.collect_examples(docs, labels, F.col("text"), 120)
    counts = Counter(row.label for row in sample)
    assert counts["rare"] == 20 and 70 <= counts["common"] <= 100
    assert {row.label: row.weight for row in sample} == {"rare": 1.0, "common": 19.8}
    assert (
        corpus.collect_examples(
            docs.union(docs).repartition(3), labels, F.col("text"), 120
        )
        == sample
    )


def test_holdout_split_uses_crc32_of_doc_id(spark):
    rows = (
        make_df(spark, [(n,) for n in (None, *range(-5, 30))])
        .select("doc_id", corpus.is_held_out())
        .collect()
    )
    assert all(
        held_out == (n is not None and zlib.crc32(str(n).encode()) % 5 == 0)
        for n, held_out in rows
    )


def test_replicates_documents_by_copy_count(spark):
    docs = make_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    copy_counts = spark.sql(
        "SELECT * FROM VALUES (1, 1), (2, 2), (3, 0), (9, 1) AS t(doc_id, copies)"
    )
    result = corpus.replicate_documents(docs, copy_counts)
    assert result.columns == docs.columns
    assert sorted((row.doc_id, row.copies) for row in result.collect()) == [
        (1, "extra"),
        (2, "extra"),
        (2, "extra"),
    ]
