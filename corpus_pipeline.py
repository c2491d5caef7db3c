"""Pipeline from raw documents to training shards: language ID, deduplication, decontamination, mixing, sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last stage
preserve the input columns, regardless of their names. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.corpus import read_table, replicate_documents
from waveplan.llm.decontamination import drop_contaminated
from waveplan.llm.jobs import SHARDS, standard_mix
from waveplan.llm.language import train_identifier
from waveplan.llm.near_duplicates import group_near_duplicates
from waveplan.llm.sharding import assign_shards
from waveplan.session import new_scratch_path, scratch_space, write_parquet


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by language identification, including those whose text is null or has no letters.

    The model is trained on the input's ``lang`` column. Unlabeled documents are classified like any other.
    """
    return docs.where(~train_identifier(docs).verdict(spark)["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates keep one row, that with the smallest id. Rows without an id go."""
    representative_ids = (
        group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    )
    return replicate_documents(docs, representative_ids.withColumn("copies", F.lit(1)))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, and rows with a null ID."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting zero, one or two copies of each document under the same ID."""
    return replicate_documents(docs, standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``group_key``, ``size``, ``shard`` and ``slot`` columns. Identical texts go to the same shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory.

    A stage's intermediate tables are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_space(spark):
            write_parquet(stage(spark, docs, sf_dir).write, output_path)
        docs = spark.read.parquet(output_path)
    return docs
