"""Shared corpus helpers: reading tables, seeded random values, sampling and document replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from waveplan.operators.prefilter import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<source>/<table>.parquet``."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.where(F.isnotnull("doc_id"))


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def is_held_out() -> Column:
    """Return whether the document is in the classifiers' 20% test split. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)


def draw(purpose: str, seed: int = 0) -> Column:
    """Hash ``doc_id`` to a deterministic uniform value in [0, 1), independent across purposes and seeds."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(purpose), F.lit(seed), F.col("doc_id").cast("long")), 11
        )
        / 2**53
    )


def collect_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int, seed: int = 0
) -> list[Row]:
    """Collect a stratified sample of up to ``max_rows`` rows of ``label``, ``weight`` and ``features``.

    ``labels`` has ``doc_id`` and ``label`` columns. Each label gets a roughly equal quota, and unused quota is
    redistributed to larger classes. ``weight`` is the number of labelled documents an example represents.
    Rows are returned in seeded random order. Sampling uses only the labels, which avoids shuffling the text.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = (
        labels.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
        .collect()
    )
    if not label_counts:
        return []
    weight_entries, remaining_rows = [], max_rows
    for remaining_labels, (label, count) in reversed(list(enumerate(label_counts, 1))):
        quota = min(count, remaining_rows // remaining_labels)
        weight_entries += [F.lit(label), F.lit(count / quota)]
        remaining_rows -= quota
    weighted_df = labels.withColumn(
        "weight", F.create_map(*weight_entries)[F.col("label")]
    )
    candidates_df = weighted_df.withColumn(
        "draw", draw("sample", seed) * F.col("weight")
    ).where("draw < 1")
    sample_df = (
        candidates_df.distinct()
        .orderBy(F.col("weight") > 1, "draw", "label")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    examples = examples.select(
        "draw", "label", "weight", features.alias("features")
    ).distinct()
    return (
        examples.orderBy("draw", "label", "features")
        .limit(max_rows)
        .drop("draw")
        .collect()
    )


def replicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, then repeat each full row by the sum of its ``copies`` in ``decisions``."""
    copies_col, index_col = (
        unique_column_name(docs, name) for name in ("copies", "number")
    )
    copies_df = (
        decisions.groupBy("doc_id")
        .agg(F.sum("copies").cast("int").alias(copies_col))
        .where(F.col(copies_col) > 0)
    )
    ranked_df = docs.join(copies_df, "doc_id").withColumn(
        index_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    replicated_df = ranked_df.where(F.col(index_col) == 1).withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    )
    return replicated_df.select(*quoted_columns(docs))


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks so that `select` treats them literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
