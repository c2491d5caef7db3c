"""Jobs that run each operator with its production settings on the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.corpus import is_held_out, read_table
from waveplan.llm.decontamination import flag_contaminated
from waveplan.llm.html_text import extract_text
from waveplan.llm.language import identify_languages, train_identifier
from waveplan.llm.mixing import round_robin_weights, mix_sources
from waveplan.llm.near_duplicates import SimilarityRule, group_near_duplicates
from waveplan.llm.quality import filter_quality
from waveplan.llm.repeats import remove_repeats
from waveplan.llm.secret_scan import BASE_RULES, scan_secrets
from waveplan.llm.sharding import assign_shards, text_key, text_size
from waveplan.llm.toxicity import score_toxicity, train_toxicity

SHARDS = 16


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = read_table(spark, source, "documents")
    predictions_df = identify_languages(
        docs, train_identifier(docs.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with false rejections bounded per language."""
    quality_df = filter_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, source, "documents")
    scored_df = score_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, source, "labels").where(~is_held_out())),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shard, slot, size and CRC32 checksum (0 for null text).

    Shards are balanced by bytes, as recorded in ``law``. Changing the shard count would move every shard boundary,
    so assignments are not stable under resharding and ``grown_shard`` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, source, "documents")
    metadata_df = docs.select(
        "doc_id",
        checksum.alias("text_crc32"),
        text_key().alias("key"),
        text_size().alias("size"),
    )
    return assign_shards(metadata_df, SHARDS, F.col("key"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and passages that duplicate an earlier document, and report the removed spans."""
    return remove_repeats(read_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words that `standard_mix` samples from each document."""
    return standard_mix(read_table(spark, source, "documents"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, source, "documents"),
        SimilarityRule(shingle_words=3, percent=85),
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's match count per base rule, a SHA-256 digest of those spans, and the spans of all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def serialize_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Build a 1.5-epoch mix with round-robin source weights of 5, 2 and 1, capped at two epochs per source."""
    return mix_sources(docs, round_robin_weights([5, 2, 1]), epochs=1.5, max_epochs=2)
