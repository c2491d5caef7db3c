"""Scan texts for credentials, using a trigram index to prefilter the documents for each rule where possible.

All text processing uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.llm import trigrams
from waveplan.llm.corpus import select_texts_with_id
from waveplan.operators.prefilter import apply_bloom_filter
from waveplan.session import write_and_reread


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regular expression that must not match the empty string.

    The secret is capture group ``group``, which must end where the match does. Non-overlapping matches are found from
    left to right, and then those with a secret shorter than ``min_length`` are dropped. The reported span covers the
    secret, or the entire match if ``whole_match`` is set, such as a key name together with its assigned value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: ?bearer ([\w.~+/=-]{16,})", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) structs per document.

    Secrets are sorted by start offset, with ties broken by rule order. A null or empty text gets an empty array.
    """
    ordered = F.sort_array(
        F.collect_list(
            F.struct("start", "rule", F.struct("kind", "start", "end").alias("secret"))
        )
    )
    secrets = ordered["secret"]
    secrets_by_doc = (
        find_secrets(docs, rules, index).groupBy("doc_id").agg(secrets.alias("secrets"))
    )
    joined = (
        select_texts_with_id(docs)
        .select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
    )
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``rule`` (its position in ``rules``), ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Secrets from different rules may overlap, and duplicate input
    rows produce no extra results. ``index`` is an optional precomputed `trigrams.build_index` of the same documents.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    texts = select_texts_with_id(docs)
    queries = {
        rule_id: trigrams.regex_to_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query
        for rule_id, query in queries.items()
        if not query.matches_everything
    }
    unindexed = sorted(queries.keys() - indexed.keys())
    matches = []
    if indexed:
        candidates = write_and_reread(
            trigrams.search(
                trigrams.build_index(texts) if index is None else index, indexed
            )
        )
        candidate_texts = apply_bloom_filter(texts, candidates, "doc_id").join(
            candidates, "doc_id"
        )
        matches.append(
            _find_matches(
                candidate_texts, {rule_id: rules[rule_id] for rule_id in indexed}
            )
        )
    if unindexed:
        all_texts = texts.withColumn("numbers", F.lit(unindexed))
        matches.append(
            _find_matches(all_texts, {rule_id: rules[rule_id] for rule_id in unindexed})
        )

    deduped = reduce(DataFrame.unionByName, matches).repartition("doc_id").distinct()
    with_end = deduped.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("doc_id", "rule").orderBy("ordinal")),
    )
    kind = F.get(F.lit([rule.kind for rule in rules]), "rule")
    meets_min_length = F.col("length") >= F.get(
        F.lit([rule.min_length for rule in rules]), "rule"
    )
    start = F.col("end") - F.col("width")
    return with_end.where(meets_min_length).select(
        "doc_id", "rule", kind.alias("kind"), start.alias("start"), "end"
    )


def _find_matches(texts: DataFrame, rules: Mapping[int, SecretRule]) -> DataFrame:
    """Apply to each text the rules whose IDs are listed in its ``numbers`` column.

    Returns one row per match with its ``rule``, ``ordinal``, secret ``length``, span ``width`` and ``advance``, the
    distance from the end of the previous match to the end of this one. Spark has no function that returns the offsets
    of all matches, so they are derived from the text between matches.
    """

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", pattern).alias("before"),
            F.regexp_extract_all("text", pattern, 0).alias("match"),
            F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
        )

        def to_match_struct(part: Column, ordinal: Column) -> Column:
            return F.struct(
                F.lit(rule_id).alias("rule"),
                ordinal.alias("ordinal"),
                (F.length(part["before"]) + F.length(part["match"])).alias("advance"),
                F.length(part["secret"]).alias("length"),
                F.length(part["match" if rule.whole_match else "secret"]).alias(
                    "width"
                ),
            )

        has_match = F.array_contains("numbers", rule_id) & F.col("text").rlike(
            rule.pattern
        )
        return F.when(has_match, F.transform(parts, to_match_struct)).otherwise(
            F.array()
        )

    matches = F.concat(*(apply_rule(rule_id, rule) for rule_id, rule in rules.items()))
    return texts.select("doc_id", F.inline(matches)).where(F.isnotnull("advance"))
