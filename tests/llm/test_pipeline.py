"""End-to-end tests for the pipeline stages, and empty-input tests for every job."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    edge_case_documents,
    generate_text,
    write_source,
)
from waveplan.llm import jobs
from waveplan.llm.corpus import read_table
from waveplan.session import write_and_reread


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    langs = list(SYLLABLES)
    clean_rows = [
        (
            n,
            generate_text(n, 100 + n % 50, langs[n % 3]),
            langs[n % 3],
            f"source {n % 4}",
        )
        for n in range(120)
    ]
    item = generate_text("item", 25)
    bad_texts = {
        200: clean_rows[0][1].upper(),
        201: clean_rows[0][1] + " more",
        202: f"{generate_text(202)} {item}",
        203: "1234 5678",
    }
    bad_texts[204] = (
        "совсем другие буквы"  # Synthetic text in a script absent from the training data.
    )
    rows = (
        clean_rows
        + [
            (n, text, None if n == 204 else "aa", "web")
            for n, text in bad_texts.items()
        ]
        + edge_case_documents()
    )
    source = write_source(tmp_path, documents=rows, benchmark=[(1, item)])

    docs = input_docs = read_table(spark, source, "documents")
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        if stage is corpus_pipeline.mix:
            expected_copies = Counter(
                dict(jobs.standard_mix(docs).select("doc_id", "copies").collect())
            )
        docs = write_and_reread(stage(spark, docs, source))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    raw, identified, deduplicated, uncontaminated, mixed, sharded = id_counts_by_stage
    assert raw - identified == Counter([-1, -2, -3, 203, 204])
    assert identified - deduplicated == Counter([200, 201, -5, None])
    assert deduplicated - uncontaminated == Counter([202])
    assert (
        expected_copies.keys() == uncontaminated.keys()
        and mixed == expected_copies
        and set(mixed.values()) == {1, 2}
    )
    assert (
        sharded == mixed
        and docs.select("shard", "slot").distinct().count() == mixed.total()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_languages,
        jobs.document_quality,
        jobs.document_toxicity,
        jobs.benchmark_contamination,
        jobs.shard_manifest,
        jobs.page_texts,
        jobs.texts_without_repeats,
        jobs.source_mix,
        jobs.near_duplicate_groups,
        jobs.secret_report,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_source(tmp_path)).collect() == []
