"""Test the toxicity classifier by its held-out accuracy. The insults are made up for the tests."""

import random
import zlib
from statistics import mean

import pytest

from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, toxicity

INSULTS = ["blorgface", "dribbleskull", "vexglob", "plodgy", "fizzwhelp"]


def make_text(seed, num_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    if seed % 4 == 0:
        for insult in rng.sample(INSULTS, 3):
            words.insert(rng.randrange(num_words), insult)
    return " ".join(words)


DOCUMENTS = [(n, make_text(n, 20 + n % 200)) for n in range(400)]
LABELS = [(n, 1, int(n % 4 == 0)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (-1, 1, 0),
        (-2, 1, None),
        (None, 1, 1),
        (-5, 1, 0),
        (-5, 1, 0),
        (-4, 1, 0),
        (999, 1, 1),
    ]
    docs_df = make_df(spark, DOCUMENTS + edge_case_documents())
    labels_df = make_df(spark, LABELS + edge_case_labels, "labels")
    return toxicity.train_toxicity(docs_df, labels_df)


def test_classifies_unseen_texts_accurately(model):
    score = model.scorer()
    assert (
        mean(
            (score(make_text(n).encode()) >= 0.5) == (n % 4 == 0)
            for n in range(1_000, 1_400)
        )
        >= 0.98
    )


def test_detects_uppercase_insults_at_end_of_long_text(model):
    score = model.scorer()
    clean_text = generate_text("clean", 2_000)
    assert (
        score(clean_text.encode())
        < 0.5
        <= score(f"{clean_text} {'! '.join(INSULTS).upper()}!".encode())
    )


def test_score_toxicity_handles_edge_cases(spark, model):
    rows = toxicity.score_toxicity(
        make_df(spark, [*edge_case_documents(), (-6, "字" * 50_000)]), model
    ).collect()
    assert [row.score for row in rows[:3]] == [0.0] * 3 and rows[4] == rows[5]
    assert [row.predicted for row in rows] == [0] * 8 and all(
        0 <= row.score < 0.5 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (n, 1, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, _, toxic in LABELS
    ]
    baseline_rows, flipped_rows = (
        jobs.document_toxicity(
            spark, write_source(tmp_path / name, documents=DOCUMENTS, labels=labels)
        ).collect()
        for name, labels in (("true", LABELS), ("flipped", flipped_labels))
    )
    assert (
        baseline_rows == flipped_rows
        and mean(
            row.predicted == (row.doc_id % 4 == 0)
            for row in baseline_rows
            if row.held_out
        )
        >= 0.95
    )


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    trained_model = toxicity.train_toxicity(
        make_df(spark, DOCUMENTS[:4]), make_df(spark, labels, "labels")
    )
    assert trained_model.scorer()(make_text(0).encode()) < 0.5
