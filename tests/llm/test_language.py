"""Tests for language identification, including accuracy on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_df,
    edge_case_documents,
    generate_text,
    write_source,
)
from waveplan.llm import jobs, language

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(count):
    return [
        (n, generate_text(n, 5 + n % 40, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_identifier(
        make_df(spark, make_labelled_docs(900) + edge_case_documents())
    )


def test_high_accuracy_and_low_rejection_rate_on_unseen_texts(model):
    results = [
        (model.identify(generate_text(f"new {n}", 6, lang).encode()), lang)
        for n in range(100)
        for lang in LANGUAGES
    ]
    assert np.mean([predicted == lang for (predicted, _, _), lang in results]) >= 0.99
    assert np.mean([rejected for (_, _, rejected), _ in results]) <= 0.02


def test_unknown_script_is_rejected_but_still_gets_a_prediction(model):
    for text in (
        "Съешь же ещё этих мягких французских булок, да выпей чаю",
        "天地玄黄宇宙洪荒日月盈昃辰宿列张",
    ):
        predicted, score, rejected = model.identify(text.encode())
        assert predicted in LANGUAGES and score < 0.8 and rejected


@pytest.mark.parametrize("count", [1, 9, 90])
def test_model_trained_on_small_corpus_rejects_unknown_script(spark, count):
    small_model = language.train_identifier(make_df(spark, make_labelled_docs(count)))
    # Synthetic test strings.
    unknown = [
        "совсем другие буквы",
        "天地玄黄宇宙洪荒",
        f"совсем другие буквы {generate_text(0, 1)}",
    ]
    known = [generate_text(0, 5), f"{generate_text(0, 5)} буквы".upper()]
    assert [small_model.identify(text.encode())[2] for text in unknown + known] == [
        True
    ] * 3 + [False] * 2


def test_prediction_uses_full_text_regardless_of_chunk_size(model, monkeypatch):
    text = (
        generate_text(1, 3_000, "aa") + " " + generate_text(2, 12_000, "bb")
    ).encode()
    assert model.identify(text)[0] == "bb"
    expected_hashes = np.sort(np.concatenate(list(language.hash_subwords(text))))
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 101)
    assert np.array_equal(
        np.sort(np.concatenate(list(language.hash_subwords(text)))), expected_hashes
    )


def test_subword_ngrams_include_word_boundaries():
    assert sum(map(len, language.hash_subwords(b"Ab, 1"))) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )


def test_handles_edge_case_rows(spark, model):
    rows = language.identify_languages(
        make_df(spark, [*edge_case_documents(), (-6, "12 + 3 = ½ 📈")]), model
    ).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["aa"] * 4 + ["und"]
    assert [(row.score, row.rejected) for row in rows if row.lang_pred == "und"] == [
        (0.0, True)
    ] * 4


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = jobs.document_languages(
        spark, write_source(tmp_path / "a", documents=make_labelled_docs(90))
    ).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    relabelled = [
        (n, text, "zz" if n in held_out_ids else lang, "other")
        for n, text, lang in reversed(make_labelled_docs(90))
    ]
    rerun = jobs.document_languages(
        spark, write_source(tmp_path / "b", documents=relabelled)
    ).collect()
    assert held_out_ids and sorted(baseline) == sorted(rerun)


@pytest.mark.parametrize(
    ("name", "expected"), [(None, ("und", 0.0, True)), ("aa", ("aa", 1.0, False))]
)
def test_training_with_zero_or_one_language(spark, name, expected):
    assert (
        language.train_identifier(
            make_df(spark, [(1, generate_text(1), name)])
        ).identify(b"word")
        == expected
    )
