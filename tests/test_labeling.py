"""Tests for prompts, LLM calls and the learned classifier. All model replies are synthetic."""

import json
from collections import Counter
from datetime import datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows, run_reference_sql
from tests.warehouse import (
    access_row,
    append_file,
    make_df,
    query_row,
    reply_row,
    write_tables,
)
from waveplan.labeling import replies
from waveplan.labeling.classifiers import ModelClassifier
from waveplan.labeling.learned import LearnedClassifier
from waveplan.labeling.model_calls import (
    LanguageModel,
    ModelOutageError,
    read_label,
    read_prose,
)
from waveplan.labeling.rationales import ModelWriter
from waveplan.plans import deployment, labels
from waveplan.plans.definitions import load_sql_definition
from waveplan.settings import LABELS

REPLIES = {
    '{"labels":["LOW"]}': "LOW",
    '{\n "tokens": 4, "labels" : [ "HIGH", 1 ]\n}': "HIGH",
    '{"labels":["\\u004cOW"]}': "LOW",
    '{"labels":["LOW",{"a":1,"a":2}]}': "LOW",
    '{"labels":["1"]}': "1",
    '{"labels":[" low"]}': " low",
    '{"labels":[""]}': "",
    **dict.fromkeys(
        [
            '{"labels":[]}',
            '{"labels":null}',
            '{"label":"LOW"}',
            '{"Labels":["LOW"]}',
            '{"labels":"LOW"}',
        ]
    ),
    **dict.fromkeys(
        [
            '{"labels":[1]}',
            '{"labels":[null,"LOW"]}',
            '{"labels":[["LOW"]]}',
            '{"labels":{"0":"LOW"}}',
        ]
    ),
    **dict.fromkeys(
        [
            '{"labels":["LOW"]',
            '{"labels":["LOW"]} ok',
            "{'labels':['LOW']}",
            '[{"labels":["LOW"]}]',
            "",
        ]
    ),
}


def test_parses_labels_only_from_well_formed_replies(spark):
    replies_df = make_df(
        spark,
        "classifier_replies",
        [reply_row(n, text) for n, text in enumerate([*REPLIES, None])],
    )
    actual = collect_rows(
        replies.with_labels(replies_df).orderBy("reply_id").select("label", "is_valid")
    )
    assert actual == [(label, label in LABELS) for label in [*REPLIES.values(), None]]


def test_live_reply_parsing_matches_recorded_reply_parsing():
    assert [read_label(text) for text in REPLIES] == [
        label if label in LABELS else None for label in REPLIES.values()
    ]


def test_rejected_prompt_does_not_fail_rest_of_batch():
    calls = []

    def model(prompts):
        calls.append(list(prompts))
        if "refused" in prompts:
            raise RuntimeError("refused")
        return [prompt.upper() for prompt in prompts]

    answers = LanguageModel(lambda: model, pause_seconds=0).ask(
        model, ["a", "refused", "b"], read_prose
    )
    assert answers == {"a": "A", "b": "B"}
    assert calls == [
        ["a", "refused", "b"],
        ["a"],
        ["refused", "b"],
        ["refused"],
        ["b"],
        ["refused"],
        ["refused"],
    ]


def test_fails_fast_on_outage_but_tolerates_leading_rejected_prompts():
    prompts, calls = [str(i) for i in range(64)], []

    def model(batch):
        calls.append(batch)
        if not rejected_prompts.isdisjoint(batch):
            raise ConnectionError("no answer")
        return batch

    rejected_prompts = set(prompts)
    assert (
        LanguageModel(lambda: model, pause_seconds=0).ask(model, prompts, read_prose)
        == {}
        and len(calls) == 24
    )
    rejected_prompts = set(prompts[:3])
    assert LanguageModel(lambda: model, pause_seconds=0).ask(
        model, prompts, read_prose
    ).keys() == set(prompts[3:])


def test_outage_raises_and_preserves_existing_plan(spark, tmp_path, store):
    source = write_tables(
        tmp_path / "in", access_history=[access_row("q", "D.S.A", "D.S.SILENT")]
    )
    original_plan = sorted(
        collect_rows(deployment.migration_plan(spark, source, target=store))
    )
    failing_model = LanguageModel(lambda: lambda *_: 1 / 0, pause_seconds=0)
    for job, model_kwargs in [
        (
            deployment.refresh_migration_plan,
            {"classifier": ModelClassifier(failing_model)},
        ),
        (deployment.refresh_migration_plan, {"writer": ModelWriter(failing_model)}),
        (labels.classify_impact_and_risk, {"model": failing_model}),
    ]:
        with pytest.raises(ModelOutageError, match="none of the"):
            job(spark, source, target=store, **model_kwargs)
    assert sorted(collect_rows(store.read("migration_plan"))) == original_plan

    partial_model = LanguageModel(
        lambda: lambda prompts: [
            None if "SILENT" in prompt else "Because." for prompt in prompts
        ]
    )
    rationales_df = labels.generate_rationale(
        spark, source, target=store, model=partial_model
    )
    assert dict(
        collect_rows(rationales_df.select("model_name", "rationale_source"))
    ) == {"A": "model", "SILENT": "template"}


def test_answered_prompts_are_not_resent(spark, tmp_path, store):
    source = write_tables(
        tmp_path / "in", access_history=[access_row("q", "D.S.A", "D.OTHER.A", "D.S.B")]
    )
    deployment.model_usage_metrics(spark, source, target=store)
    recorded_prompt = (
        labels.classifier_prompts(spark, source, target=store)
        .where("model_name = 'B'")
        .first()
        .impact_prompt
    )
    append_file(
        source, "classifier_replies", [reply_row(1, "LOW", prompt=recorded_prompt)]
    )
    prompt_log = tmp_path / "asked.txt"

    def classify(prompts, candidates):
        with prompt_log.open("a") as log_file:
            log_file.writelines(prompt + "\n" for prompt in prompts)
        return [json.dumps({"labels": candidates[:1]})] * len(prompts)

    for _ in range(2):
        model = LanguageModel(lambda: classify)
        classified_df = labels.classify_impact_and_risk(
            spark, source, target=store, model=model, reuse_recorded=True
        )
        levels = sorted(
            collect_rows(
                classified_df.select("model_name", "impact_level", "risk_level")
            )
        )
        assert levels == [
            ("A", "HIGH", "HIGH"),
            ("A", "HIGH", "HIGH"),
            ("B", "LOW", "HIGH"),
        ]
        assert len(prompt_log.read_text().splitlines()) == 3


def test_retries_only_prompts_with_invalid_replies():
    calls = []
    mock_replies = iter([["yes", " ", None], ["late", 7], ["too", "many"]])

    def model(prompts):
        calls.append(list(prompts))
        return next(mock_replies)

    answers = LanguageModel(lambda: model, pause_seconds=0).ask(
        model, ["a", "b", "c"], read_prose
    )
    assert answers == {"a": "yes", "b": "late"}
    assert calls == [["a", "b", "c"], ["b", "c"], ["c"]]


def test_plan_is_consistent_with_unreliable_model(spark, tmp_path, store):
    names = ["CRASH", "GARBLED", "SILENT", *(f"T{i}" for i in range(30))]
    source = write_tables(
        tmp_path / "in",
        access_history=[access_row("q", *(f"D.S.{name}" for name in names))],
    )
    prompt_log = tmp_path / "asked.jsonl"

    def classify(prompts, candidates):
        import random

        if any("CRASH" in prompt for prompt in prompts):
            raise ConnectionError("no answer")
        random_replies = [
            json.dumps({"labels": [random.choice(candidates)]}) for _ in prompts
        ]
        return [
            "???" if "GARBLED" in prompt else reply
            for prompt, reply in zip(prompts, random_replies)
        ]

    def complete(prompts):
        with prompt_log.open("a") as log_file:
            log_file.writelines(json.dumps(prompt) + "\n" for prompt in prompts)
        return ["" if "SILENT" in prompt else prompt for prompt in prompts]

    classifier = ModelClassifier(
        LanguageModel(lambda: classify, batch_size=4, pause_seconds=0, calls_per_task=2)
    )
    writer = ModelWriter(LanguageModel(lambda: complete, attempts=1))
    plan_df = deployment.migration_plan(
        spark, source, target=store, classifier=classifier, writer=writer
    )
    rows = {row.model_name: row for row in plan_df.collect()}

    assert rows == {row.model_name: row for row in plan_df.collect()}
    assert len(prompt_log.read_text().splitlines()) == len(names) - 2
    for name in ("CRASH", "GARBLED"):
        assert (
            rows[name].impact_level,
            rows[name].risk_level,
            rows[name].migration_rationale,
        ) == (None, None, None)
    assert rows["SILENT"].migration_rationale.startswith("SILENT can wait for Wave 3")
    for row in map(rows.get, names[3:]):
        assert (
            f"Impact label: {row.impact_level}\nRisk label: {row.risk_level}\n"
            in row.migration_rationale
        )


def test_prompts_format_numbers_without_scientific_notation(spark, tmp_path):
    accesses = [
        access_row("slow", "D.S.SLOW"),
        access_row("bad", "D.S.RARE"),
        *[access_row("unlogged", "D.S.RARE")] * 1999,
    ]
    queries = [query_row("slow", 12_345_678_901), query_row("bad", None, status="FAIL")]
    source = write_tables(tmp_path, access_history=accesses, query_history=queries)
    assert sorted(
        row.risk_prompt for row in labels.classifier_prompts(spark, source).collect()
    ) == [
        "Model: RARE | Downstream objects: 0 | Avg exec time ms: 0.00 | Error rate: 0.0005 | Days since last use: 1",
        "Model: SLOW | Downstream objects: 0 | Avg exec time ms: 12345678901.00 | Error rate: 0.0000"
        " | Days since last use: 1",
    ]
    prompt = (
        labels.rationale_prompts(spark, source)
        .where("model_name = 'SLOW'")
        .first()
        .rationale_prompt
    )
    values = [line.partition(": ")[2] for line in prompt.splitlines()[2:-2]]
    assert values == [
        "SLOW",
        "D.S",
        "1",
        "1",
        "0",
        "12345678901.00",
        "1",
        "LOW",
        "MEDIUM",
        "Wave 3",
    ]


def test_stub_model_generates_rationale_for_every_edge_case(spark, messy):
    rows = labels.generate_rationale(spark, messy).collect()
    assert len(rows) == len(
        run_reference_sql(messy, load_sql_definition("migration_scoring"))
    )
    for row in rows:
        assert row.migration_wave in row.migration_rationale
        assert f"Expect {row.impact_level} impact" in row.migration_rationale


def test_learned_classifier_beats_majority_baseline_on_holdout(spark, sample):
    predictions = labels.train_label_classifier(spark, sample).collect()
    holdout_sql = f"FROM ({load_sql_definition('valid_replies')}) WHERE prompt IS NOT NULL AND requested_at >= '2024-03-04'"
    assert {row.reply_id for row in predictions} == {
        row[0] for row in run_reference_sql(sample, f"SELECT reply_id {holdout_sql}")
    }
    for kind in ("impact", "risk"):
        rows = [row for row in predictions if row.label_kind == kind]
        accuracy = mean(row.predicted_label == row.recorded_label for row in rows)
        baseline_accuracy = max(
            Counter(row.recorded_label for row in rows).values()
        ) / len(rows)
        assert accuracy >= max(0.75, baseline_accuracy + 0.15)


def test_holdout_replies_do_not_leak_into_training(spark, tmp_path):
    train_time = datetime(2024, 2, 1)
    holdout_time = datetime(2024, 3, 4)
    reply_rows = [
        reply_row(1, "LOW", at=train_time),
        reply_row(2, "HIGH", at=None),
        reply_row(3, "HIGH", kind="risk", at=holdout_time),
    ]
    reply_rows += [
        reply_row(reply_id, "HIGH", at=holdout_time) for reply_id in (4, 5)
    ] + [reply_row(6, "HIGH", prompt=None, at=holdout_time)]
    predictions_df = labels.train_label_classifier(
        spark, write_tables(tmp_path, classifier_replies=reply_rows)
    )
    assert sorted(
        collect_rows(predictions_df.select("reply_id", "predicted_label"))
    ) == [(3, None), (4, "LOW"), (5, "LOW")]


def test_saved_models_label_plan_and_scoring_view_consistently(spark, sample, deployed):
    labeled_df = labels.learned_plan_labels(spark, sample, target=deployed)
    scoring_df = deployment.migration_scoring(
        spark, sample, target=deployed, classifier=LearnedClassifier.load(deployed)
    )
    columns = [
        "database_name",
        "schema_name",
        "model_name",
        "object_type",
        "impact_level",
        "risk_level",
    ]
    assert sorted(collect_rows(scoring_df.select(*columns))) == sorted(
        collect_rows(labeled_df.select(*columns))
    )
    for label_col, metric_col in (
        ("impact_level", "total_queries_90d"),
        ("risk_level", "downstream_object_count"),
    ):
        means = dict(collect_rows(scoring_df.groupBy(label_col).agg(F.avg(metric_col))))
        assert means["LOW"] < means["MEDIUM"] < means["HIGH"]


def test_model_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        LanguageModel(lambda: list, batch_size=0)
