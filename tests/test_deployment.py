"""Test deployment, reruns and refreshes through the Python API and the CLI."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.warehouse import TABLE_COLUMNS, access_row, append_file, write_tables
from waveplan import Namespace, cli
from waveplan.labeling.classifiers import ModelClassifier
from waveplan.labeling.dry_run import DRY_RUN_CLASSIFIER
from waveplan.operators.snapshots import LookbackError
from waveplan.plans import deployment, questions, reports, sequencing
from waveplan.plans.catalog import JOBS
from waveplan.plans.definitions import load_sql_definition
from waveplan.plans.inputs import DEFAULT_SETTINGS, PLAN_SOURCE_TABLES
from waveplan.session import get_checkpoint_dir
from waveplan.sources.namespace import TableNameConflictError
from waveplan.sources.store import MissingTableError
from waveplan.sources.tables import SourceTableError, validate_tables, read_table

WRITE_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(("deployment", "maintenance", "streams"))
]
WRITE_JOBS += """
    scoped_usage_metrics all_accounts_usage_metrics long_lookback_plan object_user_details object_dependent_details
    query_text_migration_plan classify_impact_and_risk generate_rationale train_label_classifier learned_plan_labels
    approx_lookback_usage usage_since_deployment deployed_plan_answers""".split()


class FailingWriter:
    calls_model = False

    def rationale(self):
        return F.when(
            F.col("total_queries_90d") > 0, F.raise_error(F.col("model_name"))
        ).otherwise("")


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "in", access_history=[access_row("q1", "D.S.A", "D.S.B")]
    )


@pytest.mark.parametrize("is_trial", [False, True])
def test_rerun_overwrites_tables_and_updates_views(spark, source, tmp_path, is_trial):
    target = (
        Namespace.scratch(spark)
        if is_trial
        else Namespace(spark, str(tmp_path / "out"), schema="RERUN")
    )
    with pytest.raises(PySparkException):
        deployment.deploy_migration_plan(
            spark, source, target=target, writer=FailingWriter()
        )
    with pytest.raises(MissingTableError, match="migration_plan"):
        deployment.validate_deployment(spark, source, target=target)

    summary = dict(
        collect_rows(deployment.deploy_migration_plan(spark, source, target=target))
    )
    assert (
        summary["Schema"],
        summary["Total Models Analyzed"],
        summary["Wave 1 Models"],
    ) == (target.schema, "2", "0")
    model_scored_df = deployment.migration_scoring(
        spark, source, DEFAULT_SETTINGS, target, ModelClassifier(DRY_RUN_CLASSIFIER)
    )
    assert collect_rows(model_scored_df.select("risk_level")) == [("LOW",)] * 2

    append_file(source, "access_history", [access_row("q2", "D.S.C")])
    deployment.migration_plan(spark, source, target=target)
    for name in ("model_usage_metrics", "migration_scoring", "migration_plan"):
        assert spark.table(target.qualified(name)).count() == 3
    assert spark.table(f"{target.name}_migration_scoring").count() == 3
    plan_metrics_df = spark.table(target.qualified("migration_plan_metrics"))
    assert plan_metrics_df.where("dimension = 'total'").first().model_count == 3


def test_refresh_reads_only_stored_metrics_and_recovers_from_failure(
    spark, source, store
):
    original_rows = collect_rows(deployment.migration_plan(spark, source, target=store))
    metrics_version = store.newest_version("model_usage_metrics")
    refresh_settings = DEFAULT_SETTINGS.but(run_time=datetime(2024, 9, 2, 13))
    with pytest.raises(PySparkException):
        deployment.refresh_migration_plan(
            spark, "/no/such/folder", refresh_settings, store, writer=FailingWriter()
        )
    assert_same_rows(collect_rows(store.read("migration_plan")), original_rows)

    for _ in range(2):
        refreshed_df = deployment.refresh_migration_plan(
            spark, "/no/such/folder", refresh_settings, store
        )
    assert_same_rows(
        collect_rows(refreshed_df),
        [(*row[:-1], refresh_settings.run_time) for row in original_rows],
    )
    assert store.newest_version("model_usage_metrics") == metrics_version


def test_other_runs_do_not_modify_deployed_catalog(spark, source, deployed, tmp_path):
    plan_table = deployed.qualified("migration_plan")
    model_count = spark.table(plan_table).count()
    schemas = spark.catalog.listDatabases()
    trial_summary = dict(collect_rows(deployment.deploy_migration_plan(spark, source)))
    assert (trial_summary["Database"], trial_summary["Schema"]) == (
        deployed.database,
        deployed.schema,
    )
    with pytest.raises(TableNameConflictError, match="belongs to"):
        deployment.deploy_migration_plan(
            spark, source, target=Namespace(spark, str(tmp_path / "other"))
        )
    assert (spark.table(plan_table).count(), spark.catalog.listDatabases()) == (
        model_count,
        schemas,
    )


def test_take_over_reassigns_existing_table_name(spark, tmp_path):
    Namespace(spark, str(tmp_path / "old"), schema="MOVED").replace("t", spark.range(1))
    Namespace(spark, str(tmp_path / "new"), schema="MOVED", take_over=True).replace(
        "t", spark.range(2)
    )
    Namespace(spark, str(tmp_path / "new"), schema="MOVED").replace("t", spark.range(3))
    assert spark.table("migration_planning_moved.t").count() == 3


def test_jobs_require_deployed_plan_with_sufficient_lookback(
    spark, sample, deployed, store
):
    for job in (questions.unused_models, sequencing.retirement_blockers):
        with pytest.raises(LookbackError, match="back 90 days.* more than 90 days"):
            job(spark, sample, target=deployed)
    answers_df = questions.deployed_plan_answers(
        spark, "/no/such/folder", target=deployed
    )
    assert_matches_sql(answers_df, sample, load_sql_definition("plan_answers"))
    with pytest.raises(MissingTableError, match="migration_plan"):
        questions.deployed_plan_answers(spark, sample, target=store)


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_jobs_fail_on_missing_source_column(spark, tmp_path, name):
    for table, columns in TABLE_COLUMNS.items():
        pq.write_table(
            pa.schema(columns).empty_table().remove_column(1),
            tmp_path / f"{table}.parquet",
        )
    with pytest.raises(SourceTableError, match="is missing"):
        JOBS[name](spark, str(tmp_path))


def test_empty_plan_reports_zero_counts(spark, tmp_path, store):
    source = write_tables(tmp_path / "in")
    deployment.migration_plan(spark, source, target=store)
    expected = {
        deployment.validate_deployment: [(0,) * 6],
        deployment.plan_key_check: [(0, 0, 0)],
        questions.high_risk_count: [(0,)],
        questions.wave_query_total: [("Wave 1", None)],
        reports.plan_metrics_by_dimension: [
            ("total", "all", None, None, 0, *[None] * 5)
        ],
        reports.reweighted_criticality: [],
    }
    assert {
        job: collect_rows(job(spark, source, target=store)) for job in expected
    } == expected


def test_source_validation_reports_all_errors_up_front(spark, tmp_path):
    append_file(tmp_path, "access_history", [])
    spark.range(1).toDF("query_id").write.parquet(
        str(tmp_path / "query_history.parquet")
    )
    with pytest.raises(SourceTableError) as exc_info:
        deployment.deploy_migration_plan(spark, str(tmp_path))
    assert "query_history: query_id should be string but is bigint" in str(
        exc_info.value
    )
    assert "query_history: bytes_scanned should be bigint but is missing" in str(
        exc_info.value
    )
    assert "object_dependencies: not readable" in str(exc_info.value)
    assert "access_history:" not in str(exc_info.value)


def test_catalog_sources_accept_json_strings_zoned_timestamps_and_decimals(
    spark, messy, tmp_path
):
    conversions = {
        "access_history": {"base_objects_accessed": "to_json(base_objects_accessed)"},
        "query_history": {
            "loaded_at": "timestamp(loaded_at || 'Z')",
            "bytes_scanned": "bytes_scanned::decimal(38)",
        },
        "object_dependencies": {},
    }
    namespace = Namespace(spark, str(tmp_path), "ACCOUNT", "LOGS")
    for table, column_exprs in conversions.items():
        df = read_table(spark, messy, table)
        columns = [
            f"{column_exprs.get(name, name)} AS {name.upper()}" for name in df.columns
        ]
        namespace.replace(table, df.selectExpr(*columns, "1 AS unrelated"))
        assert_same_rows(
            collect_rows(read_table(spark, "catalog:account_logs", table)),
            collect_rows(df),
        )
    validate_tables(spark, "catalog:account_logs", PLAN_SOURCE_TABLES)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_cli_deploys_plan_and_runs_reports(spark, source, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'excluded_schemas = ["RAW"]\n[weights]\nper_user = 100\n[waves]\nheavy_queries = 0\n'
    )
    common_args = [
        "--source",
        source,
        "--target",
        str(tmp_path / "out"),
        "--target-schema",
        "CLI",
    ]
    writer_args = ["--writer", "waveplan.labeling.dry_run:DRY_RUN_WRITER"]
    cli.main(
        [
            "deploy_migration_plan",
            *common_args,
            *writer_args,
            "--run-time",
            "2024-04-01T12:00Z",
            "--settings",
            str(settings_path),
        ]
    )
    assert "Total Models Analyzed" in capsys.readouterr().out

    query_args = [
        "--dimensions",
        "phase",
        "--metrics",
        "score",
        "how many",
        "--where",
        '{"db": "D"}',
    ]
    cli.main(
        [
            "plan_metrics",
            *common_args,
            *query_args,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("Wave 1", 100.4, 2)
    ]

    with pytest.raises(SystemExit):
        cli.main(
            ["wave_summary", "--source", source, "--target", str(tmp_path / "empty")]
        )
    assert "has no table migration_plan" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
