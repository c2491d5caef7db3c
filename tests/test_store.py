"""Tests that table writes are atomic and merges are idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from waveplan import Namespace, Store
from waveplan.session import new_scratch_path, scratch_space, write_and_reread
from waveplan.sources import csv_export, merges
from waveplan.sources.store import MissingTableError


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    return spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 90).isNull()
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    original_df = store.replace("t", spark.range(2))
    with pytest.raises(PySparkException):
        store.replace("t", make_failing_df(spark))
    assert collect_ids(store.read("t")) == [0, 1]

    store.replace("t", store.read("t").select((F.col("id") + 5).alias("id")))
    assert collect_ids(store.read("t")) == [5, 6]
    assert collect_ids(original_df) == [0, 1]
    assert len(store.superseded("t")) == 1


def test_partitions_are_replaced_independently(spark, store):
    parity = (F.col("id") % 2).cast("string")
    store.replace_parts("t", spark.range(4), parity, ["0", "1"])
    store.append("t", spark.range(10, 12), "extra")
    store.append("t", spark.range(20, 21), "extra")
    with pytest.raises(PySparkException):
        store.replace_parts("t", make_failing_df(spark), parity, ["0", "1"])
    assert collect_ids(store.read("t")) == [0, 1, 2, 3, 20]

    store.replace_parts("t", spark.range(0), parity, ["1"])
    assert collect_ids(store.read("t")) == [0, 2, 20]
    old_odd_path, old_extra_path = store.superseded("t")
    assert old_odd_path.endswith("/part=1") and collect_ids(
        spark.read.parquet(old_extra_path)
    ) == [10, 11]


def test_replace_and_append_can_be_interleaved(spark, store):
    store.append("t", spark.range(1))
    store.replace("t", spark.range(5, 6), {"by": "é"})
    assert (collect_ids(store.read("t")), store.notes("t")) == ([5], {"by": "é"})
    store.append("t", spark.range(7, 8))
    assert collect_ids(store.read("t")) == [5, 7]


def test_release_deletes_only_versions_written_by_same_store(spark, store):
    previous_run_df = Store(spark, store.location).replace("t", spark.range(1))
    store.replace("t", spark.range(2))
    store.replace("t", spark.range(3))
    previous_run_path, _ = store.superseded("t")
    assert store.release("t") == store.superseded("t") == [previous_run_path]
    assert (collect_ids(previous_run_df), collect_ids(store.read("t"))) == (
        [0],
        [0, 1, 2],
    )


def test_scratch_space_deletes_only_paths_created_in_its_scope(spark):
    existing_df = write_and_reread(spark.range(2))
    with scratch_space(spark):
        scratch_dir = Path(new_scratch_path(spark).removeprefix("file:"))
        existing_df.write.parquet(str(scratch_dir))
    assert not scratch_dir.exists() and collect_ids(existing_df) == [0, 1]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="migration_plan"):
        store.read("migration_plan")


def test_rejects_path_traversal_and_sql_injection_in_names(spark, store):
    with pytest.raises(ValueError, match="part"):
        store.append("t", spark.range(1), "../other")
    with pytest.raises(ValueError, match="namespace"):
        Namespace(spark, store.location, "a; DROP SCHEMA b")


def test_catalog_tracks_namespace_with_special_characters_in_path(spark, tmp_path):
    target = Namespace(spark, str(tmp_path / "it's 100% here"), "ODD", "PLACE")
    target.replace("t", spark.range(1))
    target.replace("t", spark.range(3))
    assert (
        collect_ids(spark.table("odd_place.t"))
        == collect_ids(target.read("t"))
        == [0, 1, 2]
    )
    with pytest.raises(ValueError, match="other columns"):
        target.replace("t", spark.range(1).toDF("other"))
    assert collect_ids(target.read("t")) == [0, 1, 2]


def test_insert_new_is_idempotent(spark, store):
    df = spark.sql("SELECT * FROM VALUES (1), (NULL), (2) AS t(id)")
    for batch_df in (df.limit(0), df.where("id IS DISTINCT FROM 2"), df, df):
        merges.insert_new(store, "t", batch_df, ["id"])
    assert_same_rows(collect_rows(store.read("t")), [(1,), (None,), (2,)])


def test_synchronize_reports_and_applies_inserts_updates_and_deletes(spark, store):
    store.replace(
        "t",
        spark.sql(
            "SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, NULL), (4, 'd') AS t(id, value)"
        ),
    )
    source_df = spark.sql(
        "SELECT * FROM VALUES (2, NULL), (3, 'c'), (4, NULL), (5, NULL) AS t(id, value)"
    )

    def sync_and_collect_changes():
        return dict(
            collect_rows(
                merges.synchronize(store, "t", source_df, ["id"]).select(
                    "id", "change_kind"
                )
            )
        )

    assert sync_and_collect_changes() == {
        1: "delete",
        2: "unchanged",
        3: "update",
        4: "update",
        5: "insert",
    }
    assert_same_rows(collect_rows(store.read("t")), collect_rows(source_df))
    assert set(sync_and_collect_changes().values()) == {"unchanged"}


def test_csv_export_round_trips_text_and_overwrites_previous_export(spark, store):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'x "y"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#c",
    ]
    texts += ["\\N", "null", "在庫📈", "\ufeffmark", "a\x00b", "\t", "x" * 300_000]
    indexed_df = spark.range(1).select(F.posexplode(F.lit(texts)).alias("n", "text"))
    plan_df = indexed_df.selectExpr(
        "text",
        "if(n % 2 = 0, 'Wave 1', 'DEPRECATE') AS migration_wave",
        "nullif(n, 3) / 7e9 AS rate",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS scored_at",
        "text AS last",
    )
    export_dir = csv_export.write_export(plan_df, store)
    assert sorted(path.name for path in Path(export_dir).glob("wave=*")) == [
        "wave=DEPRECATE",
        "wave=Wave_1",
    ]
    assert_same_rows(
        collect_rows(csv_export.read_export(store, plan_df.schema)),
        collect_rows(plan_df),
    )

    for subset_df in (plan_df.where("migration_wave = 'Wave 1'"), plan_df.limit(0)):
        csv_export.write_export(subset_df, store)
        assert_same_rows(
            collect_rows(csv_export.read_export(store, plan_df.schema)),
            collect_rows(subset_df),
        )
