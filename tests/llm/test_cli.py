"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import write_source
from waveplan.llm import cli


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    source = write_source(tmp_path / "source", documents=[(1, "ab"), (2, None)])
    output = str(tmp_path / "output")
    argv = ["shard_manifest", "--source", source, "--output", output]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv)
    assert_same_rows(
        collect_rows(spark.read.parquet(output).select("doc_id", "size")),
        [(1, 3), (2, 1)],
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)
