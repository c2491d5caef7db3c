"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# These settings only affect performance and disk usage, not results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Writer option that forces a _SUCCESS marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
ROWS_PER_ROW_GROUP = 250_000
SMALL_WRITE_BYTES = 64 * 2**20

_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("waveplan").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waveplan-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/waveplan-{uuid.uuid4().hex}"
    _scratch_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `new_scratch_path` this thread created in the block. Save needed results elsewhere first."""
    created_dirs: list[str] = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            fs, path = resolve_hadoop_path(spark, scratch_dir)
            fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a URI, to support any storage Spark can write to."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def repartition_small_input(df: DataFrame, splits_per_core: float = 1) -> DataFrame:
    """Repartition a small input before expensive per-row work; inputs with more splits are returned unchanged.

    A file cannot be split below a row group, so a small table may otherwise be processed by a single task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming and df.rdd.getNumPartitions() <= num_cores * splits_per_core
    )
    return df.repartition(num_cores) if is_small else df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses all cores, for work that Spark would underestimate from its small input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which for a table is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition for a partitioned write, producing one file per small partition and several per large one.

    Spark would otherwise coalesce a small input into one task, which then writes its many files sequentially.
    """
    if estimate_size_bytes(rows) <= SMALL_WRITE_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return rows.hint("rebalance", partition_col)


def write_parquet(writer: DataFrameWriter, path: str) -> None:
    """Write splittable Parquet files, followed by a _SUCCESS marker."""
    writer.options(
        **SUCCESS_MARKER_OPTIONS,
        **{"parquet.block.row.count.limit": ROWS_PER_ROW_GROUP},
    ).parquet(path)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, where it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint_to_storage`, but via Parquet, so Spark plans from the actual size.

    A checkpoint inherits the size estimate of its plan. In an iterative self-join, that estimate
    is squared on every iteration, until computing it takes longer than the job itself.
    """
    path = new_scratch_path(rows.sparkSession)
    write_parquet(rows.write, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
