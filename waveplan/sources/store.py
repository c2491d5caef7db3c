"""Versioned Parquet storage for result tables, in a location accessible to all executors."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waveplan.session import resolve_hadoop_path, new_scratch_path, write_parquet

FULL_SNAPSHOT_SUFFIX = "-whole"
METADATA_FILE = "_notes.json"


class MissingTableError(LookupError):
    """Raised when a table is read before any job has written it."""


class Store:
    """A directory of tables stored as immutable versions.

    Each write goes to a new ``<table>/<version>`` directory and is committed once Spark writes the
    ``_SUCCESS`` marker. As a result, an interrupted write has no effect, readers keep the version they
    started with, and a job can read the table it is overwriting. Only `release` deletes data.

    A table consists of its latest full snapshot plus the named partitions written since, such as dates
    or load intervals. Each partition is read from the latest version that contains it.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._own_versions: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current state of the table. Pass ``schema`` if all of its partitions may be empty."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        paths = [*self._whole(table), *self.parts(table).values()] or [
            self.newest_version(table)
        ]
        return reader.parquet(*paths)

    def read_parts(
        self, table: str, partition_names: Collection[str], schema: StructType | str
    ) -> DataFrame:
        """Read the given partitions, treating a missing partition or table as empty."""
        paths = [
            path for name, path in self.parts(table).items() if name in partition_names
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def notes(self, table: str) -> dict:
        """Return the metadata stored with the table's latest version."""
        fs, path = resolve_hadoop_path(
            self.spark, f"{self.newest_version(table)}/{METADATA_FILE}"
        )
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def replace(
        self, table: str, df: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Atomically overwrite the table and its ``notes`` metadata, and return the data read back from storage."""
        version_dir = self.new_version(table, FULL_SNAPSHOT_SUFFIX, notes)
        write_parquet(df.write.mode("append"), version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def append(
        self, table: str, df: DataFrame, partition_name: str | None = None
    ) -> DataFrame:
        """Append ``df`` as a single partition and return that partition read back from storage.

        Reusing a partition name overwrites the data previously appended under it.
        """
        partition_name = partition_name or uuid.uuid4().hex
        version_dir = self.replace_parts(
            table, df, F.lit(partition_name), [partition_name]
        )
        return self.spark.read.schema(df.schema).parquet(
            f"{version_dir}/part={partition_name}"
        )

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partition_names: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> str:
        """Atomically overwrite the partitions that ``partition_col`` assigns rows to, and return the version directory.

        Partitions listed in ``partition_names`` are overwritten even if they receive no rows.
        """
        for name in partition_names:
            if not name.replace("-", "").replace("_", "").isalnum():
                raise ValueError(
                    f"A part is named with letters, digits, '-' and '_', not {name!r}"
                )
        version_dir = self.new_version(table, notes=notes)
        for name in partition_names:
            fs, path = resolve_hadoop_path(self.spark, f"{version_dir}/part={name}")
            fs.mkdirs(path)
        write_parquet(
            df.withColumn("part", partition_col)
            .write.mode("append")
            .partitionBy("part"),
            version_dir,
        )
        return version_dir

    def parts(self, table: str) -> dict[str, str]:
        """Map each partition name to its current directory."""
        versions = self._versions(table)
        latest_snapshot = max(
            (version for version in versions if version.endswith(FULL_SNAPSHOT_SUFFIX)),
            default="",
        )
        incremental_versions = {
            version for version in versions if version > latest_snapshot
        }
        split_paths = (
            path.rpartition("/part=") for path in self._list(f"{table}/*/part=*")
        )
        return {
            name: f"{version}/part={name}"
            for version, _, name in split_paths
            if version in incremental_versions
        }

    def filled_parts(self, table: str) -> list[str]:
        """Return the names of the non-empty partitions."""
        non_empty_dirs = {
            file.rpartition("/")[0]
            for file in self._list(f"{table}/*/part=*/*.parquet")
        }
        return [
            name for name, path in self.parts(table).items() if path in non_empty_dirs
        ]

    def superseded(self, table: str) -> list[str]:
        """List the directories no new reader will use: obsolete versions and overwritten partitions of active ones."""
        versions = self._versions(table)
        partition_dirs = set(self.parts(table).values())
        active_versions = {
            *versions[-1:],
            *self._whole(table),
            *(path.rpartition("/")[0] for path in partition_dirs),
        }
        stale_dirs = (
            path
            for path in self._list(f"{table}/*/part=*")
            if path not in partition_dirs
        )
        return sorted(
            {*versions} - active_versions
            | {
                path
                for path in stale_dirs
                if path.rpartition("/")[0] in active_versions
            }
        )

    def release(self, table: str) -> list[str]:
        """Delete the `superseded` directories written by this instance, and return the remaining ones.

        Data written by an earlier run may still have readers, so it is left to a retention policy.
        """
        retained_dirs = []
        for directory in self.superseded(table):
            if self._own_versions.isdisjoint(directory.split("/")[-2:]):
                retained_dirs.append(directory)
            else:
                fs, path = resolve_hadoop_path(self.spark, directory)
                fs.delete(path, True)
        return retained_dirs

    def new_version(
        self, table: str, suffix: str = "", notes: Mapping | None = None
    ) -> str:
        """Allocate a version directory that sorts after all existing versions, and write any ``notes`` to it."""
        version_numbers = (
            int(version_dir.rpartition("/v")[2].split("-")[0])
            for version_dir in self._list(f"{table}/v*-*")
        )
        version = f"v{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}{suffix}"
        self._own_versions.add(version)
        version_dir = f"{self.location}/{table}/{version}"
        if notes:
            fs, path = resolve_hadoop_path(self.spark, f"{version_dir}/{METADATA_FILE}")
            stream = fs.create(path, False)
            try:
                stream.write(json.dumps(notes).encode())
            finally:
                stream.close()
        return version_dir

    def newest_version(self, table: str) -> str:
        """Return the directory of the latest committed version."""
        versions = self._versions(table)
        if not versions:
            raise MissingTableError(
                f"{self.location} has no table {table}; run the job that stores it"
            )
        return versions[-1]

    def progress_folder(self, table: str) -> str:
        """Return the checkpoint location of the streaming query that maintains the table."""
        return f"{self.location}/progress/{table}"

    def _whole(self, table: str) -> list[str]:
        return [
            version
            for version in self._versions(table)
            if version.endswith(FULL_SNAPSHOT_SUFFIX)
        ][-1:]

    def _versions(self, table: str) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self._list(f"{table}/*/_SUCCESS")
        ]

    def _list(self, pattern: str) -> list[str]:
        """List the paths matching a glob, fetched from the JVM as one string to avoid several Py4J calls per path."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.location}/{pattern}")
        statuses = fs.globStatus(path)
        jvm = self.spark._jvm
        if not statuses:
            return []
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
