"""A store that also registers its tables and views in the Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from waveplan.session import resolve_hadoop_path, new_scratch_path
from waveplan.sources.store import Store

DEFAULT_DATABASE = "MIGRATION_PLANNING"
DEFAULT_SCHEMA = "ANALYTICS"
# Table property that holds the location of the namespace that published the table.
OWNER_PROPERTY = "waveplan.location"


class TableNameConflictError(ValueError):
    """Raised when a catalog table with the same name has a different owner or schema."""


class Namespace(Store):
    """A deployment target whose tables are queried in SQL as ``<database>_<schema>.<table>``.

    The files are the source of truth and the catalog only references them, so a session without a
    persistent metastore can resume from an earlier one. A catalog table published from another
    location is not modified unless ``take_over`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = DEFAULT_DATABASE,
        schema: str = DEFAULT_SCHEMA,
        take_over: bool = False,
    ) -> None:
        super().__init__(spark, location)
        self.database = database
        self.schema = schema
        self.take_over = take_over
        self.name = f"{database}_{schema}".lower()
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A namespace is named with letters, digits and '_', not {database}.{schema}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty `DryRunNamespace` under the session's checkpoint directory."""
        return DryRunNamespace(spark, new_scratch_path(spark))

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self.name}.{name}"

    def create(self) -> None:
        """Create the catalog schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {to_sql_literal(self._full_location())}"
        )

    def replace(
        self, table: str, df: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Write a new version of the table, then point the catalog table at it."""
        is_published = self._is_published(table, df)
        stored_df = super().replace(table, df, notes)
        self._point(table, stored_df, is_published)
        return stored_df

    def publish(self, table: str) -> str:
        """Register an already stored table in the catalog and return its qualified name."""
        stored_df = self.read(table)
        self._point(table, stored_df, self._is_published(table, stored_df))
        return self.qualified(table)

    def create_view(
        self, view: str, query: str, temporary: bool = False, comment: str = ""
    ) -> DataFrame:
        """Create or replace a view. It is resolved on every read, so it reflects replaced tables.

        A temporary view, which may call the session's Python UDFs, is named
        ``<database>_<schema>_<view>``.
        """
        name = f"{self.name}_{view}" if temporary else self.qualified(view)
        view_type = "TEMPORARY VIEW" if temporary else "VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {name} COMMENT {to_sql_literal(comment)} AS {query}"
        )
        return self.spark.table(name)

    def _full_location(self) -> str:
        fs, path = resolve_hadoop_path(self.spark, self.location)
        return fs.makeQualified(path).toString()

    def _is_published(self, table: str, df: DataFrame) -> bool:
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            return False
        owner = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            OWNER_PROPERTY
        )
        if owner != self._full_location() and not self.take_over:
            raise TableNameConflictError(
                f"{name} belongs to {owner or 'someone else'}; choose another name, or take it over"
            )
        if self.spark.table(name).dtypes != df.dtypes:
            raise TableNameConflictError(
                f"The catalog already has a table {name} with other columns"
            )
        return True

    def _point(self, table: str, stored_df: DataFrame, is_published: bool) -> None:
        name = self.qualified(table)
        location_clause = f"LOCATION {to_sql_literal(self.newest_version(table))}"
        properties_clause = f"TBLPROPERTIES ('{OWNER_PROPERTY}' = {to_sql_literal(self._full_location())})"
        if not is_published:
            self.create()
            self.spark.sql(
                f"CREATE TABLE {name} ({stored_df.schema.toDDL()}) USING parquet {location_clause} {properties_clause}"
            )
            return
        if self.take_over:
            self.spark.sql(f"ALTER TABLE {name} SET {properties_clause}")
        self.spark.sql(f"ALTER TABLE {name} SET {location_clause}")
        self.spark.catalog.refreshTable(name)


class DryRunNamespace(Namespace):
    """A namespace for dry runs. It registers only temporary views, under a unique name prefix."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.name = f"trial_{uuid.uuid4().hex[:12]}"

    def qualified(self, name: str) -> str:
        return f"{self.name}_{name}"

    def create_view(
        self, view: str, query: str, temporary: bool = True, comment: str = ""
    ) -> DataFrame:
        return super().create_view(view, query, True, comment)

    def _is_published(self, table: str, df: DataFrame) -> bool:
        return False

    def _point(self, table: str, stored_df: DataFrame, is_published: bool) -> None:
        stored_df.createOrReplaceTempView(self.qualified(table))


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
