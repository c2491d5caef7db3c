"""Idempotent merge operations for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waveplan.sources.store import Store

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    right_keys = right.select(
        *(F.col(key).alias(f"taken_{key}") for key in keys)
    ).distinct()
    return left.join(
        right_keys,
        [F.col(key).eqNullSafe(F.col(f"taken_{key}")) for key in keys],
        "left_anti",
    )


def insert_new(store: Store, table: str, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table."""
    if store.exists(table):
        df = null_safe_anti_join(df, store.read(table, df.schema), keys)
    store.append(table, df)


class Buckets(NamedTuple):
    """A subset of the ``count`` buckets of a table that is hash-partitioned by ``keys``."""

    keys: Sequence[str]
    count: int
    names: frozenset[str] = frozenset()

    @classmethod
    def touched_by(
        cls, df: DataFrame, keys: Sequence[str], store: Store, table: str
    ) -> Buckets:
        """Return the buckets the rows hash to. A new table's bucket count is fixed at the shuffle partition count."""
        metadata = store.notes(table) if store.exists(table) else {}
        layout = cls(
            keys,
            metadata.get("buckets")
            or int(store.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return layout._replace(
            names=frozenset(
                name for (name,) in df.select(layout.of_row()).distinct().collect()
            )
        )

    def of_row(self) -> Column:
        """Return a column expression for each row's bucket name."""
        return F.pmod(F.hash(*self.keys), F.lit(self.count)).cast("string")

    def read(self, store: Store, table: str, schema: StructType) -> DataFrame:
        """Read the table's rows in these buckets."""
        return store.read_parts(table, self.names, schema)

    def replace(self, store: Store, table: str, df: DataFrame) -> None:
        """Overwrite these buckets with ``df``, leaving the files of other buckets untouched."""
        repartitioned = df.repartition(self.count, *self.keys)
        store.replace_parts(
            table, repartitioned, self.of_row(), self.names, {"buckets": self.count}
        )


def upsert(store: Store, table: str, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert or replace rows by key, rewriting only the affected `Buckets`."""
    buckets = Buckets.touched_by(df, keys, store, table)
    unchanged = null_safe_anti_join(buckets.read(store, table, df.schema), df, keys)
    buckets.replace(store, table, unchanged.unionByName(df))


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key on either side, with ``change_kind`` and the ``old`` and ``new`` values."""
    values = F.struct(*(name for name in new.columns if name not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_kind = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), DELETE)
        .when(F.col("old") == F.col("new"), UNCHANGED)
        .otherwise(UPDATE)
    )
    return joined.select(*keys, change_kind.alias("change_kind"), "old", "new")


def synchronize(
    store: Store, table: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply inserts, updates and deletes so that the table matches ``df``, and return the `diff_by_key` result.

    The changes are first written to ``<table>_changes`` and then applied atomically.
    """
    changes = store.replace(
        f"{table}_changes", diff_by_key(store.read(table, df.schema), df, keys)
    )
    remaining = changes.where(F.col("change_kind") != DELETE).select(*keys, "new.*")
    store.replace(table, remaining.select(*df.columns))
    return changes
