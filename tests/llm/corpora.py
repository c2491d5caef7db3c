"""Helpers for building small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ri to mu na shi ko te wa ne".split(),
    "bb": "sch ver ung lich ber eit ach zu ö tz".split(),
    "cc": "eau oi que é lle ion aux ç ré ou".split(),
}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    score rejected verdict label weight draw features counts stratum good words item width size shard slot lane own
    position copies number count rank digest start end bucket pivot salt salts group_rows filter_word kept numbers
    rule key target taken quality toxic n_chars blocks a.b""".split()


def generate_text(seed: object, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from row tuples. Omitted trailing columns are null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, table_name: str = "documents"):
    """Build a DataFrame from row tuples, with extra columns to expose column name collisions in operators."""
    rows = spark.createDataFrame(make_arrow_table(table_name, rows))
    return rows.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def write_source(source_dir, **tables) -> str:
    """Write all input tables as Parquet and return their directory. Unspecified tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        for name in sorted({*CONFLICTING_COLUMNS} - {*table.column_names}):
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, source_dir / f"{table_name}.parquet")
    return str(source_dir)


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, whitespace-only and very long texts, a duplicate row, and a null ID."""
    duplicate_row = (-5, generate_text("repeated"), "aa", "web")
    return [
        (-1, None),
        (-2, "", "aa", "web"),
        (-3, " \t\n\x0b\x0c\r", None, "web"),
        (-4, generate_text("long", 30_000), "aa", None),
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id"), "aa", "web"),
    ]
