"""CSV export of the plan for the teams that carry out the migration."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waveplan.session import SUCCESS_MARKER_OPTIONS
from waveplan.sources.store import Store

EXPORT_TABLE = "migration_plan_csv"

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_export(plan: DataFrame, store: Store) -> str:
    """Write the plan as CSV partitioned by wave, and return the output directory.

    Each export fully supersedes the previous one, so a wave that is now empty leaves no stale partition.
    """
    output_dir = store.new_version(EXPORT_TABLE)
    export_df = plan.withColumn("wave", F.translate("migration_wave", " ", "_"))
    export_df.write.partitionBy("wave").options(
        **CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(output_dir)
    return output_dir


def read_export(store: Store, schema: StructType | str) -> DataFrame:
    """Read the latest export."""
    # The reader converts any string equal to nullValue to null, so use a value that cannot occur in the data.
    reader = store.spark.read.schema(schema).options(
        **CSV_OPTIONS,
        multiLine="true",
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        recursiveFileLookup="true",
    )
    return reader.csv(store.newest_version(EXPORT_TABLE))
