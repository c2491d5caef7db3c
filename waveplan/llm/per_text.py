"""Per-text processing on executors: an Arrow UDF wrapper, and hash functions for words and word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

OUTPUT_BATCH_ROWS = 256
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    text_col: str,
    func_factory: Callable[[], Callable[[bytes], object]],
    return_type: str,
) -> Column:
    """Apply a function to each text in a column, passed as UTF-8 bytes (empty for null).

    ``func_factory`` is called once per task and returns the function, which may hold a model or a cache.
    Texts are deserialized one at a time, and results are returned in small Arrow batches.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for start in range(0, len(texts), OUTPUT_BATCH_ROWS):
                results = [
                    func(value.as_py() or b"")
                    for value in texts.slice(start, OUTPUT_BATCH_ROWS)
                ]
                yield pa.array(results, arrow_type)

    return per_text(F.col(text_col).cast("binary"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already configures a size.

    Every task holds several copies of a batch, all outside the Spark-managed heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes, computed by repeatedly doubling the width.

    The result is empty if there are fewer than ``width`` hashes.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_bits(mix_bits(hashes[:-step]) + hashes[step:])
        current_width += step
    return hashes


def mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value."""
    hashes = hashes * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))
