"""What the text operators share: sessions, Arrow batch sizes and typed text columns."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.session import ship_package

ROWS_PER_BATCH = 500
BYTES_PER_BATCH = "8m"  # a longer row makes a batch of its own


def prepare(spark: SparkSession) -> None:
    """Let executors import this package, and keep Arrow batches small enough for long texts."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def texts(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id and text (null becomes empty) of a documents table, with further named columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, text.alias("text"))


def map_rows(rows: DataFrame, build: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``build()``'s function to every Arrow batch; ``build`` runs once per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apply = build()
        for batch in batches:
            yield apply(batch)

    return rows.mapInPandas(run, schema)


_WORKER_CACHES: list[dict] = []


def worker_cache() -> dict:
    """A dict for what tasks leave to later tasks of their Python worker."""
    _WORKER_CACHES.append({})
    return _WORKER_CACHES[-1]


_M_MMAP_THRESHOLD = -3  # number of that setting in the C library
_LARGE_ARRAY = 4 << 20


def free_worker_memory() -> None:
    """Give back what earlier tasks left in this Python worker; for the start of tasks that need much.

    From then on, arrays of 4 MB or more go back to the system as soon as they are freed.
    """
    if any(_WORKER_CACHES):
        for cache in _WORKER_CACHES:
            cache.clear()
        gc.enable()
        gc.collect()
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):  # the C library keeps freed arrays otherwise
        library.malloc_trim(0)
        library.mallopt(_M_MMAP_THRESHOLD, _LARGE_ARRAY)
