"""Reading a table's files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazette import schemas


def file_stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table's parquet files read as a stream with the declared schema.

    Besides ``<table>.parquet``, a file or a folder, it takes numbered portions: ``<table>-<number>.parquet``.
    """
    reader = spark.readStream.schema(schemas.struct(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir}/{table}{{,-[0-9]*}}.parquet")
