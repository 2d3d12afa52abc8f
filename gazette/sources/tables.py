"""Typed loads and writes of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.session import path_exists, shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    The schema is given, never inferred, so the scan prunes columns and pushes filters
    down to the parquet reader.
    """
    return spark.read.schema(schemas.struct(name)).parquet(f"{tables_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a table as parquet; with partitions, overwrite only the partitions written.

    Returns the stored table, read with the schema that was written, so that a table
    without rows reads as empty instead of having no schema to infer.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def merge_table(df: DataFrame, path: str, partition_by: str, key: str) -> DataFrame:
    """Write rows by ``key``: they replace stored rows with their keys and leave all others.

    Partitions that receive rows are rewritten with what they held for other keys.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        shared_root(spark)
        df = df.checkpoint()
        stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        touched = stored.join(df.select(partition_by).distinct(), partition_by, "left_semi")
        others = touched.join(df.select(key).distinct(), key, "left_anti").select(*df.columns)
        df = df.unionByName(others).checkpoint()
    return write_table(df, path, [partition_by])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to a table's declared schema; omitted columns become NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None)).cast(field.dataType).alias(name)
            for name, field in zip(schemas.struct(table).fieldNames(), schemas.struct(table).fields)
        ]
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per declared column: its type name, the table's row count and its NULL count.

    All counts come from a single aggregation pass over the table.
    """
    cols = schemas.columns(table)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(name).isNull()).alias(f"n{i}") for i, (name, _) in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"n{i}").alias("null_count"))
                for i, (name, kind) in enumerate(cols)
            ]
        )
    )
    return agg.select(F.lit(table).alias("table_name"), "row_count", stacked.alias("c")).select(
        "table_name",
        "c.column_name",
        "c.data_type",
        F.col("row_count").cast("bigint"),
        F.col("c.null_count").cast("bigint").alias("null_count"),
    )


def load_tables(spark: SparkSession, tables_dir: str, out_dir: str, tables=schemas.STORED_TABLES) -> DataFrame:
    """Typed load of the stored tables: write each in its declared schema, then profile it.

    Nothing is dropped, deduplicated or trimmed. Returns one row per (table, column).
    """
    profiles = []
    for name in tables:
        target = f"{out_dir}/{name}"
        write_table(conform(read_table(spark, tables_dir, name), name), target)
        profiles.append(column_profile(spark.read.schema(schemas.struct(name)).parquet(target), name))
    return reduce(DataFrame.unionByName, profiles)
