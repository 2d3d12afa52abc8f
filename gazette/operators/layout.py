"""Layout guards for CPU-heavy row-wise steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when a scan yields fewer tasks than cores.

    A parquet split cannot be smaller than one row group, so a file written as a
    single large row group becomes one task. For a costly per-row step, such as JSON
    parsing, a round-robin repartition then pays for itself. Inputs that already
    arrive in enough splits, as large tables do, are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
