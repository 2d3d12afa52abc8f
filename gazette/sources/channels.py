"""Change channels: the payloads that runs have published, kept by channel and run.

A rerun replaces what its run has published on the channel, also when it publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.sources.versions import read_runs, replace_runs

STORE_SCHEMA = "forecast_id bigint, op string, zone_id bigint, forecast_date date, payload string, channel string, run_id string"


def publish_changes(payloads: DataFrame, store: str, channel: str, run_id: str | Column, runs: list[str] | None = None) -> None:
    """Publish payload rows on a channel under a run id, or a column of the ids of ``runs``.

    Call only after the state the payloads describe is written.
    """
    out = payloads.select(
        F.col("forecast_id").cast("bigint"),
        F.col("op").cast("string") if "op" in payloads.columns else F.lit(None).cast("string").alias("op"),
        F.col("zone_id").cast("bigint") if "zone_id" in payloads.columns else F.lit(None).cast("bigint").alias("zone_id"),
        F.col("forecast_date").cast("date") if "forecast_date" in payloads.columns else F.lit(None).cast("date").alias("forecast_date"),
        "payload",
        F.lit(channel).alias("channel"),
        (run_id if isinstance(run_id, Column) else F.lit(run_id)).alias("run_id"),
    )
    replace_runs(out, f"{store}/{channel}", "run_id", [run_id] if runs is None else runs)


def read_channel(spark: SparkSession, store: str, channel: str) -> DataFrame:
    """Every payload published on a channel, read back as a batch table."""
    return read_runs(spark, f"{store}/{channel}", STORE_SCHEMA, "run_id")
