"""Streaming jobs over the notification feed: subscribe to a channel, and debounce it.

Every query checkpoints below the job's folder, so a restart with the same folder neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.plans.common import CHANGE_CHANNEL
from gazette.session import job_dir
from gazette.streaming.bursts import Debouncer
from gazette.streaming.source import file_stream


def subscribe(notifications: DataFrame, channel: str) -> DataFrame:
    """Notifications of one channel (matched exactly), copies included: seq, received_at, payload."""
    return notifications.where(F.col("channel") == F.lit(channel)).select("seq", "received_at", "payload")


def read_changes(spark: SparkSession, tables_dir: str, channel: str = CHANGE_CHANNEL, root: str | None = None) -> DataFrame:
    """Subscribe to one channel of the notification stream; return every payload read.

    Copies of a notification are dropped when the payloads are read, however far apart
    they came, so the stream keeps no state and drops nothing for being late.
    """
    root = root or job_dir(spark, "read_changes")
    stream = subscribe(file_stream(spark, tables_dir, "notifications"), channel)
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/payloads")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema("seq bigint, received_at timestamp, payload string").parquet(f"{root}/payloads").dropDuplicates(["seq"])


def debounce_stream(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Bursts of the notification stream per channel, state checkpointed across restarts."""
    debouncer = Debouncer(spark, root or job_dir(spark, "debounce_stream"))
    debouncer.take(file_stream(spark, tables_dir, "notifications", max_files))
    debouncer.flush()
    return debouncer.bursts()


def debounce_processing_time(spark: SparkSession, tables_dir: str, quiet_s: float = 2.0, root: str | None = None) -> DataFrame:
    """Debounce the live notification stream by arrival time, flushing after ``quiet_s`` of quiet.

    Times are the listener's clock, so results depend on when rows arrive.
    """
    debouncer = Debouncer(
        spark,
        root or job_dir(spark, "debounce_processing_time"),
        timed_by=F.current_timestamp(),
        quiet_us=round(quiet_s * 1_000_000),
        lateness_us=0,
    )
    debouncer.take(file_stream(spark, tables_dir, "notifications"))
    debouncer.flush()
    return debouncer.bursts()
