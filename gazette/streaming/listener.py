"""The change listener: notifications on one channel, debounced, each burst dispatched.

Every payload is decoded and kept as it arrives, invalid ones wrapped rather than dropped. The
channel is debounced, and whatever bursts a step closes are dispatched: one bulletin rendered per
edition date from the current tables and stored once per burst, outbox rows pointing to it,
and one message per burst in the run log. Outputs are written under the step's number and
overwritten, so a replayed step adds nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import changes as ch
from gazette.operators.debounce import QUIET_US
from gazette.plans.common import CHANGE_CHANNEL, Tables
from gazette.plans.dispatch import DispatchStore, dispatch_bursts
from gazette.session import job_dir, path_exists, use_json_semantics
from gazette.sources import runlog
from gazette.sources.tables import write_table
from gazette.streaming.bursts import Debouncer, OnArrival, OnClosed
from gazette.streaming.source import file_stream

OUTBOX_COLUMNS = ["burst_first_at", "send_order", "name", "recipient", "sender", "subject", "error"]
OUTBOX_SCHEMA = "burst_first_at timestamp, send_order bigint, name string, recipient string, sender string, subject string, error string"
DECODED_SCHEMA = "seq bigint, channel string, received_at timestamp, kind string, parsed string, step bigint"
CLOSED_SCHEMA = "channel string, first_at timestamp, last_at timestamp, step bigint"
DISPATCH_LOG_SCHEMA = "burst_first_at timestamp, logged_at timestamp, message string, batch_id bigint"


def run_log(root: str) -> str:
    """Where a listener with this root folder, and refreshes that share its log, write messages."""
    return f"{root}/log"


def dispatcher(spark: SparkSession, t: Tables, root: str, channel: str) -> OnClosed:
    """Dispatches the bursts that a step closed and logs their outcomes."""
    store = DispatchStore(f"{root}/dispatch")

    def handle(closed: DataFrame, step: int) -> None:
        if closed.isEmpty():
            return
        dispatch_bursts(spark, t, closed, store, channel, batch_id=step)
        written = spark.read.schema(DISPATCH_LOG_SCHEMA).parquet(store.log).where(F.col("batch_id") == step)
        runlog.append_log(spark, runlog.stored_log(spark, t.dir), run_log(root), written, f"listener-{step}", F.col("logged_at"), ["burst_first_at"])

    return handle


def payload_keeper(root: str) -> OnArrival:
    """Decodes a micro-batch's payloads and stores them under its step."""

    def keep(arrived: DataFrame, step: int) -> None:
        write_table(ch.decoded_columns(arrived, ["seq", "channel", "received_at"]), f"{root}/decoded/step={step}")

    return keep


def channel_debouncer(spark: SparkSession, tables_dir: str, root: str, channel: str = CHANGE_CHANNEL) -> Debouncer:
    """The listener's debouncer: payloads decoded as they arrive, bursts dispatched as they close."""
    use_json_semantics(spark)
    return Debouncer(
        spark, f"{root}/bursts", dispatcher(spark, Tables(spark, tables_dir), root, channel), on_arrival=payload_keeper(root)
    )


def channel_stream(spark: SparkSession, tables_dir: str, channel: str, max_files: int | None = None) -> DataFrame:
    """The notifications of one channel, matched exactly, as a stream."""
    return file_stream(spark, tables_dir, "notifications", max_files).where(F.col("channel") == channel)


def listen(
    spark: SparkSession, tables_dir: str, root: str, stop: threading.Event, channel: str = CHANGE_CHANNEL, max_files: int | None = None
) -> None:
    """Listen until ``stop`` is set, through idle spells; started again, it goes on where it stopped."""
    channel_debouncer(spark, tables_dir, root, channel).listen(channel_stream(spark, tables_dir, channel, max_files), stop)


def run_listener(spark: SparkSession, tables_dir: str, root: str, channel: str = CHANGE_CHANNEL, max_files: int | None = None) -> DispatchStore:
    """Dispatch every burst of the notifications that wait, then return."""
    debouncer = channel_debouncer(spark, tables_dir, root, channel)
    debouncer.take(channel_stream(spark, tables_dir, channel, max_files))
    debouncer.flush()
    return DispatchStore(f"{root}/dispatch")


def payloads_by_burst(spark: SparkSession, root: str, quiet_us: int = QUIET_US) -> DataFrame:
    """Each decoded notification once, with the start of its burst (NULL while that is open).

    All events within ``quiet`` share a burst, so payloads and bursts meet by equal spans of that
    length. Only an event that came after its burst had closed finds two: the one it formed itself
    closed later than it arrived.
    """
    if not path_exists(spark, f"{root}/decoded"):
        return spark.createDataFrame([], "seq bigint, received_at timestamp, kind string, parsed string, burst_first_at timestamp")
    span = lambda at: F.floor(F.unix_micros(at) / quiet_us)
    spans = F.explode(F.sequence(span("first_at"), span("last_at"))).alias("span")
    bursts = spark.read.schema(CLOSED_SCHEMA).parquet(f"{root}/bursts/bursts")
    closed = bursts.select(F.col("channel").alias("of"), spans, F.col("step").alias("closed_in"), "first_at")
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{root}/decoded")
    same = (F.col("channel") == F.col("of")) & (span("received_at") == F.col("span")) & (F.col("closed_in") >= F.col("step"))
    met = decoded.join(closed, same, "left")
    once = met.groupBy("seq").agg(F.min(F.struct("step", "closed_in", "first_at", "received_at", "kind", "parsed")).alias("row"))
    return once.select("seq", "row.received_at", "row.kind", "row.parsed", F.col("row.first_at").alias("burst_first_at"))


def listener_payloads(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every payload of the change channel, decoded by the running listener, with its burst.

    The listener is stopped once all waiting notifications have come and their last burst has closed.
    """
    use_json_semantics(spark)
    root = root or job_dir(spark, "listener_payloads")
    debouncer = Debouncer(spark, f"{root}/bursts", on_arrival=payload_keeper(root))
    debouncer.listen(channel_stream(spark, tables_dir, CHANGE_CHANNEL, max_files), threading.Event(), drain=True)
    return payloads_by_burst(spark, root)


def change_listener(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Outbox rows of every burst on the change channel, one per member."""
    root = root or job_dir(spark, "change_listener")
    store = run_listener(spark, tables_dir, root, max_files=max_files)
    if not path_exists(spark, store.outbox):  # no burst has closed yet
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(store.outbox).select(*OUTBOX_COLUMNS)


def listener_log(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """The run log after the listener has dispatched every burst: stored rows and one per burst."""
    root = root or job_dir(spark, "listener_log")
    run_listener(spark, tables_dir, root, max_files=max_files)
    return runlog.full_log(spark, runlog.stored_log(spark, tables_dir), run_log(root))
