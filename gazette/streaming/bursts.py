"""Bursts of a notification stream, built up micro-batch by micro-batch.

Each micro-batch adds its events to those of the bursts still open and runs the batch
debounce on both, so the work of a hot channel is spread like any other aggregate. Open
bursts are kept as cells (one row per channel and two seconds), however many events they
hold. A burst closes once an event of its channel is so much newer that no row can still
join it, or by ``flush`` when the input has gone idle.

Every micro-batch or flush is a numbered step that reads what the step before it left and
writes into folders of its own, so a step that is replayed after a failure replaces its
outputs. Events that come even later than ``lateness`` are never dropped: if their burst
has closed, they form a burst of their own.

Copies of a notification are told by the numbers seen before. Each micro-batch writes its
own as a block, and every ``FAN`` blocks are merged into a larger one, so a batch opens a
few dozen folders at most, however many batches came before it.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gazette import schemas
from gazette.operators import debounce as db
from gazette.session import names_in, path_exists, touch
from gazette.sources.tables import write_table

# Notifications may arrive up to 5 s behind rows that arrived before them.
LATENESS_US = 5_000_000
# Blocks of seen notifications merged into one.
FAN = 16
SEEN_SCHEMA = "seq bigint, sent bigint"
CELLS_SCHEMA = "channel string, __cell bigint, __lo bigint, __hi bigint, __n bigint"
NEWEST_SCHEMA = "channel string, newest bigint"

OnClosed = Callable[[DataFrame, int], None]
OnArrival = Callable[[DataFrame, int], None]


def covering_blocks(batches: int) -> list[tuple[int, int]]:
    """The fewest blocks, each (size, first batch), that hold the first ``batches`` micro-batches."""
    blocks, end, size = [], batches, 1
    while end:
        for _ in range(end % (size * FAN) // size):
            end -= size
            blocks.append((size, end))
        size *= FAN
    return blocks


@dataclass(frozen=True)
class Debouncer:
    """A debounced notification stream and the folder that keeps its state and bursts.

    ``timed_by`` gives each event's time, ``received_at`` unless stated. ``on_closed`` is
    called with the bursts that a step closed and the step's number; a replayed step calls
    it again with the same bursts. ``on_arrival`` is called first, with the notifications of
    a micro-batch as they came, copies included.
    """

    spark: SparkSession
    root: str
    on_closed: OnClosed | None = None
    timed_by: Column | None = None
    quiet_us: int = db.QUIET_US
    lateness_us: int = LATENESS_US
    on_arrival: OnArrival | None = None

    def take(self, notifications: DataFrame) -> None:
        """Debounce everything that waits in the stream; bursts that may go on stay open."""
        self._writer(notifications, self._arrived).trigger(availableNow=True).start().awaitTermination()

    def flush(self) -> None:
        """Close all open bursts. To be called between ``take`` calls, when input is idle."""
        last = max((int(n) for n in names_in(self.spark, f"{self.root}/steps") if n.isdigit()), default=None)
        if last is not None and last % 2 == 0:
            self._advance(last + 1, last, None)

    def listen(self, notifications: DataFrame, stop: threading.Event, poll_s: float = 0.5, drain: bool = False) -> None:
        """Keep debouncing in one running query until ``stop`` is set.

        Silence as long as ``quiet`` closes the open bursts. With ``drain``, return once all that
        waits has been taken and its bursts have closed.
        """
        turn = threading.Lock()  # a flush never runs beside a micro-batch
        heard, may_be_open, over = time.monotonic(), True, False

        def arrived(batch: DataFrame, batch_id: int) -> None:
            nonlocal heard, may_be_open
            with turn:
                if over:  # failing leaves the batch to the next start
                    raise RuntimeError("the listener has stopped")
                self._arrived(batch, batch_id)
                heard, may_be_open = time.monotonic(), True

        query = self._writer(notifications, arrived).trigger(processingTime=f"{round(poll_s * 1000)} milliseconds").start()
        try:
            if drain:
                query.processAllAvailable()
            while query.isActive and not stop.is_set() and (may_be_open or not drain):
                with turn:
                    if may_be_open and time.monotonic() - heard >= self.quiet_us / 1_000_000:
                        self.flush()
                        may_be_open = False
                stop.wait(poll_s)
            if not query.isActive:
                query.awaitTermination()  # raises what ended it
        finally:
            with turn:
                over = True
            query.stop()

    def _writer(self, notifications: DataFrame, arrived: OnArrival) -> DataStreamWriter:
        return notifications.writeStream.foreachBatch(arrived).option("checkpointLocation", f"{self.root}/checkpoint")

    def bursts(self) -> DataFrame:
        """All bursts closed so far."""
        if not path_exists(self.spark, f"{self.root}/bursts"):
            return self.spark.createDataFrame([], schemas.BURST)
        return self.spark.read.schema(schemas.BURST).parquet(f"{self.root}/bursts").select(*schemas.BURST.fieldNames())

    def _path(self, table: str, step: int) -> str:
        return f"{self.root}/{table}/step={step}"

    def _read(self, table: str, step: int | None, schema: str) -> DataFrame:
        if step is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table, step))

    def _arrived(self, batch: DataFrame, batch_id: int) -> None:
        # Even steps are micro-batches; the odd step after one is its flush.
        step = 2 * batch_id
        before = self._step_before(step)
        if self.on_arrival is not None:
            self.on_arrival(batch, step)
        at = F.col("received_at") if self.timed_by is None else self.timed_by
        events = batch.select("channel", "seq", F.unix_micros("received_at").alias("sent"), at.alias("at")).dropDuplicates(["seq"])
        if batch_id:
            # Copies of a notification have its time too, so only that span of earlier events is read.
            low, high = batch.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
            known = self._seen(covering_blocks(batch_id)).where(F.col("sent").between(low, high))
            events = events.join(known.select("seq"), "seq", "left_anti").select(*events.columns)
        events = write_table(events, self._path("events", step))
        self._remember(events.select("seq", "sent"), batch_id)
        self._advance(step, before, events)

    def _step_before(self, step: int) -> int | None:
        """The step that a micro-batch goes on from; a flush that was interrupted is finished first."""
        flush = step - 1
        if step == 0:
            return None
        if path_exists(self.spark, f"{self.root}/steps/{flush}"):
            return flush
        if path_exists(self.spark, self._path("newest", flush)):
            self._advance(flush, flush - 1, None)
            return flush
        return flush - 1

    def _seen(self, blocks: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self.root}/seen/{size}/{first}" for size, first in blocks]
        return self.spark.read.schema(SEEN_SCHEMA).parquet(*paths)

    def _remember(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's block of seen notifications, and the larger blocks that it completes."""
        write_table(events, f"{self.root}/seen/1/{batch_id}")
        size = FAN
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = self._seen([(size // FAN, at) for at in range(first, batch_id + 1, size // FAN)])
            # In order of time, so that a reader skips what lies outside its span.
            write_table(parts.repartitionByRange("sent").sortWithinPartitions("sent"), f"{self.root}/seen/{size}/{first}")
            size *= FAN

    def _advance(self, step: int, before: int | None, events: DataFrame | None) -> None:
        """Close what can be closed, with new events or, without any, by flushing."""
        cells = self._read("open", before, CELLS_SCHEMA)
        newest = self._read("newest", before, NEWEST_SCHEMA)
        if events is not None:
            cells = db.merge_cells(cells.unionByName(db.to_cells(events, ["channel"], "at", self.quiet_us)), ["channel"])
            seen = events.select("channel", F.unix_micros("at").alias("newest"))
            newest = newest.unionByName(seen).groupBy("channel").agg(F.max("newest").alias("newest"))
        newest = write_table(newest, self._path("newest", step))
        bursts = db.bursts_of(cells, ["channel"], self.quiet_us)
        if events is not None:
            over = F.unix_micros("closed_at") <= F.col("newest") - self.lateness_us
            bursts = bursts.join(newest, "channel").where(over)
        closed = write_table(bursts.select(*schemas.BURST.fieldNames()), self._path("bursts", step))
        if self.on_closed is not None:
            self.on_closed(closed, step)
        # A channel's closed bursts all lie before its open ones.
        ends = closed.groupBy("channel").agg(F.max(F.unix_micros("last_at")).alias("end"))
        still_open = cells.join(ends, "channel", "left").where("end IS NULL OR __lo > end").select(*cells.columns)
        write_table(still_open, self._path("open", step))
        touch(self.spark, f"{self.root}/steps/{step}")
