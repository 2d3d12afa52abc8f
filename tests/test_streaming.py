"""Streaming jobs: batch boundaries anywhere, restarts mid-burst, and agreement with batch."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import threading
import time
from collections import Counter

import pyarrow.parquet as pq
from gazette.plans import refresh
from gazette.streaming import bursts, stream_debounce, stream_refresh
from gazette.streaming.bursts import Debouncer
from gazette.streaming.source import file_stream

T0 = dt.datetime(2026, 12, 15, 8, 0, 0, tzinfo=dt.timezone.utc)


def split_table(src: str, table: str, dest: str, parts: int, order: str) -> None:
    """Write a table as ``parts`` files in ``order``, one after another so file times follow it."""
    data = pq.read_table(f"{src}/{table}.parquet").sort_by(order)
    step = -(-data.num_rows // parts)
    for k in range(parts):
        pq.write_table(data.slice(k * step, step), f"{dest}/{table}-{k:03d}.parquet")
        time.sleep(0.05)


def copy_tables(src: str, dest: str, names: list[str]) -> None:
    for n in names:
        shutil.copyfile(f"{src}/{n}.parquet", f"{dest}/{n}.parquet")


def _write_events(path: str, rows: list[tuple]) -> None:
    import pyarrow as pa

    table = pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "channel": pa.array([r[1] for r in rows]),
            "received_at": pa.array([T0 + dt.timedelta(seconds=r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
            "payload": pa.array(["{}"] * len(rows)),
        }
    )
    pq.write_table(table, path)


def test_restart_mid_burst_emits_it_once(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed)
    # Made-up events: a burst that straddles the restart, one copy, and a later burst.
    _write_events(f"{feed}/notifications-000.parquet", [(1, "c", 0.0), (2, "c", 1.0), (3, "c", 1.5)])
    debouncer = Debouncer(spark, out)
    debouncer.take(file_stream(spark, feed, "notifications"))
    assert debouncer.bursts().count() == 0
    time.sleep(0.1)
    _write_events(f"{feed}/notifications-001.parquet", [(3, "c", 1.5), (4, "c", 3.0), (5, "c", 10.0)])
    got = sorted((r.first_at, r.events) for r in stream_debounce.debounce_stream(spark, feed, out).collect())
    base = T0.replace(tzinfo=None)
    assert got == [(base, 4), (base + dt.timedelta(seconds=10), 1)]


def test_burst_over_many_batches_comes_out_once_and_whole(spark, scratch):
    # Made-up events: one burst of channel a with late rows, other channels in between.
    for k in range(6):
        _write_events(f"{scratch}/notifications-{k}.parquet", [(2 * k, "a", [1.5, 0.0, 3.0, 4.5, 3.0, 6.0][k]), (2 * k + 1, "b", 5.0 * k)])
        time.sleep(0.05)
    got = stream_debounce.debounce_stream(spark, scratch, f"{scratch}/out", max_files=1).collect()
    seen = Counter((r.channel, (r.last_at - r.first_at).total_seconds(), r.events) for r in got)
    assert seen == {("a", 6.0, 6): 1, ("b", 0.0, 1): 6}


def test_events_after_their_burst_closed_are_kept(spark, scratch):
    for k, at in enumerate([0.0, 100.0, 1.0]):
        _write_events(f"{scratch}/notifications-{k}.parquet", [(k, "a", at)])
        time.sleep(0.05)
    got = stream_debounce.debounce_stream(spark, scratch, f"{scratch}/out", max_files=1).collect()
    assert sorted((r.first_at - T0.replace(tzinfo=None)).total_seconds() for r in got) == [0.0, 1.0, 100.0]


def test_arrival_debounce_counts_each_notification_once(spark, scratch):
    _write_events(f"{scratch}/notifications-0.parquet", [(1, "a", 0.0), (2, "a", 900.0), (2, "a", 900.0), (3, "b", 5.0)])
    got = stream_debounce.debounce_processing_time(spark, scratch, root=f"{scratch}/out").collect()
    assert {(r.channel, r.events) for r in got} == {("a", 2), ("b", 1)}


def values(rows) -> Counter:
    """Rows without their ids, whose new values are open."""
    return Counter((r.zone_id, r.description, r.temperature, r.forecast_date) for r in rows)


def test_stream_refresh_equals_backfill(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    copy_tables(sf001, tables, ["zones", "forecasts", "responses", "logs"])
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    copy_tables(sf001, feed, ["zones", "forecasts"])
    split_table(sf001, "responses", feed, 5, "seq")
    streamed = stream_refresh.refresh_stream(spark, feed, root=os.path.join(scratch, "stream"), max_files=1).collect()
    replayed = refresh.refresh_backfill(spark, tables).collect()
    assert values(streamed) == values(replayed)
    ids = [r.id for r in streamed]
    assert len(ids) == len(set(ids))


def test_covering_blocks_hold_every_batch_once():
    for n in [0, 1, 15, 16, 17, 255, 256, 1000, 5000]:
        held = [b for size, first in bursts.covering_blocks(n) for b in range(first, first + size)]
        assert sorted(held) == list(range(n))
        assert len(bursts.covering_blocks(n)) <= 15 * 4


def test_copies_are_known_however_many_batches_ago_they_came(spark, scratch, monkeypatch):
    monkeypatch.setattr(bursts, "FAN", 2)  # merges blocks after a few batches
    for k in range(6):
        _write_events(f"{scratch}/notifications-{k}.parquet", [(1, "a", 0.0), (10 + k, "a", 60.0 * k)])
        time.sleep(0.05)
    got = stream_debounce.debounce_stream(spark, scratch, f"{scratch}/out", max_files=1).collect()
    assert Counter(r.events for r in got) == {2: 1, 1: 5}


def test_an_interrupted_flush_is_finished_before_new_events(spark, scratch, monkeypatch):
    _write_events(f"{scratch}/notifications-0.parquet", [(1, "a", 0.0)])
    debouncer = Debouncer(spark, f"{scratch}/out")
    debouncer.take(file_stream(spark, scratch, "notifications"))

    def lost(*_):
        raise OSError("made up: the marker cannot be written")

    with monkeypatch.context() as broken:
        broken.setattr(bursts, "touch", lost)
        try:
            debouncer.flush()
        except OSError:
            pass
    _write_events(f"{scratch}/notifications-1.parquet", [(2, "a", 1.0)])
    debouncer.take(file_stream(spark, scratch, "notifications"))
    debouncer.flush()
    assert sorted(r.events for r in debouncer.bursts().collect()) == [1, 1]
