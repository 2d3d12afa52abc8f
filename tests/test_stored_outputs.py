"""Outputs when there is nothing to report, when tables are folders, and when jobs run again."""

from __future__ import annotations

import datetime as dt
import os

from gazette import schemas
from gazette.plans import audit
from gazette.plans.common import CHANGE_CHANNEL
from gazette.streaming import stream_debounce

DAY = dt.datetime(2026, 12, 15, 8, tzinfo=dt.timezone.utc)


def clean_tables(spark, folder: str, **rows) -> str:
    """A made-up folder of tables that are empty but for the given rows, each table a folder."""
    for name in [*schemas.DECLARED, *schemas.IN_FLIGHT]:
        df = spark.createDataFrame(rows.get(name, []), schemas.struct(name))
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def note(seq: int, seconds: float, channel: str = CHANGE_CHANNEL) -> tuple:
    return seq, channel, DAY + dt.timedelta(seconds=seconds), "{}"


def test_subscription_reads_folders_and_old_rows(spark, scratch):
    tables = clean_tables(spark, f"{scratch}/t", notifications=[note(2, 4000), note(3, 4000), note(3, 4000), note(9, 0, "other")])
    root = f"{scratch}/out"
    assert {r.seq for r in stream_debounce.read_changes(spark, tables, root=root).collect()} == {2, 3}
    # An hour older than what the stream has seen.
    late = spark.createDataFrame([note(1, 0)], schemas.struct("notifications"))
    late.write.mode("append").parquet(f"{tables}/notifications.parquet")
    got = [r.seq for r in stream_debounce.read_changes(spark, tables, root=root).collect()]
    assert sorted(got) == [1, 2, 3]


def test_off_format_zone_labels(spark, scratch):
    right = ["UTC-11", "UTC+09:30", "UTC+99", None]
    wrong = ["utc+3", "UTC+05:45:00", "+09:30", "UTC\u221203", "", "UTC+01\n", " UTC+01"]
    zones = [(i, label, None, None) for i, label in enumerate(right + wrong)]
    got = audit.zone_label_audit(spark, clean_tables(spark, f"{scratch}/t", zones=zones)).collect()
    assert sorted(tuple(r) for r in got) == [(i + 4, w, len(w), len(w) > 10) for i, w in enumerate(wrong)]
