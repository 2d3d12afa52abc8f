"""Whole runs, retries, loads and reports on small made-up tables, with the rows they must give."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gazette.operators import ingest
from gazette.plans import audit, bulletin, feeds, retry
from gazette.sources import channels
from gazette.streaming import stream_refresh
from test_stored_outputs import clean_tables

AT = dt.datetime(2026, 12, 15, 7, tzinfo=dt.timezone.utc)
D = [dt.date(2026, 12, 10 + i) for i in range(10)]
ZONES = [(1, "UTC", "A", "Ayr"), (2, "UTC", "B", "Bam"), (3, "UTC", "C", "Cix")]
INFO = [(i, i, "info", "trivia", "i", "v") for i in (1, 2, 3)]


def answer(seq: int, zone: int, day: dt.date, temp: str | None = "5") -> tuple:
    """A made-up response; without a temperature it is rejected."""
    body = f'{{"current_condition":[{{"temp_C":"{temp}","lang_pt":[{{"value":"Sol {seq}"}}]}}]}}' if temp else None
    return seq, zone, day, AT, body, None if temp else "timed out"


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_load_refuses_rows_by_their_first_fault(spark, scratch):
    tables = clean_tables(
        spark, scratch,
        zones=[*ZONES, (4, "x" * 11, None, None)], zone_info=[(1, 4, *"abcd"), (2, None, *"abcd"), (3, 1, *"abcd")],
        members=[(1, "n" * 101, None), (2, None, None)], logs=[(1, None, dt.datetime(2026, 1, 1))],
        forecasts=[(1, 1, "a", 1, D[0]), (2, 1, "b", 1, D[0]), (3, 1, "c" * 101, 1, D[0]), (4, 9, "d", 1, D[0]), (5, 1, "e", 1, None), (6, 1, "f", 1, None)],
    )
    assert found(audit.constrained_load(spark, tables)) == [
        ("forecasts", 1, "duplicate_key"), ("forecasts", 3, "too_long"), ("forecasts", 4, "missing_parent"),
        ("members", 1, "too_long"), ("zone_info", 1, "missing_parent"), ("zones", 4, "too_long"),
    ]


def test_log_report_counts_each_message_once(spark, scratch):
    texts = [
        "New forecast for zone id: 1", "Error fetching weather for X: fetch", "Email dispatch completed. Recipients: 12",
        "Email dispatch completed. Recipients: 12", "Email dispatch completed. Recipients: ٣", "Email dispatch failed: x", "new forecast", None,
    ]
    logs = [(i, m, dt.datetime(2026, 12, 1, 23, 59)) for i, m in enumerate(texts)]
    tables = clean_tables(spark, scratch, logs=[*logs, (99, "", dt.datetime(2026, 12, 2))])
    assert found(audit.log_report(spark, tables)) == [(dt.date(2026, 12, 1), 1, 1, 3, 24, 1, 2), (dt.date(2026, 12, 2), 0, 0, 0, 0, 0, 1)]


def test_outages_are_as_long_as_possible(spark, scratch):
    responses = [
        answer(1, 1, D[0]), answer(2, 1, D[1], None), answer(2, 1, D[1], None), answer(3, 1, D[2], None), answer(4, 1, D[4]),
        answer(5, 1, D[4], None), *[answer(10 + i, 3, D[i]) for i in range(6)], answer(30, 77, D[5]),
    ]
    tables = clean_tables(spark, scratch, zones=ZONES, responses=responses)
    assert found(feeds.feed_outages(spark, tables)) == [(1, D[1], D[3], 3, 2), (1, D[5], D[5], 1, 0), (2, D[0], D[5], 6, 0)]
    assert feeds.feed_outages(spark, clean_tables(spark, f"{scratch}/none", zones=ZONES)).count() == 0


def test_corrections_compare_what_editions_show(spark, scratch):
    before = [(1, 1, "a", 1, D[0]), (2, 2, "b", None, D[0]), (3, 3, "c", 1, D[0]), (4, 9, "d", 1, D[0])]
    after = [(7, 1, "a", 1, D[0]), (2, 2, "b", 0, D[0]), (5, 3, "c", 1, D[1]), (4, 9, "e", 1, D[0])]
    tables = clean_tables(spark, scratch, zones=ZONES, zone_info=INFO, forecasts=before, forecasts_next=after)
    assert found(bulletin.edition_corrections(spark, tables)) == [
        (D[0], 2, "changed", "b", None, "b", 0), (D[0], 3, "removed", "c", 1, None, None), (D[1], 3, "added", None, None, "c", 1)
    ]


def test_retry_sends_only_what_was_not_queued(spark, scratch):
    tables = clean_tables(
        spark, scratch, zones=ZONES, zone_info=INFO, members=[(1, "A", "a@x.org"), (2, "B", "b@x.org"), (3, "C", None)],
        forecasts=[(1, 1, "a", None, D[1])],
    )
    tries = [(1, 1, AT, AT, "failure", "x"), (2, 2, AT, AT, "failure", "x"), (3, 2, AT, AT, "success", None),
             (4, 3, AT - dt.timedelta(days=4), AT, "failure", "null bulletin")]
    spark.createDataFrame(tries, retry.DISPATCHES_SCHEMA).write.parquet(f"{tables}/dispatches.parquet")
    sent = [(1, 1, 1, "old@x.org", None), (2, 1, 2, "b@x.org", "refused")]
    spark.createDataFrame(sent, retry.OUTBOX_SCHEMA).write.parquet(f"{tables}/outbox.parquet")
    root = f"{scratch}/out"
    assert {tuple(r) for r in retry.dispatch_retry(spark, tables, root).collect()} == {
        (1, AT.date(), 2, "b@x.org", None), (1, AT.date(), 3, None, "null address")
    }
    assert {tuple(r) for r in retry.dispatch_retry(spark, tables, root).collect()} == {(1, AT.date(), 3, None, "null address")}
    causes = spark.read.parquet(f"{root}/dispatches").orderBy("id").select("id", "burst_id", "cause").collect()
    assert [tuple(r) for r in causes] == [(5, 1, "null address"), (6, 3, "null bulletin"), (7, 1, "null address"), (8, 3, "null bulletin")]


def test_streamed_refresh_parses_each_body_once(spark, scratch, monkeypatch):
    parse, parsed = ingest.parse_responses, spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_seq):
        parsed.add(1)
        return True

    monkeypatch.setattr(ingest, "parse_responses", lambda landed: parse(landed).where(counted("seq")))
    tables = clean_tables(spark, scratch, zones=ZONES, responses=[answer(i, i, D[0]) for i in (1, 2, 3)])
    assert stream_refresh.refresh_stream_log(spark, tables).count() == 3
    assert parsed.value == 3
