"""Stored bulletins: texts in section order, kept once per edition, on made-up tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from gazette.plans import bulletin, retry
from gazette.plans.common import Tables
from gazette.session import shared_root
from gazette.streaming import listener
from test_stored_outputs import DAY, clean_tables, note

TODAY = DAY.date()
ZONES = [(i, f"UTC{i % 7:+03d}" if i % 5 else None, "Land", f"City {i}") for i in range(1, 41)]
INFO = [(i, i, "info", "trivia", "i.png", "v.mp4") for i in range(1, 41)]


def texts(root: str) -> list[Path]:
    return list(Path(root.removeprefix("file:")).rglob("*.txt.gz"))


def seeded(spark, folder: str, **rows) -> str:
    named = [z if z[1] else (z[0], "none", *z[2:]) for z in ZONES]
    tables = {"zones": named, "zone_info": INFO, "members": [(1, "Ana", "a@example.org")]}
    forecasts = [(i, i, "Sol", i, TODAY) for i in range(1, 41)]
    return clean_tables(spark, folder, **(tables | {"forecasts": forecasts} | rows))


def test_stored_text_has_its_sections_in_order(spark, scratch):
    t = Tables(spark, seeded(spark, f"{scratch}/t"))
    dates = [TODAY, TODAY + dt.timedelta(days=1)]
    counts = bulletin.store_bulletins(spark, t, dates, f"{scratch}/b")
    assert sorted((r.sections, r.null_sections) for r in counts.collect()) == [(0, 0), (40, 0)]
    got = bulletin.read_bulletins(spark, f"{scratch}/b").drop("version").collect()
    assert sorted(got) == sorted(bulletin.bulletins(spark, t, dates).collect())
    assert len(texts(f"{scratch}/b/html")) == 2


def test_edition_with_a_null_field_has_no_text(spark, scratch):
    t = Tables(spark, seeded(spark, f"{scratch}/t", zones=ZONES))
    bulletin.store_bulletins(spark, t, [TODAY], f"{scratch}/b")
    assert [tuple(r)[1:] for r in bulletin.read_bulletins(spark, f"{scratch}/b").collect()] == [(TODAY, 40, 8, None)]
    assert not texts(f"{scratch}/b")


def test_retried_bursts_share_the_text_of_their_edition(spark, scratch):
    tables = seeded(spark, f"{scratch}/t")
    failed = [(i, i, DAY, DAY, "failure", "null address") for i in (1, 2, 3)]
    spark.createDataFrame(failed, retry.DISPATCHES_SCHEMA).write.parquet(f"{tables}/dispatches.parquet")
    spark.createDataFrame([], retry.OUTBOX_SCHEMA).write.parquet(f"{tables}/outbox.parquet")
    assert retry.dispatch_retry(spark, tables, f"{scratch}/out").count() == 3
    assert len(texts(f"{scratch}/out")) == 1


@pytest.mark.parametrize("job", [listener.change_listener, listener.listener_log])
def test_bursts_of_a_day_share_one_text(spark, scratch, job):
    tables = seeded(spark, f"{scratch}/t", notifications=[note(i, 60 * i) for i in range(5)])
    folder = f"{shared_root(spark)}/gazette/{job.__name__}"
    before = len(texts(folder))
    assert job(spark, tables).count() == 5
    # The listener closes what has ended when notifications arrive, and the last burst afterwards.
    assert len(texts(folder)) - before == (2 if job.__module__ == listener.__name__ else 1)
