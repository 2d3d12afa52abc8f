"""Upsert, snapshot diff, numbering and payload codecs, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from conftest import rows_of
from pyspark.sql import functions as F

from gazette.operators import changes as ch
from gazette.operators.numbering import number_rows
from gazette.session import use_json_semantics

D1, D2 = dt.date(2026, 12, 15), dt.date(2026, 12, 16)
FORECASTS = "id bigint, zone_id bigint, description string, temperature int, forecast_date date"
BATCH = "zone_id bigint, forecast_date date, seq bigint, description string, temperature int"


def stored(spark):
    # Made-up stored table: a repeated key (zone 2), NULL zone and NULL date rows.
    return spark.createDataFrame(
        [
            (10, 1, "Sol", 20, D1),
            (11, 2, "Chuva", 15, D1),
            (12, 2, "Chuva", 16, D1),
            (13, None, "Neve", 0, D1),
            (14, 3, "Sol", 22, None),
            (15, 3, "Sol", 21, D2),
        ],
        FORECASTS,
    )


def batch(spark):
    return spark.createDataFrame(
        [(1, D1, 5, "Nublado", 18), (2, D1, 6, None, 14), (3, D1, 7, "Garoa", 19), (4, D1, 8, "Sol", 30)],
        BATCH,
    )


def test_upsert_updates_all_matches_and_inserts_above_stored_ids(spark):
    state, changes = ch.upsert(stored(spark), batch(spark), ["zone_id", "forecast_date"], ["description", "temperature"], new_id_order=["forecast_date", "zone_id"])
    rows = {r.id: r for r in state.collect()}
    assert (rows[10].description, rows[10].temperature) == ("Nublado", 18)
    assert (rows[11].description, rows[12].description) == (None, None)
    assert rows[13].description == "Neve" and rows[14].description == "Sol" and rows[15].temperature == 21
    new = [r for r in rows.values() if r.id > 15]
    assert sorted((r.zone_id, r.forecast_date) for r in new) == [(3, D1), (4, D1)]
    assert len({r.id for r in new}) == 2
    ops = sorted((r.op, r.zone_id, r.forecast_id if r.op == "UPDATE" else None) for r in changes.collect())
    assert ops == [("INSERT", 3, None), ("INSERT", 4, None), ("UPDATE", 1, 10), ("UPDATE", 2, 11), ("UPDATE", 2, 12)]


def test_next_state_tells_the_changes(spark):
    keys, values = ["zone_id", "forecast_date"], ["description", "temperature"]
    state, changes = ch.upsert(stored(spark), batch(spark), keys, values, mark="written")
    marked = state.where("written IS NOT NULL").select("written", *keys, "id", *values)
    assert rows_of(marked.collect()) == rows_of(changes.collect()) != []
    plain, _ = ch.upsert(stored(spark), batch(spark), keys, values)
    assert rows_of(state.drop("written").collect()) == rows_of(plain.collect())


def test_upsert_twice_changes_nothing_and_inserts_nothing(spark):
    keys, values = ["zone_id", "forecast_date"], ["description", "temperature"]
    once, _ = ch.upsert(stored(spark), batch(spark), keys, values)
    once = spark.createDataFrame(once.collect(), FORECASTS)
    twice, changes = ch.upsert(once, batch(spark), keys, values)
    assert rows_of(twice.collect()) == rows_of(once.collect())
    assert {r.op for r in changes.collect()} == {"UPDATE"}


def test_winners_take_highest_seq(spark):
    b = spark.createDataFrame([(1, D1, 3, "a", 1), (1, D1, 9, "b", 2), (1, D1, 5, "c", 3)], BATCH)
    (w,) = ch.winners(b, ["zone_id", "forecast_date"], ["description", "temperature"]).collect()
    assert (w.seq, w.description, w.temperature) == (9, "b", 2)


def test_capture_changes_law(spark):
    before = stored(spark)
    # Made-up later snapshot: one delete, one zone set to NULL, one new row, rest equal.
    after = spark.createDataFrame(
        [(10, 1, "Sol", 20, D1), (11, None, "Chuva", 15, D1), (13, None, "Neve", 0, D1), (14, 3, "Sol", 22, None), (15, 3, "Sol", 21, D2), (16, 5, "Sol", 1, D2)],
        FORECASTS,
    )
    cap = ch.capture_changes(before, after)
    got = {r.id: r.op for r in cap.collect()}
    assert got == {11: "UPDATE", 12: "DELETE", 16: "INSERT"}
    applied = before.join(cap.select("id", "op"), "id", "left_anti").unionByName(
        cap.where(F.col("op") != "DELETE").select(
            "id", F.col("new_zone_id").alias("zone_id"), F.col("new_description").alias("description"),
            F.col("new_temperature").alias("temperature"), F.col("new_forecast_date").alias("forecast_date"),
        )
    )
    assert rows_of(applied.collect()) == rows_of(after.collect())
    now = dt.datetime(2026, 12, 15, 8, tzinfo=dt.timezone.utc)
    events = {r.forecast_id: r for r in ch.change_events(cap, "forecasts", now).collect()}
    assert events[11].zone_id == 2 and events[12].zone_id == 2 and events[16].zone_id == 5


def test_payload_keeps_nulls_and_utc_micros(spark):
    ev = spark.createDataFrame(
        [("DELETE", "forecasts", None, 7, None, dt.datetime(2026, 12, 15, 8, 0, 0, 123, tzinfo=dt.timezone.utc))],
        "op string, table_name string, zone_id bigint, forecast_id bigint, forecast_date date, recorded_at timestamp",
    )
    (row,) = ch.encode_payload(ev).collect()
    assert json.loads(row.payload) == {
        "op": "DELETE", "table_name": "forecasts", "zone_id": None, "forecast_id": 7,
        "forecast_date": None, "recorded_at": "2026-12-15T08:00:00.000123+00:00",
    }


def test_decode_payload_kinds(spark):
    use_json_semantics(spark)
    texts = ["", "not json", "[1]", "null", "7", ' {"a":1,"a":2} ', '{"raw":"x"}', '{"a":1} tail', "{'a':1}"]
    df = spark.createDataFrame([(i, "c", None, t) for i, t in enumerate(texts)], "seq bigint, channel string, received_at timestamp, payload string")
    got = {r.seq: (r.kind, json.loads(r.parsed)) for r in ch.decode_payload(df).collect()}
    assert got[0] == ("empty", {})
    assert got[1] == ("raw", {"raw": "not json"})
    assert got[2] == ("json", [1])
    assert got[3] == ("json", None)
    assert got[4] == ("json", 7)
    assert got[5] == ("json", {"a": 2})
    assert got[6] == ("json", {"raw": "x"})
    assert got[7] == ("raw", {"raw": '{"a":1} tail'})
    assert got[8] == ("raw", {"raw": "{'a':1}"})


def test_numbering_is_dense_ordered_and_layout_free(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("k"))
    one = number_rows(df.coalesce(1), ["k"], name="n", start=100)
    many = number_rows(df.repartition(13), ["k"], name="n", start=100)
    a = sorted((r.k, r.n) for r in one.collect())
    b = sorted((r.k, r.n) for r in many.collect())
    assert a == b
    assert [n for _, n in a] == list(range(100, 5100))
    grouped = number_rows(df.repartition(5), ["k"], name="n", within=["g"])
    per = {}
    for r in grouped.collect():
        per.setdefault(r.g, []).append((r.k, r.n))
    for rows in per.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_backfill_in_one_pass_equals_date_by_date(spark, sf001, scratch):
    from gazette.plans import refresh

    for name in ("zones", "forecasts", "logs", "responses"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        # A week is enough: every date is a run of its own.
        table = table.where(F.col("forecast_date") <= dt.date(2026, 12, 7)) if name == "responses" else table
        table.write.parquet(f"{scratch}/{name}.parquet")
    one = refresh.refresh_backfill(spark, scratch).collect()
    each = refresh.refresh_backfill(spark, scratch, dates_per_pass=1).collect()
    assert rows_of(one) == rows_of(each)
