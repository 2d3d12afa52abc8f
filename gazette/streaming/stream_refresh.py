"""Streaming refresh: landed responses read as a stream, each micro-batch upserted.

Each batch is keyed on every response's own (zone, date). An ``applied`` table keeps
the seq that last set each key, so an older response arriving in a later batch never
overwrites a newer one, and per key the highest seq wins within and across batches.
A batch runs in two phases: compute and stage its next partitions, rejects and events
under its batch id, then swap the partitions in and publish the events. Markers after
each phase let a replayed batch finish from its staged data instead of recomputing
against state it has already changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.schemas import CHANGE_EVENT
from gazette.operators import changes as ch
from gazette.operators import ingest
from gazette.plans.common import CHANGE_CHANNEL, RUN_CLOCK, Tables
from gazette.plans.refresh import KEYS, NEW_ID_ORDER, QUARANTINE_SCHEMA, VALUES, RefreshStore, read_state, seed_state
from gazette.session import job_dir, path_exists, touch, use_json_semantics
from gazette.sources import channels, runlog
from gazette.sources.tables import write_table
from gazette.streaming.source import file_stream

REJECTS_SCHEMA = f"{QUARANTINE_SCHEMA}, batch_id int"
APPLIED_SCHEMA = "zone_id bigint, seq bigint, forecast_date date"


def _paths(store: RefreshStore, batch_id: int) -> dict[str, str]:
    b = f"{store.root}/batches/{batch_id}"
    return {
        "checked": f"{b}/checked",
        "fresh": f"{b}/fresh",
        "rejects": f"{store.quarantine}/batch_id={batch_id}",
        "state": f"{b}/state",
        "applied": f"{b}/applied",
        "events": f"{b}/events",
        "staged": f"{b}/_staged",
        "done": f"{b}/_done",
    }


def _applied(spark: SparkSession, store: RefreshStore) -> DataFrame:
    path = f"{store.root}/applied"
    if not path_exists(spark, path):
        return spark.createDataFrame([], APPLIED_SCHEMA)
    return spark.read.schema(APPLIED_SCHEMA).parquet(path)


def stage_batch(spark: SparkSession, store: RefreshStore, landed: DataFrame, zones: DataFrame, batch_id: int, now: dt.datetime) -> None:
    """Compute a batch's next partitions, applied seqs, rejects and events, and stage them."""
    p = _paths(store, batch_id)
    # Bodies are parsed here and nowhere after.
    checked = write_table(ingest.with_zone_check(ingest.parse_responses(landed), zones), p["checked"])
    rejects = ingest.reject_log(checked)
    if path_exists(spark, store.quarantine):  # copies of a response may come in several batches
        earlier = spark.read.schema(REJECTS_SCHEMA).parquet(store.quarantine).where(F.col("batch_id") < batch_id)
        rejects = rejects.join(earlier.select("seq"), "seq", "left_anti")
    write_table(rejects, p["rejects"])
    best = ch.winners(ingest.accepted(checked), KEYS, VALUES)
    applied = _applied(spark, store)
    prior = applied.select(*KEYS, F.col("seq").alias("__prior"))
    fresh = best.join(prior, KEYS, "left").where(F.col("__prior").isNull() | (F.col("seq") > F.col("__prior"))).drop("__prior")
    fresh = write_table(fresh, p["fresh"])
    dates = [r[0] for r in fresh.select("forecast_date").distinct().collect()]
    state = read_state(spark, store)
    start = ch.next_id(state)
    touched = state.where(F.col("forecast_date").isin(dates))
    next_rows, changed = ch.upsert(touched, fresh, KEYS, VALUES, new_id_order=NEW_ID_ORDER, start=start)
    write_table(next_rows, p["state"])
    merged = ch.winners(applied.where(F.col("forecast_date").isin(dates)).unionByName(fresh.select(*KEYS, "seq")), KEYS, [])
    write_table(merged.select("zone_id", "seq", "forecast_date"), p["applied"])
    events = changed.select(
        "op",
        F.lit("forecasts").alias("table_name"),
        "zone_id",
        "forecast_id",
        "forecast_date",
        F.lit(now).cast("timestamp").alias("recorded_at"),
    )
    write_table(events, p["events"])
    touch(spark, p["staged"])


def messages(rejects: DataFrame, events: DataFrame) -> DataFrame:
    """Log messages of a refresh: one per rejected response and one per inserted row."""
    inserted = events.where("op = 'INSERT'")
    text = F.concat(F.lit("New forecast for zone id: "), F.col("zone_id").cast("string"))
    return rejects.select(F.lit("reject").alias("kind"), "zone_id", "forecast_date", "message").unionByName(
        inserted.select(F.lit("insert").alias("kind"), "zone_id", "forecast_date", text.alias("message"))
    )


def commit_batch(spark: SparkSession, store: RefreshStore, batch_id: int, stored_log: DataFrame, now: dt.datetime) -> None:
    """Swap a staged batch's partitions in, log its rejects and inserts, then publish its events."""
    p = _paths(store, batch_id)
    cols = [c for c, _ in schemas.columns("forecasts")]
    write_table(spark.read.schema(schemas.struct("forecasts")).parquet(p["state"]).select(*cols), store.state, ["forecast_date"])
    write_table(spark.read.schema(APPLIED_SCHEMA).parquet(p["applied"]), f"{store.root}/applied", ["forecast_date"])
    written = spark.read.schema(CHANGE_EVENT).parquet(p["events"])
    logged = messages(spark.read.schema(QUARANTINE_SCHEMA).parquet(p["rejects"]), written)
    runlog.append_log(spark, stored_log, store.log, logged, f"batch-{batch_id}", now, ["kind", "forecast_date", "zone_id"])
    payloads = written.select("forecast_id", "op", "zone_id", "forecast_date", ch.payload(written).alias("payload"))
    channels.publish_changes(payloads, store.channels, CHANGE_CHANNEL, f"batch-{batch_id}")
    touch(spark, p["done"])


def refresher(spark: SparkSession, store: RefreshStore, zones: DataFrame, stored_log: DataFrame, now: dt.datetime):
    """The ``foreachBatch`` function of the streaming refresh."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        p = _paths(store, batch_id)
        if path_exists(spark, p["done"]):
            return
        if not path_exists(spark, p["staged"]):
            landed_path = f"{store.landed}/batch_id={batch_id}"
            write_table(batch, landed_path)
            landed = spark.read.schema(schemas.struct("responses")).parquet(landed_path)
            stage_batch(spark, store, landed, zones, batch_id, now)
        commit_batch(spark, store, batch_id, stored_log, now)

    return handle


def run_stream_refresh(spark: SparkSession, tables_dir: str, store: RefreshStore, now: dt.datetime = RUN_CLOCK, max_files: int | None = None) -> None:
    """Upsert every micro-batch of the response stream into the store until it drains."""
    use_json_semantics(spark)
    t = Tables(spark, tables_dir)
    if not path_exists(spark, store.state):
        seed_state(t.forecasts, store)
    q = (
        file_stream(spark, tables_dir, "responses", max_files)
        .writeStream.foreachBatch(refresher(spark, store, t.zones, runlog.stored_log(spark, t.dir), now))
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def refresh_stream(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Final forecast table after the whole response stream has been applied."""
    store = RefreshStore(root or job_dir(spark, "refresh_stream"))
    run_stream_refresh(spark, tables_dir, store, max_files=max_files)
    return read_state(spark, store)


def refresh_stream_log(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Messages the streaming refresh adds to the run log, with the zone and date they are about."""
    store = RefreshStore(root or job_dir(spark, "refresh_stream_log"))
    run_stream_refresh(spark, tables_dir, store, max_files=max_files)
    if not path_exists(spark, store.quarantine):  # no response has come yet
        return spark.createDataFrame([], "kind string, zone_id bigint, forecast_date date, message string")
    events = spark.read.schema(CHANGE_EVENT).parquet(f"{store.root}/batches/*/events")
    return messages(spark.read.schema(REJECTS_SCHEMA).parquet(store.quarantine), events)
