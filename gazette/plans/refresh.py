"""The daily weather refresh: land, parse, quarantine, upsert, log and publish.

The forecast table is a parquet table partitioned by ``forecast_date``. A run for one
date reads only that partition (partition pruning), stages the date's next rows under
the run, then swaps the partition in with dynamic partition overwrite, so a run costs
the size of its date, not of the table. Change events are published last, after the
state they describe is written. All else that a run leaves is kept by run date, so a
rerun replaces it as a whole: no reject, message or event of the run before stays.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.operators import changes as ch
from gazette.operators import ingest
from gazette.plans.common import CHANGE_CHANNEL, RUN_CLOCK, RUN_DATE, Tables
from gazette.session import job_dir, path_exists, touch
from gazette.sources import channels, runlog
from gazette.sources.tables import write_table
from gazette.sources.versions import read_runs, replace_runs

KEYS = ["zone_id", "forecast_date"]
VALUES = ["description", "temperature"]
# New rows are numbered by date first, so a later run date never gets smaller ids.
NEW_ID_ORDER = ["forecast_date", "zone_id"]
# Marker left in a pass's staging folder once everything the pass computes is written.
READY = "_READY"
LANDED_SCHEMA = "seq bigint, zone_id bigint, forecast_date date, fetched_at timestamp, body string, error string"
CHECKED_SCHEMA = "seq bigint, zone_id bigint, forecast_date date, description string, temperature int, reason string, city string"
QUARANTINE_SCHEMA = "seq bigint, zone_id bigint, forecast_date date, city string, reason string, message string"
EVENTS_SCHEMA = (
    "op string, table_name string, zone_id bigint, forecast_id bigint, forecast_date date, "
    "recorded_at timestamp, new_description string, new_temperature int, run_date date"
)


@dataclass(frozen=True)
class RefreshStore:
    """Where a forecast table and the outputs of its refresh runs live."""

    root: str

    @property
    def state(self) -> str:
        return f"{self.root}/forecasts"

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def checked(self) -> str:
        return f"{self.root}/checked"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def channels(self) -> str:
        return f"{self.root}/channels"

    def staged(self, first: dt.date, last: dt.date) -> str:
        return f"{self.root}/staged/{first.isoformat()}_{last.isoformat()}"

    def done(self, run_date: dt.date) -> str:
        return f"{self.root}/done/{run_date.isoformat()}"


def run_id(run_date: dt.date) -> str:
    """Identity of the refresh run of one date."""
    return f"refresh-{run_date.isoformat()}"


def run_id_of(date_col: str = "forecast_date"):
    """The same identity computed from a date column."""
    return F.concat(F.lit("refresh-"), F.date_format(F.col(date_col), "yyyy-MM-dd"))


def seed_state(forecasts: DataFrame, store: RefreshStore) -> None:
    """Write a forecast table into the store's date-partitioned layout."""
    cols = [c for c, _ in schemas.columns("forecasts")]
    forecasts.select(*cols).write.mode("overwrite").partitionBy("forecast_date").parquet(store.state)


def read_state(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """The current forecast table, in its declared schema."""
    cols = [c for c, _ in schemas.columns("forecasts")]
    return spark.read.schema(schemas.struct("forecasts")).parquet(store.state).select(*cols)


def read_events(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """Change events of all runs."""
    return read_runs(spark, store.events, EVENTS_SCHEMA, "run_date")


def read_quarantine(spark: SparkSession, store: RefreshStore) -> DataFrame:
    """Rejected responses of all runs, with their log messages."""
    return read_runs(spark, store.quarantine, QUARANTINE_SCHEMA, "forecast_date")


def run_refresh(
    spark: SparkSession,
    store: RefreshStore,
    responses: DataFrame,
    zones: DataFrame,
    stored_log: DataFrame,
    run_dates: list[dt.date],
    now: dt.datetime,
) -> None:
    """The refresh runs of ``run_dates`` against the store's forecast table, in one pass.

    Each date is its own run: it touches only its own partition, lands and quarantines
    its own responses and writes its log rows and events under its own run id, so
    several dates can share one pass. New ids are allocated in (date, zone) order above
    every stored id, exactly as running the dates one after another would.

    A pass has two phases. ``stage_refresh`` computes everything from the current state
    and leaves a ready marker; ``commit_refresh`` swaps the partitions in, appends the
    log and publishes the events, all idempotently. A pass that stopped after staging
    finishes from its staged data instead of recomputing against a state it may already
    have changed; a pass whose dates are all finished is recomputed, so a deliberate
    rerun replaces its outputs.
    """
    dates = sorted(set(run_dates))
    staged_path = store.staged(dates[0], dates[-1])
    finished = all(path_exists(spark, store.done(d)) for d in dates)
    if finished:
        staged_path = f"{staged_path}-{uuid.uuid4().hex}"
    if finished or not path_exists(spark, f"{staged_path}/{READY}"):
        stage_refresh(spark, store, responses, zones, dates, now, staged_path)
    commit_refresh(spark, store, stored_log, dates, now, staged_path)


def stage_refresh(
    spark: SparkSession,
    store: RefreshStore,
    responses: DataFrame,
    zones: DataFrame,
    dates: list[dt.date],
    now: dt.datetime,
    staged_path: str,
) -> None:
    """Land the dates' responses, quarantine rejects, and stage next partitions and events."""
    on_dates = F.col("forecast_date").isin(dates)
    replace_runs(responses.where(on_dates), store.landed, "forecast_date", dates)
    landed = read_runs(spark, store.landed, LANDED_SCHEMA, "forecast_date").where(on_dates)
    # Bodies are parsed here and nowhere after.
    replace_runs(ingest.with_zone_check(ingest.parse_responses(landed), zones), store.checked, "forecast_date", dates)
    checked = read_runs(spark, store.checked, CHECKED_SCHEMA, "forecast_date").where(on_dates)
    replace_runs(ingest.reject_log(checked), store.quarantine, "forecast_date", dates)
    # Written first, as an upsert reads its batch twice.
    batch = write_table(ch.winners(ingest.accepted(checked), KEYS, VALUES), f"{store.root}/winners/{uuid.uuid4().hex}")

    state = read_state(spark, store)
    start = ch.next_id(state)
    next_rows, _ = ch.upsert(state.where(on_dates), batch, KEYS, VALUES, new_id_order=NEW_ID_ORDER, start=start, mark="op")
    # The staged rows tell what changed, so the upsert runs once.
    events = write_table(next_rows, staged_path).where(F.col("op").isNotNull()).select(
        "op",
        F.lit("forecasts").alias("table_name"),
        "zone_id",
        F.col("id").alias("forecast_id"),
        "forecast_date",
        F.lit(now).cast("timestamp").alias("recorded_at"),
        F.col("description").alias("new_description"),
        F.col("temperature").alias("new_temperature"),
        F.col("forecast_date").alias("run_date"),
    )
    replace_runs(events, store.events, "run_date", dates)
    touch(spark, f"{staged_path}/{READY}")


def commit_refresh(
    spark: SparkSession,
    store: RefreshStore,
    stored_log: DataFrame,
    dates: list[dt.date],
    now: dt.datetime,
    staged_path: str,
) -> None:
    """Swap staged partitions in, append reject and insert messages, publish events last."""
    on_dates = F.col("forecast_date").isin(dates)
    staged = spark.read.schema(schemas.struct("forecasts")).parquet(staged_path)
    write_table(staged.select(*[c for c, _ in schemas.columns("forecasts")]), store.state, ["forecast_date"])

    written = read_events(spark, store).where(F.col("run_date").isin(dates))
    rejects = read_quarantine(spark, store).where(on_dates).select(
        F.lit(0).alias("kind"), F.col("seq").alias("ord"), "message", run_id_of().alias("run")
    )
    inserts = written.where(F.col("op") == "INSERT").select(
        F.lit(1).alias("kind"),
        F.col("zone_id").alias("ord"),
        F.concat(F.lit("New forecast for zone id: "), F.col("zone_id").cast("string")).alias("message"),
        run_id_of().alias("run"),
    )
    runlog.append_log(
        spark, stored_log, store.log, rejects.unionByName(inserts), F.col("run"), now, ["kind", "ord"], runs=[run_id(d) for d in dates]
    )

    payloads = written.select("forecast_id", "op", "zone_id", "forecast_date", ch.payload(written).alias("payload"))
    channels.publish_changes(payloads, store.channels, CHANGE_CHANNEL, run_id_of(), [run_id(d) for d in dates])
    for d in dates:
        touch(spark, store.done(d))


def _fresh_store(spark: SparkSession, t: Tables, job: str) -> RefreshStore:
    store = RefreshStore(job_dir(spark, job))
    seed_state(t.forecasts, store)
    return store


def refresh(spark: SparkSession, tables_dir: str, job: str, run_date: dt.date, now: dt.datetime) -> RefreshStore:
    """Seed a new store from the folder's forecast table and run one refresh in it."""
    t = Tables(spark, tables_dir)
    store = _fresh_store(spark, t, job)
    run_refresh(spark, store, t.responses, t.zones, t.logs, [run_date], now)
    return store


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Next forecast table state after the refresh of ``as_of``."""
    return read_state(spark, refresh(spark, tables_dir, "daily_refresh", as_of, now))


def daily_refresh_changes(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Change events the refresh of ``as_of`` emits, one per inserted or updated row."""
    store = refresh(spark, tables_dir, "daily_refresh_changes", as_of, now)
    return read_events(spark, store).select("op", "table_name", "zone_id", "forecast_id", "forecast_date", "recorded_at")


def refresh_payloads(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Payloads the refresh of ``as_of`` publishes on its change channel."""
    store = refresh(spark, tables_dir, "refresh_payloads", as_of, now)
    return channels.read_channel(spark, store.channels, CHANGE_CHANNEL).select("channel", "op", "zone_id", "forecast_date", "payload")


def insert_log(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Log messages of the rows the refresh of ``as_of`` inserts."""
    store = refresh(spark, tables_dir, "insert_log", as_of, now)
    return ch.insert_log(read_events(spark, store))


def append_log(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """The run log after the refresh of ``as_of`` appended its reject and insert messages."""
    t = Tables(spark, tables_dir)
    store = refresh(spark, tables_dir, "append_log", as_of, now)
    return runlog.full_log(spark, t.logs, store.log)


def refresh_backfill(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime = RUN_CLOCK,
    store: RefreshStore | None = None,
    dates_per_pass: int | None = None,
) -> DataFrame:
    """Replay every landed run date in ascending order; return the final forecast table.

    Each date is one refresh run on top of the runs before it. Unfinished dates are
    taken in ascending order, ``dates_per_pass`` at a time (all by default): a run
    touches only its own date and ids are allocated in date order, so a pass over
    several dates equals running them one by one. A finished date leaves a marker, so
    a stopped backfill given the same ``store`` resumes at the first unfinished date.
    """
    t = Tables(spark, tables_dir)
    if store is None:
        store = _fresh_store(spark, t, "refresh_backfill")
    dates = [r[0] for r in t.responses.select("forecast_date").distinct().orderBy("forecast_date").collect()]
    todo = [d for d in dates if not path_exists(spark, store.done(d))]
    step = dates_per_pass or max(len(todo), 1)
    for i in range(0, len(todo), step):
        run_refresh(spark, store, t.responses, t.zones, t.logs, todo[i : i + step], now)
    return read_state(spark, store)


def upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One upsert of every accepted response, all dates at once; one change per affected row."""
    t = Tables(spark, tables_dir)
    checked = ingest.with_zone_check(ingest.parse_responses(t.responses), t.zones)
    batch = ch.winners(ingest.accepted(checked), KEYS, VALUES)
    _, changed = ch.upsert(t.forecasts, batch, KEYS, VALUES, new_id_order=NEW_ID_ORDER)
    return changed.select("op", "zone_id", "forecast_date", "forecast_id", "new_description", "new_temperature")


def refresh_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, each taken as its own refresh against the given table: how it splits."""
    t = Tables(spark, tables_dir)
    checked = ingest.with_zone_check(ingest.parse_responses(t.responses), t.zones)
    landed = checked.groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    batch = ch.winners(ingest.accepted(checked), KEYS, VALUES).select(*KEYS, F.lit(True).alias("__hit"))
    stored = t.forecasts.where(F.col("forecast_date").isNotNull())
    matched = stored.join(batch, KEYS, "left")
    per_date = matched.groupBy("forecast_date").agg(
        F.count_if(F.col("__hit").isNotNull()).alias("updated"),
        F.count_if(F.col("__hit").isNull()).alias("untouched"),
    )
    inserted = (
        batch.join(stored.select(*KEYS), KEYS, "left_anti").groupBy("forecast_date").agg(F.count(F.lit(1)).alias("inserted"))
    )
    out = landed.join(inserted, "forecast_date", "left").join(per_date, "forecast_date", "left")
    return out.select(
        "forecast_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["landed", "accepted", "rejected", "inserted", "updated", "untouched"]],
    )
