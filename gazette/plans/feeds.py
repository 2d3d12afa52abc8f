"""Feed jobs: requests, landing, parsing and rejects; snapshot changes and their payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.functions.text import utc_date
from gazette.operators import changes as ch
from gazette.operators import constraints, ingest
from gazette.operators.numbering import number_rows
from gazette.plans.common import CHANGE_CHANNEL, REQUEST_URL, RUN_CLOCK, RUN_DATE, Tables
from gazette.session import job_dir, use_json_semantics
from gazette.sources import channels, landing
from gazette.sources.tables import write_table


def checked_responses(spark: SparkSession, t: Tables) -> DataFrame:
    """Every distinct landed response, parsed and checked against the zones."""
    use_json_semantics(spark)
    return ingest.with_zone_check(ingest.parse_responses(t.responses), t.zones)


def build_requests(spark: SparkSession, tables_dir: str, url_template: str = REQUEST_URL) -> DataFrame:
    """One weather request per zone, with the city percent-encoded into the URL."""
    return ingest.build_requests(Tables(spark, tables_dir).zones, url_template)


def fetch_responses(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = RUN_DATE,
    transport: landing.Transport = landing.http_get,
    timeout: float = 10.0,
) -> DataFrame:
    """Send one request per zone from the executors and land each body or error once."""
    requests = build_requests(spark, tables_dir)
    landed = landing.fetch_responses(requests, transport=transport, timeout=timeout)
    path = f"{job_dir(spark, 'fetch_responses')}/landed"
    write_table(landed, path)
    stored = spark.read.schema(landing.LANDED_SCHEMA).parquet(path)
    return landing.with_run_fields(stored, run_date, 1)


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description, integer temperature or the first reject reason of each landed response."""
    use_json_semantics(spark)
    return ingest.parse_responses(Tables(spark, tables_dir).responses)


def reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses with city, reason and log message, kept in a quarantine table."""
    checked = checked_responses(spark, Tables(spark, tables_dir))
    root = job_dir(spark, "reject_log")
    write_table(ingest.accepted(checked), f"{root}/accepted", ["forecast_date"])
    rejected = write_table(ingest.reject_log(checked), f"{root}/quarantine", ["forecast_date"])
    return rejected.select("seq", "zone_id", "forecast_date", "city", "reason", "message")


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses per run date and reason."""
    return ingest.reject_counts(ingest.reject_log(checked_responses(spark, Tables(spark, tables_dir))))


def incoming_rows(spark: SparkSession, t: Tables, run_date: dt.date) -> DataFrame:
    """Accepted responses of one run date, projected without their date column."""
    use_json_semantics(spark)
    parsed = ingest.parse_responses(t.responses.where(F.col("forecast_date") == F.lit(run_date)))
    return parsed.where(F.col("reason").isNull()).select("seq", "zone_id", "description", "temperature")


def apply_defaults(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Incoming rows with their omitted forecast date filled by the run date."""
    rows = incoming_rows(spark, Tables(spark, tables_dir), run_date)
    return constraints.apply_defaults(rows, {"forecast_date": F.lit(run_date)})


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate ids for accepted responses, above the stored ids, in (date, seq) order."""
    use_json_semantics(spark)
    t = Tables(spark, tables_dir)
    rows = ingest.parse_responses(t.responses).where(F.col("reason").isNull())
    start = ch.next_id(t.forecasts)
    return number_rows(rows, ["forecast_date", "seq"], name="id", start=start).select("seq", "id")


def captured(t: Tables) -> DataFrame:
    return ch.capture_changes(t.forecasts, t.forecasts_next)


def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT, UPDATE and DELETE records between the two forecast snapshots."""
    return captured(Tables(spark, tables_dir))


def change_events(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """One change event per captured row change."""
    return ch.change_events(captured(Tables(spark, tables_dir)), "forecasts", now)


def encode_payload(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Change events as JSON payload text, every field present and NULLs kept."""
    return ch.encode_payload(change_events(spark, tables_dir, now))


def publish_changes(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_CLOCK, run_id: str = "capture") -> DataFrame:
    """Publish the captured changes' payloads on the change channel and read them back."""
    root = job_dir(spark, "publish_changes")
    events = ch.change_events(captured(Tables(spark, tables_dir)), "forecasts", now)
    written = write_table(events, f"{root}/events")
    payloads = written.select("forecast_id", "op", "zone_id", "forecast_date", ch.payload(written).alias("payload"))
    channels.publish_changes(payloads, f"{root}/channels", CHANGE_CHANNEL, run_id)
    return channels.read_channel(spark, f"{root}/channels", CHANGE_CHANNEL).select("channel", "forecast_id", "payload")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded notification payloads, none dropped."""
    use_json_semantics(spark)
    return ch.decode_payload(Tables(spark, tables_dir).notifications)


def payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily notification counts per channel, split by payload kind."""
    decoded = decode_payload(spark, tables_dir)
    return decoded.groupBy("channel", utc_date(F.col("received_at")).alias("received_day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("kind") == "empty").alias("empty_count"),
        F.count_if(F.col("kind") == "raw").alias("raw_count"),
        F.count_if(F.col("kind") == "json").alias("json_count"),
    )


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken stretches of run dates on which a zone got no usable weather.

    Each served date ends the stretch after the served date before it; the days around the
    run dates count as served. So a zone needs one row per date with responses, at most.
    """
    t = Tables(spark, tables_dir)
    first, last = t.responses.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    days = (
        ingest.parse_responses(t.responses)
        .groupBy("zone_id", "forecast_date")
        .agg(F.bool_or(F.col("reason").isNull()).alias("served"), F.count("*").alias("failed"))
    )
    around = F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1))
    edges = t.zones.where(F.lit(first is not None)).select(
        F.col("id").alias("zone_id"), F.explode(around).alias("forecast_date"), F.lit(True).alias("served"), F.lit(0).alias("failed")
    )
    before = Window.partitionBy("zone_id").orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(t.zones.select(F.col("id").alias("zone_id")), "zone_id", "left_semi").unionByName(edges)
    stretches = (
        known.withColumn("after", F.max(F.when(F.col("served"), F.col("forecast_date"))).over(before))
        .where("after IS NOT NULL")
        .groupBy("zone_id", "after")
        .agg(
            F.date_sub(F.max(F.when(F.col("served"), F.col("forecast_date"))), 1).alias("last_date"),
            F.sum(F.when(~F.col("served"), F.col("failed")).otherwise(0)).alias("failed"),
        )
    )
    length = F.date_diff("last_date", "after").cast("bigint")
    return stretches.where(length > 0).select(
        "zone_id", F.date_add("after", 1).alias("first_date"), "last_date", length.alias("days"), "failed"
    )
