"""Mailing bulletins again after a failed dispatch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.text import utc_date
from gazette.operators.changes import next_id
from gazette.operators.delivery import NULL_ADDRESS, fan_out
from gazette.operators.latest import latest_per_key
from gazette.operators.numbering import number_rows
from gazette.plans.bulletin import store_bulletins
from gazette.plans.common import RUN_CLOCK, Tables
from gazette.session import job_dir, path_exists
from gazette.sources.tables import write_table

OUTBOX_SCHEMA = "id bigint, burst_id bigint, member_id bigint, recipient string, error string"
DISPATCHES_SCHEMA = "id bigint, burst_id bigint, closed_at timestamp, attempted_at timestamp, status string, cause string"


def _with_retries(spark: SparkSession, tables_dir: str, root: str, name: str, schema: str) -> DataFrame:
    """A stored table and what retries have added to it."""
    stored = spark.read.schema(schema).parquet(f"{tables_dir}/{name}.parquet")
    added = f"{root}/{name}"
    return stored.unionByName(spark.read.schema(schema).parquet(added)) if path_exists(spark, added) else stored


def dispatch_retry(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Send the bulletin again for bursts whose last dispatch failed; returns the new messages.

    Only members without a queued message for the burst get one. New messages and outcomes
    are appended below ``root``; with the same ``root``, later retries take them into account,
    so a retry that stopped midway or runs again repeats no queued message.
    """
    root = root or job_dir(spark, "dispatch_retry")
    t = Tables(spark, tables_dir)
    outbox = _with_retries(spark, tables_dir, root, "outbox", OUTBOX_SCHEMA)
    attempts = _with_retries(spark, tables_dir, root, "dispatches", DISPATCHES_SCHEMA)
    first_message, first_attempt = next_id(outbox), next_id(attempts)
    # Written first: the tables that a retry appends to must not change under its own plan.
    run = f"{root}/runs/{first_attempt}-{first_message}"
    failed = latest_per_key(attempts, ["burst_id"], ["id"]).where("status = 'failure'")
    bursts = write_table(failed.select("burst_id", "closed_at", utc_date(F.col("closed_at")).alias("edition_date")), f"{run}/bursts")
    dates = [r[0] for r in bursts.select("edition_date").distinct().collect()]
    # Each edition's text is stored once; a burst's row names it by its date.
    editions = store_bulletins(spark, t, dates, f"{run}/editions")
    bodies = write_table(bursts.join(editions, "edition_date"), f"{run}/bulletins")

    everyone = F.lit("all").alias("list")
    members = t.members.select(everyone, F.col("id").alias("member_id"), F.col("email").alias("recipient"))
    mailed = bodies.where("null_sections = 0").select(everyone, "burst_id", "edition_date")
    queued = outbox.where("error IS NULL").select("burst_id", "member_id")
    error = F.when(F.col("recipient").isNull(), F.lit(NULL_ADDRESS)).alias("error")
    due = fan_out(mailed, members, "list", member_id="member_id").join(queued, ["burst_id", "member_id"], "left_anti")
    due = due.select("burst_id", "edition_date", "member_id", "recipient", error)
    messages = write_table(number_rows(due, ["burst_id", "member_id"], name="id", start=first_message), f"{run}/messages")

    faults = messages.where("error IS NOT NULL").select("burst_id", "error").distinct()
    no_members = F.lit(t.members.isEmpty())
    cause = F.when(no_members, "no members").when(F.col("null_sections") > 0, "null bulletin").otherwise(F.col("error"))
    outcomes = bodies.join(faults, "burst_id", "left").select(
        "burst_id", "closed_at", F.lit(now).alias("attempted_at"),
        F.when(cause.isNull(), "success").otherwise("failure").alias("status"), cause.alias("cause"),
    )
    outcomes = write_table(number_rows(outcomes, ["burst_id"], name="id", start=first_attempt), f"{run}/outcomes")
    messages.select("id", "burst_id", "member_id", "recipient", "error").write.mode("append").parquet(f"{root}/outbox")
    outcomes.select("id", "burst_id", "closed_at", "attempted_at", "status", "cause").write.mode("append").parquet(f"{root}/dispatches")
    return messages.select("burst_id", "edition_date", "member_id", "recipient", "error")
