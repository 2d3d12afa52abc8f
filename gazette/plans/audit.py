"""Constraint jobs over the stored tables: key, reference and length checks and the full audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette import schemas
from gazette.operators import constraints
from gazette.plans.common import Tables
from gazette.session import job_dir
from gazette.sources.tables import conform, load_tables, read_table, write_table


def load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed load of the five stored tables, written in their declared schemas, with column profiles."""
    return load_tables(spark, tables_dir, job_dir(spark, "load_table"))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (zone_id, forecast_date) keys in the stored forecast table."""
    return constraints.repeated_keys(Tables(spark, tables_dir).forecasts, ["zone_id", "forecast_date"])


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated row keys in every table."""
    t = Tables(spark, tables_dir)
    names = ["zones", "zone_info", "members", "forecasts", "forecasts_next", "logs", "responses", "notifications"]
    return constraints.primary_key_report({n: (getattr(t, n), schemas.ROW_KEY[n]) for n in names})


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose zone reference points to no existing zone."""
    t = Tables(spark, tables_dir)
    children = {
        "zone_info": (t.zone_info, "id"),
        "forecasts": (t.forecasts, "id"),
        "forecasts_next": (t.forecasts_next, "id"),
        "responses": (t.responses, "seq"),
    }
    return constraints.reference_report(children, t.zones)


def check_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared character limits."""
    t = Tables(spark, tables_dir)
    return constraints.value_report({n: (getattr(t, n), lim) for n, lim in schemas.TEXT_LIMITS.items()})


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the five stored tables that violates a declared constraint, written as a table."""
    t = Tables(spark, tables_dir)
    tables = {n: conform(getattr(t, n), n) for n in schemas.STORED_TABLES}
    limits = {n: lim for n, lim in schemas.TEXT_LIMITS.items() if n in tables}
    out = constraints.audit(
        tables,
        limits,
        unique={"forecasts": ["zone_id", "forecast_date"]},
        references={"zone_info": "zone_id", "forecasts": "zone_id"},
    )
    path = f"{job_dir(spark, 'constraint_audit')}/violations"
    return write_table(out, path, ["table_name"])


def zone_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose offset label does not read like ``UTC+09:30`` or ``UTC-11``, as stored."""
    label, limit = F.col("offset_label"), schemas.TEXT_LIMITS["zones"]["offset_label"]
    chars = F.char_length(label)
    # \z, unlike $, does not overlook a final newline.
    wrong = read_table(spark, tables_dir, "zones").where(~label.rlike(r"\AUTC[+-][0-9]{2}(:[0-9]{2})?\z"))
    return wrong.select(F.col("id").alias("zone_id"), "offset_label", chars.alias("chars"), (chars > limit).alias("too_long"))


def constrained_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored tables under their constraints; returns the refused rows and why.

    Admitted rows are written unchanged in the declared schemas, refused ones complete to a
    quarantine. The reason is the first of too_long, missing_parent and duplicate_key.
    """
    t, root = Tables(spark, tables_dir), job_dir(spark, "constrained_load")
    admitted, refused = {}, []
    for name in schemas.STORED_TABLES:  # zones come first, as the others refer to them
        rows = conform(getattr(t, name), name)
        checked = rows.withColumn("reason", constraints.over_limit(schemas.TEXT_LIMITS.get(name, {})))
        if name in ("zone_info", "forecasts"):
            checked = constraints.without_parent(checked, "zone_id", admitted["zones"], "id")
        if name == "forecasts":
            checked = constraints.superseded(checked, ["zone_id", "forecast_date"])
        checked = write_table(checked, f"{root}/checked/{name}")
        admitted[name] = write_table(checked.where("reason IS NULL").select(*rows.columns), f"{root}/admitted/{name}")
        bad = write_table(checked.where("reason IS NOT NULL"), f"{root}/quarantine/{name}")
        refused.append(bad.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, refused)


def log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the run log: new forecasts, fetch failures, mailings, recipients and failed mailings."""
    message = F.col("message")
    kinds = {
        "inserts": "New forecast for zone id: ",
        "fetch_errors": "Error fetching weather for ",
        "dispatches": "Email dispatch completed. Recipients: ",
        "failed_dispatches": "Email dispatch failed: ",
    }
    kind = F.coalesce(*[F.when(message.startswith(start), F.lit(name)) for name, start in kinds.items()], F.lit("other"))
    number = F.substring(message, len(kinds["dispatches"]) + 1, 2**31 - 1)
    sent = F.when((F.col("kind") == "dispatches") & number.rlike(r"\A[0-9]+\z"), number.try_cast("bigint"))
    rows = Tables(spark, tables_dir).logs.select("message", F.to_date("logged_at").alias("log_date"), kind.alias("kind"))
    count = {name: F.count_if(F.col("kind") == name).alias(name) for name in [*kinds, "other"]}
    return rows.groupBy("log_date").agg(
        count["inserts"], count["fetch_errors"], count["dispatches"],
        F.coalesce(F.sum(sent), F.lit(0)).cast("bigint").alias("recipients"),
        count["failed_dispatches"], count["other"],
    )
