"""Keyed upsert, snapshot diff and the change events and payloads they give rise to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.json import encode_object, json_parts, single_json
from gazette.functions.text import iso_utc
from gazette.operators.layout import spread
from gazette.operators.numbering import number_rows
from gazette.session import use_json_semantics

FIELDS = ["zone_id", "description", "temperature", "forecast_date"]


def winners(batch: DataFrame, keys: list[str], values: list[str], order: str = "seq") -> DataFrame:
    """One row per key of a batch: the values of its greatest ``order`` (the last landed).

    An aggregate of ``max(struct(order, values))`` combines map-side, so a hot key is
    reduced inside each task before the shuffle.
    """
    best = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("__w")
    return batch.groupBy(*keys).agg(best).select(*keys, F.col(f"__w.{order}").alias(order), *[F.col(f"__w.{v}").alias(v) for v in values])


def next_id(current: DataFrame, id_col: str = "id") -> int:
    """One more than the largest stored id (1 for an empty table): a single scalar."""
    top = current.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def upsert(
    current: DataFrame,
    batch: DataFrame,
    keys: list[str],
    values: list[str],
    id_col: str = "id",
    new_id_order: list[str] | None = None,
    start: int | None = None,
    mark: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert one winning row per key into ``current``; return (next state, changes).

    Every stored row whose fully non-NULL key is in the batch takes the batch values
    (a NULL value overwrites) and keeps its id; repeated stored keys are all updated.
    A batch key with no stored row becomes a new row whose id is larger than every
    stored id, in ``new_id_order``. Identical values still count as an UPDATE.
    ``changes`` has op, the keys, forecast_id and the new values. With ``mark``, the next state
    has a column of that name with each row's op, NULL where nothing was written.
    """
    start = next_id(current, id_col) if start is None else start
    b = batch.select(*keys, *[F.col(v).alias(f"__new_{v}") for v in values], F.lit(True).alias("__hit"))
    joined = current.join(b, keys, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    state_cols = [
        F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in current.columns
    ]
    op_of = lambda op: [op.alias(mark)] if mark else []
    kept = joined.select(*state_cols, *op_of(F.when(hit, F.lit("UPDATE"))))
    updates = joined.where(hit).select(
        F.lit("UPDATE").alias("op"),
        *keys,
        F.col(id_col).alias("forecast_id"),
        *[F.col(f"__new_{v}").alias(f"new_{v}") for v in values],
    )
    stored_keys = current.where(F.col(keys[0]).isNotNull()).select(*keys)
    fresh = batch.join(stored_keys, keys, "left_anti")
    fresh = number_rows(fresh, new_id_order or keys, name=id_col, start=start)
    given = [F.col(c) if c in fresh.columns else F.lit(None).cast(current.schema[c].dataType).alias(c) for c in current.columns]
    inserted = fresh.select(*given, *op_of(F.lit("INSERT")))
    inserts = fresh.select(
        F.lit("INSERT").alias("op"), *keys, F.col(id_col).alias("forecast_id"), *[F.col(v).alias(f"new_{v}") for v in values]
    )
    return kept.unionByName(inserted), updates.unionByName(inserts)


def capture_changes(before: DataFrame, after: DataFrame, key: str = "id", fields: list[str] = FIELDS) -> DataFrame:
    """INSERT, UPDATE and DELETE records between two snapshots keyed by ``key``.

    A row differs when any field differs, NULL equal to NULL. ``old_*`` hold the
    before values (NULL for INSERT) and ``new_*`` the after values (NULL for DELETE).
    """
    b = before.select(F.col(key), F.lit(True).alias("__b"), *[F.col(f).alias(f"old_{f}") for f in fields])
    a = after.select(F.col(key), F.lit(True).alias("__a"), *[F.col(f).alias(f"new_{f}") for f in fields])
    j = b.join(a, key, "full_outer")
    same = None
    for f in fields:
        eq = F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}"))
        same = eq if same is None else same & eq
    op = (
        F.when(F.col("__b").isNull(), F.lit("INSERT"))
        .when(F.col("__a").isNull(), F.lit("DELETE"))
        .when(~same, F.lit("UPDATE"))
    )
    return j.select(
        op.alias("op"), F.col(key), *[F.col(f"old_{f}") for f in fields], *[F.col(f"new_{f}") for f in fields]
    ).where(F.col("op").isNotNull())


def change_events(captured: DataFrame, table_name: str, now: dt.datetime, key: str = "id") -> DataFrame:
    """One event per captured change; each field is the new value when non-NULL, else the old."""
    return captured.select(
        "op",
        F.lit(table_name).alias("table_name"),
        F.coalesce("new_zone_id", "old_zone_id").alias("zone_id"),
        F.col(key).alias("forecast_id"),
        F.coalesce("new_forecast_date", "old_forecast_date").alias("forecast_date"),
        F.lit(now).cast("timestamp").alias("recorded_at"),
    )


def payload(events: DataFrame) -> Column:
    """JSON text of an event with all six keys, NULLs as null, the time in UTC with microseconds."""
    return encode_object(
        [
            ("op", F.col("op")),
            ("table_name", F.col("table_name")),
            ("zone_id", F.col("zone_id")),
            ("forecast_id", F.col("forecast_id")),
            ("forecast_date", F.date_format(F.col("forecast_date"), "yyyy-MM-dd")),
            ("recorded_at", iso_utc(F.col("recorded_at"))),
        ]
    )


def encode_payload(events: DataFrame) -> DataFrame:
    """forecast_id and payload text of each event."""
    return events.select("forecast_id", payload(events).alias("payload"))


def decode_payload(notifications: DataFrame) -> DataFrame:
    """Decode each distinct seq without dropping any: kind and parsed JSON text.

    Empty text gives kind 'empty' and ``{}``; one valid JSON value gives 'json' and that
    value (a repeated key keeps its last value); anything else gives 'raw' and
    ``{"raw": text}`` with the text unchanged.
    """
    rows = notifications.dropDuplicates(["seq"])
    return decoded_columns(rows, ["seq", "channel", "received_at"])


def decoded_columns(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus (kind, parsed) of the ``payload`` column, parsing each text once."""
    use_json_semantics(rows.sparkSession)
    staged = spread(rows).select(*keep, "payload", *json_parts(F.col("payload"))).select(
        *keep, "payload", single_json(F.col("__one"), F.col("__two"), F.col("__v0")).alias("__v")
    )
    text = F.col("payload")
    valid = F.col("__v").isNotNull()
    kind = F.when(text == "", F.lit("empty")).when(valid, F.lit("json")).otherwise(F.lit("raw"))
    parsed = (
        F.when(text == "", F.lit("{}"))
        .when(valid, F.to_json(F.col("__v")))
        .otherwise(F.to_json(F.struct(text.alias("raw"))))
    )
    return staged.select(*keep, kind.alias("kind"), parsed.alias("parsed"))


def insert_message() -> Column:
    """The log message of an inserted row."""
    return F.concat(F.lit("New forecast for zone id: "), F.col("zone_id").cast("string"))


def insert_log(changes: DataFrame) -> DataFrame:
    """One message per inserted row; updates and deletes log nothing."""
    return changes.where(F.col("op") == "INSERT").select("zone_id", insert_message().alias("message"))
