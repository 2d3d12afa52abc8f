"""Top-1 per key (``DISTINCT ON``) as an aggregation rather than a window.

``max(struct(order..., rest...))`` picks the row with the greatest ordering tuple; a
NULL field sorts below every value. Being an aggregate, it combines map-side before
the shuffle, so a key holding a third of all rows costs one partial row per task
instead of one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per non-NULL key: the row greatest in ``order_by`` (all descending, NULLs lowest).

    ``order_by`` should end in a unique column so the choice is deterministic. The
    chosen row's columns come back unchanged and in their original order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("__best")
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    picked = df.where(cond).groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Latest stored forecast per zone: newest date first (undated rows last), then highest id."""
    return latest_per_key(forecasts, ["zone_id"], ["forecast_date", "id"])


def forecast_per_zone_date(forecasts: DataFrame) -> DataFrame:
    """One stored forecast per (zone, date), the highest id; rows missing either part drop out."""
    return latest_per_key(forecasts, ["zone_id", "forecast_date"], ["id"])
