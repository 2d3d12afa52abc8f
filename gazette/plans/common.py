"""Shared pieces of the jobs: the table folder and run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gazette.sources.tables import read_table

# The run the jobs default to: the 2026-12-15 morning refresh and bulletin, clocked at
# 08:00 UTC, over the December 2026 editions.
RUN_DATE = dt.date(2026, 12, 15)
RUN_CLOCK = dt.datetime(2026, 12, 15, 8, 0, 0, tzinfo=dt.timezone.utc)
EDITION_RANGE = (dt.date(2026, 12, 1), dt.date(2026, 12, 31))
SECTION_RANGE = (dt.date(2026, 12, 1), dt.date(2026, 12, 30))

CHANGE_CHANNEL = "forecast_changes"
SENDER = "bulletin@example.com"
SUBJECT = "Morning bulletin"
REQUEST_URL = "https://weather.example.com/{city}?format=j1"


def date_span(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every date from ``first`` to ``last``, both included."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


class Tables:
    """The tables of one folder, each read with its declared schema on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def replacing(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given."""
        changed = Tables(self.spark, self.dir)
        changed.__dict__.update(tables)
        return changed
