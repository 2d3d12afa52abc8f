"""Bulletin jobs: one edition, many editions, and the per-section tables around them.

Sections come from one lazy plan: scan with the date filter pushed to parquet, top-1
forecast per (zone, date) as a map-side-combined aggregate, two equi-joins and a
projection. Bulletins that are kept are streamed into one file per edition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import latest, report
from gazette.plans.common import EDITION_RANGE, RUN_DATE, SECTION_RANGE, Tables, date_span
from gazette.session import job_dir
from gazette.sources.bulletins import read_bulletins, write_bulletins
from gazette.sources.tables import write_table


def sections(t: Tables, dates: list[dt.date], escape: bool = True) -> DataFrame:
    """Ordered, rendered sections of the given editions, with their display fields."""
    rows = report.bulletin_rows(t.zones, t.forecasts, t.zone_info, dates)
    return report.render_sections(report.order_sections(rows), escape=escape)


def bulletins(spark: SparkSession, t: Tables, dates: list[dt.date], escape: bool = True) -> DataFrame:
    """One bulletin row per edition date: sections, null_sections and html."""
    rendered = sections(t, dates, escape).select("edition_date", "section_no", "fragment")
    return report.assemble_bulletins(rendered, report.editions(spark, dates))


def store_bulletins(spark: SparkSession, t: Tables, dates: list[dt.date], path: str, version: str = "1") -> DataFrame:
    """Write the bulletins of the given editions, keyed by date; returns their sections and null_sections."""
    rows = report.render_sections(report.bulletin_rows(t.zones, t.forecasts, t.zone_info, dates))
    return write_bulletins(rows, report.editions(spark, dates), path, version=version)


def _stored(spark: SparkSession, tables_dir: str, dates: list[dt.date], job: str) -> DataFrame:
    path = f"{job_dir(spark, job)}/bulletins"
    store_bulletins(spark, Tables(spark, tables_dir), dates, path)
    return read_bulletins(spark, path).drop("version")


def morning_bulletin(spark: SparkSession, tables_dir: str, edition: dt.date = RUN_DATE) -> DataFrame:
    """The day's HTML bulletin, escaped, written to a bulletin table keyed by edition date."""
    return _stored(spark, tables_dir, [edition], "morning_bulletin")


def morning_bulletin_raw(spark: SparkSession, tables_dir: str, edition: dt.date = RUN_DATE) -> DataFrame:
    """The day's bulletin with values inserted verbatim, as the original job did."""
    return bulletins(spark, Tables(spark, tables_dir), [edition], escape=False)


def bulletin_editions(spark: SparkSession, tables_dir: str, first: dt.date = EDITION_RANGE[0], last: dt.date = EDITION_RANGE[1]) -> DataFrame:
    """Bulletins of every edition date in a range, in one job, written keyed by date."""
    return _stored(spark, tables_dir, date_span(first, last), "bulletin_editions")


def edition_sections(spark: SparkSession, tables_dir: str, first: dt.date = SECTION_RANGE[0], last: dt.date = SECTION_RANGE[1]) -> DataFrame:
    """Every edition's rendered sections as a table partitioned by edition date."""
    out = sections(Tables(spark, tables_dir), date_span(first, last)).select(
        "edition_date", "section_no", "info_id", "zone_id", "fragment"
    )
    return write_table(out, f"{job_dir(spark, 'edition_sections')}/sections", ["edition_date"])


def bulletin_rows(spark: SparkSession, tables_dir: str, edition: dt.date = RUN_DATE) -> DataFrame:
    """Display fields of each section of one edition."""
    t = Tables(spark, tables_dir)
    return report.bulletin_rows(t.zones, t.forecasts, t.zone_info, [edition]).drop("edition_date")


def order_sections(spark: SparkSession, tables_dir: str, first: dt.date = SECTION_RANGE[0], last: dt.date = SECTION_RANGE[1]) -> DataFrame:
    """Section numbers of every edition in a range."""
    t = Tables(spark, tables_dir)
    rows = report.bulletin_rows(t.zones, t.forecasts, t.zone_info, date_span(first, last))
    return report.order_sections(rows).select("edition_date", "info_id", "zone_id", "offset_label", "section_no")


def render_sections(spark: SparkSession, tables_dir: str, edition: dt.date = RUN_DATE) -> DataFrame:
    """Escaped HTML fragment of each section of one edition."""
    t = Tables(spark, tables_dir)
    rows = report.bulletin_rows(t.zones, t.forecasts, t.zone_info, [edition])
    return report.render_sections(rows).select("info_id", "zone_id", "fragment")


def zones_left_out(spark: SparkSession, tables_dir: str, edition: dt.date = RUN_DATE) -> DataFrame:
    """Zones without a section in one edition, with the cause."""
    t = Tables(spark, tables_dir)
    return report.zones_left_out(t.zones, t.forecasts, t.zone_info, edition)


def null_sections_report(spark: SparkSession, tables_dir: str, first: dt.date = SECTION_RANGE[0], last: dt.date = SECTION_RANGE[1]) -> DataFrame:
    """Sections whose NULL fields blank out their edition, with the fields at fault."""
    t = Tables(spark, tables_dir)
    rows = report.bulletin_rows(t.zones, t.forecasts, t.zone_info, date_span(first, last))
    return report.null_fields(rows).select("edition_date", "info_id", "zone_id", "null_fields")


def forecasts_on(spark: SparkSession, tables_dir: str, dates: tuple = (RUN_DATE, RUN_DATE + dt.timedelta(days=1))) -> DataFrame:
    """Stored forecasts dated on one of the edition dates."""
    return report.forecasts_on(Tables(spark, tables_dir).forecasts, list(dates))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored forecast per zone."""
    return latest.latest_forecast(Tables(spark, tables_dir).forecasts)


def latest_per_zone_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored forecast per zone and date, the highest id."""
    return latest.forecast_per_zone_date(Tables(spark, tables_dir).forecasts)


def edition_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What edits to the forecast table changed in each edition; those editions are issued again."""
    t = Tables(spark, tables_dir)

    def shown(forecasts: DataFrame, state: str) -> DataFrame:
        return (
            latest.forecast_per_zone_date(forecasts)
            .join(t.zones.select(F.col("id").alias("zone_id")), "zone_id", "left_semi")
            .join(t.zone_info.select("zone_id"), "zone_id", "left_semi")
            .select(
                F.col("forecast_date").alias("edition_date"), "zone_id", F.lit(True).alias(state),
                F.col("description").alias(f"{state}_description"), F.col("temperature").alias(f"{state}_temperature"),
            )
        )

    both = shown(t.forecasts, "old").join(shown(t.forecasts_next, "new"), ["edition_date", "zone_id"], "full_outer")
    same = F.col("old_description").eqNullSafe(F.col("new_description")) & F.col("old_temperature").eqNullSafe(F.col("new_temperature"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    columns = ["old_description", "old_temperature", "new_description", "new_temperature"]
    found = both.select("edition_date", "zone_id", change.alias("change"), *columns).where("change IS NOT NULL")
    root = job_dir(spark, "edition_corrections")
    corrections = write_table(found, f"{root}/corrections")
    dates = [r[0] for r in corrections.select("edition_date").distinct().collect()]
    store_bulletins(spark, t.replacing(forecasts=t.forecasts_next), dates, f"{root}/bulletins")
    return corrections
