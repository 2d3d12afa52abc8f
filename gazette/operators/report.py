"""Bulletin assembly: sections from joined tables, their order, HTML fragments and editions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.functions.text import html_escape
from gazette.operators.latest import forecast_per_zone_date
from gazette.operators.numbering import number_rows

HEADER = "<div><h1>Morning bulletin</h1><hr>"
FOOTER = "</div>"

# The nine display fields of a section, in the order a NULL report lists them.
DISPLAY_FIELDS = ["offset_label", "city", "country", "info", "trivia", "weather", "temperature", "image_url", "video_url"]

# What orders the sections of an edition: label as binary text with NULLs last, then zone, then info.
SECTION_ORDER = ["offset_label", "zone_id", "info_id"]

# Sections are joined into chunks of this many before the per-edition join, so no
# task sorts and concatenates an entire large edition's fragments at once.
CHUNK = 512


def forecasts_on(forecasts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Stored forecasts dated on one of ``dates``; other dates are never a fallback."""
    return forecasts.where(F.col("forecast_date").isin(list(dates)))


def bulletin_rows(zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Display fields of every section of every edition in ``dates``.

    A section is a zone, its highest-id forecast of that date and one of its editorial
    rows; zones lacking either side give nothing. Values pass through unchanged.
    """
    day = forecast_per_zone_date(forecasts_on(forecasts, dates)).select(
        F.col("forecast_date").alias("edition_date"),
        "zone_id",
        F.col("description").alias("weather"),
        "temperature",
    )
    return section_fields(day, zones, zone_info)


def section_fields(day: DataFrame, zones: DataFrame, zone_info: DataFrame) -> DataFrame:
    """Join zones and editorial rows to ``day``: zone_id, weather, temperature and what tells bulletins apart."""
    z = zones.select(F.col("id").alias("zone_id"), "offset_label", "country", "city")
    info = zone_info.where(F.col("zone_id").isNotNull()).select(
        F.col("id").alias("info_id"),
        "zone_id",
        F.col("description").alias("info"),
        "trivia",
        "image_url",
        "video_url",
    )
    return day.join(z, "zone_id").join(info, "zone_id").select(
        *[c for c in day.columns if c not in ("weather", "temperature")],
        "info_id",
        "offset_label",
        "country",
        "city",
        "weather",
        "temperature",
        "info",
        "trivia",
        "image_url",
        "video_url",
    )


def order_sections(rows: DataFrame, key: str = "edition_date") -> DataFrame:
    """Add ``section_no`` 1..n per edition (or other ``key``): label as binary text with NULLs last, then zone, then info."""
    label, *rest = SECTION_ORDER
    return number_rows(
        rows,
        [F.col(label).asc_nulls_last(), *rest],
        name="section_no",
        within=[key],
    )


def fragment(rows: DataFrame, escape: bool = True) -> Column:
    """HTML of one section; NULL when any of the nine display fields is NULL."""

    def v(name: str) -> Column:
        c = F.col(name)
        return html_escape(c) if escape else c

    return F.concat(
        F.lit("<h2>"), v("offset_label"), F.lit(" - "), v("city"), F.lit("</h2>"),
        F.lit("<p>Region: "), v("country"), F.lit("</p>"),
        F.lit("<p>Highlight: "), v("info"), F.lit("</p>"),
        F.lit("<p>Trivia: "), v("trivia"), F.lit("</p>"),
        F.lit("<p>Weather today: "), v("weather"), F.lit(" ("), F.col("temperature").cast("string"), F.lit(" C)</p>"),
        F.lit('<img src="'), v("image_url"), F.lit('" alt="Image of '), v("city"), F.lit('">'),
        F.lit('<p>Video: <a href="'), v("video_url"), F.lit('">watch</a></p>'),
        F.lit("<hr>"),
    )


def render_sections(rows: DataFrame, escape: bool = True) -> DataFrame:
    """Add ``fragment``, the section's HTML, values escaped unless ``escape`` is False."""
    return rows.withColumn("fragment", fragment(rows, escape))


def editions(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """One row per edition date."""
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "edition_date date")


def assemble_bulletins(
    sections: DataFrame, dates: DataFrame, header: str = HEADER, footer: str = FOOTER, key: str = "edition_date"
) -> DataFrame:
    """One bulletin per edition (or other ``key`` of ``dates``): header, fragments in ``section_no`` order, footer.

    ``sections`` has the key, section_no and fragment. An edition with no sections
    is header plus footer; one NULL fragment makes the whole html NULL, and
    ``null_sections`` counts them. Fragments are first joined in chunks of ``CHUNK``
    sections, then chunks per edition.
    """
    def ordered(arr: Column, field: str) -> Column:
        return F.array_join(F.transform(F.array_sort(arr), lambda x: x[field]), "")

    chunks = (
        sections.groupBy(key, F.floor((F.col("section_no") - 1) / CHUNK).alias("chunk"))
        .agg(
            ordered(F.collect_list(F.struct("section_no", "fragment")), "fragment").alias("text"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("fragment").isNull()).alias("nulls"),
        )
    )
    body = chunks.groupBy(key).agg(
        ordered(F.collect_list(F.struct("chunk", "text")), "text").alias("body"),
        F.sum("n").alias("sections"),
        F.sum("nulls").alias("null_sections"),
    )
    joined = dates.select(key).join(body, key, "left")
    sections_n = F.coalesce(F.col("sections"), F.lit(0)).cast("bigint")
    nulls_n = F.coalesce(F.col("null_sections"), F.lit(0)).cast("bigint")
    html = F.when(nulls_n > 0, F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(header), F.coalesce(F.col("body"), F.lit("")), F.lit(footer))
    )
    return joined.select(key, sections_n.alias("sections"), nulls_n.alias("null_sections"), html.alias("html"))


def zones_left_out(zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame, edition: dt.date) -> DataFrame:
    """Zones without a section in an edition: 'no_forecast' first, else 'no_info'."""
    with_fc = forecasts_on(forecasts, [edition]).select(F.col("zone_id").alias("id")).distinct().withColumn("fc", F.lit(True))
    with_info = zone_info.select(F.col("zone_id").alias("id")).distinct().withColumn("inf", F.lit(True))
    z = zones.select("id").join(with_fc, "id", "left").join(with_info, "id", "left")
    cause = F.when(F.col("fc").isNull(), F.lit("no_forecast")).when(F.col("inf").isNull(), F.lit("no_info"))
    return z.select(F.col("id").alias("zone_id"), cause.alias("cause")).where(F.col("cause").isNotNull())


def null_fields(rows: DataFrame) -> DataFrame:
    """Sections with a NULL display field, listing those fields in display order."""
    names = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in DISPLAY_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return rows.withColumn("null_fields", names).where(F.size("null_fields") > 0)
