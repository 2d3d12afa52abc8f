"""Bulletin rules on a small made-up seed: order, escaping, NULLs and empty editions."""

from __future__ import annotations

import datetime as dt

from gazette.operators import report

DAY = dt.date(2026, 12, 15)


def seed(spark, trivia_null=False, null_label=False):
    # Made-up seed: five zones with the labels of the original seed and invented text.
    zones = spark.createDataFrame(
        [(1, "UTC-11", "Alba", "Port Alba"), (2, "UTC-02", "Brás", "São Brás"), (3, "UTC+06", "Norton", "Norton"),
         (4, "UTC+09:30", "East", "East/West"), (5, "UTC+13", "Bay", "A&B <Bay>"), (6, None if null_label else "UTC-11", "Nowhere", "Late"),
         (7, "UTC+01", "Old", "Yesterday")],
        "id bigint, offset_label string, country string, city string",
    )
    info = spark.createDataFrame(
        [(i, i, f"Info {i}", None if trivia_null and i == 3 else f"Fact {i}", f"https://img.example.com/{i}", f"https://video.example.com/{i}")
         for i in range(1, 7)] + [(8, 3, "Second", "Another", "https://img.example.com/3b", "https://video.example.com/3b")],
        "id bigint, zone_id bigint, description string, trivia string, image_url string, video_url string",
    )
    forecasts = spark.createDataFrame(
        [(100 + z, z, "Sol", 20 + z, DAY) for z in range(1, 7)] + [(200, 7, "Sol", 1, DAY - dt.timedelta(days=1)), (201, 3, "Neve", -5, DAY)],
        "id bigint, zone_id bigint, description string, temperature int, forecast_date date",
    )
    return zones, forecasts, info


def bulletin(spark, zones, forecasts, info, dates, escape=True):
    rows = report.bulletin_rows(zones, forecasts, info, dates)
    ordered = report.render_sections(report.order_sections(rows), escape)
    return ordered, report.assemble_bulletins(ordered.select("edition_date", "section_no", "fragment"), report.editions(spark, dates))


def test_binary_order_nulls_last_and_latest_forecast(spark):
    ordered, _ = bulletin(spark, *seed(spark, null_label=True), [DAY])
    got = [(r.offset_label, r.info_id, r.weather) for r in ordered.orderBy("section_no").collect()]
    assert got == [
        ("UTC+06", 3, "Neve"), ("UTC+06", 8, "Neve"), ("UTC+09:30", 4, "Sol"), ("UTC+13", 5, "Sol"),
        ("UTC-02", 2, "Sol"), ("UTC-11", 1, "Sol"), (None, 6, "Sol"),
    ]


def test_escaping_and_raw(spark):
    ordered, out = bulletin(spark, *seed(spark), [DAY])
    (b,) = out.collect()
    assert "A&amp;B &lt;Bay&gt;" in b.html and "<Bay>" not in b.html
    assert b.html.startswith(report.HEADER) and b.html.endswith(report.FOOTER)
    _, raw = bulletin(spark, *seed(spark), [DAY], escape=False)
    assert "A&B <Bay>" in raw.collect()[0].html


def test_null_field_blanks_edition_and_empty_edition(spark):
    zones, forecasts, info = seed(spark, trivia_null=True)
    later = DAY + dt.timedelta(days=20)
    _, out = bulletin(spark, zones, forecasts, info, [DAY, later])
    got = {r.edition_date: r for r in out.collect()}
    assert got[DAY].html is None and got[DAY].null_sections == 1 and got[DAY].sections == 7
    assert (got[later].sections, got[later].null_sections, got[later].html) == (0, 0, report.HEADER + report.FOOTER)
    nulls = report.null_fields(report.bulletin_rows(zones, forecasts, info, [DAY])).collect()
    assert [(r.info_id, r.null_fields) for r in nulls] == [(3, ["trivia"])]


def test_zones_left_out(spark):
    zones, forecasts, info = seed(spark)
    got = {r.zone_id: r.cause for r in report.zones_left_out(zones, forecasts, info, DAY).collect()}
    assert got == {7: "no_forecast"}
