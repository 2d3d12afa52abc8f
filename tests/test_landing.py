"""HTTP landing with an in-process fake transport: bodies, errors and NULL cities per row."""

from __future__ import annotations

import datetime as dt

from gazette.operators import ingest
from gazette.sources import landing


def make_transport():
    """A fake provider, built inside a function so it is shipped to executors by value."""

    def transport(url: str, timeout: float) -> tuple:
        # Made-up provider: answers one city, times out on another, fails hard on a third.
        if "Norton" in url:
            return '{"current_condition":[{"temp_C":"21","lang_pt":[{"value":"Sol"}]}]}', None
        if "Slow" in url:
            return None, "timed out"
        raise ConnectionError("connection refused")

    return transport


def test_one_row_per_request_with_body_or_error(spark):
    zones = spark.createDataFrame([(1, "Norton"), (2, "Slow Town"), (3, "Gone"), (4, None)], "id bigint, city string")
    requests = ingest.build_requests(zones, "https://weather.example.com/{city}?format=j1")
    landed = landing.fetch_responses(requests, transport=make_transport(), timeout=0.5, partitions=3)
    rows = {r.zone_id: r for r in landed.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].error is None and '"temp_C":"21"' in rows[1].body
    assert (rows[2].body, rows[2].error) == (None, "timed out")
    assert rows[3].body is None and "refused" in rows[3].error
    assert (rows[4].url, rows[4].body, rows[4].error) == (None, None, "city is null")


def test_landed_rows_parse_and_get_ordered_seq(spark):
    zones = spark.createDataFrame([(5, "Norton"), (6, "Gone")], "id bigint, city string")
    requests = ingest.build_requests(zones, "https://weather.example.com/{city}?format=j1")
    landed = landing.with_run_fields(landing.fetch_responses(requests, transport=make_transport()), dt.date(2026, 12, 15), 100)
    parsed = {r.zone_id: r for r in ingest.parse_responses(landed).collect()}
    assert (parsed[5].temperature, parsed[5].description, parsed[5].reason) == (21, "Sol", None)
    assert parsed[6].reason == "fetch"
    assert sorted((r.seq, r.zone_id) for r in landed.collect()) == [(100, 5), (101, 6)]
