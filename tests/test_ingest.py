"""Parsing of landed bodies, request URLs and rejects, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gazette.functions.json import enclosed_json, enclosed_parts
from gazette.operators import ingest
from gazette.session import use_json_semantics

DAY = dt.date(2026, 12, 15)


def body(temp, desc='"Sol"', extra=""):
    return '{"current_condition":[{"temp_C":' + temp + ',"lang_pt":[{"value":' + desc + "}]}]" + extra + "}"


# Made-up response bodies, one per rule, with the reason each must get (None = accepted).
CASES = [
    (body('"27"'), None, 27, "Sol"),
    (body('" -3 "'), None, -3, "Sol"),
    (body('"+4"'), None, 4, "Sol"),
    (body('"07"'), None, 7, "Sol"),
    (body('"\\n5\\n"'), None, 5, "Sol"),
    (body("12"), None, 12, "Sol"),
    (body("-12"), None, -12, "Sol"),
    (body('"27.5"'), "bad_integer", None, None),
    (body('""'), "bad_integer", None, None),
    (body('"3000000000"'), "bad_integer", None, None),
    (body('"1_0"'), "bad_integer", None, None),
    (body('"−3"'), "bad_integer", None, None),
    (body('"4e1"'), "bad_integer", None, None),
    (body('"0x1A"'), "bad_integer", None, None),
    (body('"n/a"'), "bad_integer", None, None),
    (body("27.5"), "bad_integer", None, None),
    (body("4e1"), "bad_integer", None, None),
    (body("3000000000"), "bad_integer", None, None),
    (body("null"), "bad_integer", None, None),
    (body('"5"', "null"), None, 5, None),
    (body('"5"', json.dumps("x" * 100)), None, 5, "x" * 100),
    (body('"5"', json.dumps("x" * 101)), "too_long", None, None),
    (body('"5"', json.dumps(" é ")), None, 5, " é "),
    (body('"5"', '"\\u00e9"'), None, 5, "é"),
    ('{"current_condition":[]}', "missing_field", None, None),
    ("{}", "missing_field", None, None),
    ('{"current_condition":[{"temp_C":"5"}]}', "missing_field", None, None),
    ('{"current_condition":[{"temp_C":"5","lang_pt":[]}]}', "missing_field", None, None),
    ('{"current_condition":[{"lang_pt":[{"value":"Sol"}]}]}', "missing_field", None, None),
    ('{"current_condition":{"temp_C":"5"}}', "missing_field", None, None),
    ("[1]", "missing_field", None, None),
    ("<html>busy</html>", "bad_json", None, None),
    (body('"5"')[:-3], "bad_json", None, None),
    (body('"5"') + " trailing", "bad_json", None, None),
    (body('"5"') + "]x", "bad_json", None, None),
    (body('"5"') + ",null]x", "bad_json", None, None),
    (body('"5"') + ",null", "bad_json", None, None),
    (body('"5"') + ",0]x", "bad_json", None, None),
    (body('"5"') + ',"\\u006eull"]x', "bad_json", None, None),
    (body('"5"', '"null"', ',"note":null'), None, 5, "null"),
    ("null", "missing_field", None, None),
    ("﻿" + body('"5"'), "bad_json", None, None),
    ("", "bad_json", None, None),
    ("  " + body('"5"') + "\n  ", None, 5, "Sol"),
    ('{"current_condition":[{"temp_C":"1","temp_C":"9","lang_pt":[{"value":"A"}]}]}', None, 9, "A"),
    ('{\n  "current_condition": [\n    {"temp_C": "8", "lang_pt": [{"value": "B"}]}\n  ]\n}', None, 8, "B"),
]


@pytest.fixture()
def parsed(spark):
    use_json_semantics(spark)
    rows = [(i, 1, DAY, None, b, None) for i, (b, *_rest) in enumerate(CASES)]
    rows.append((len(CASES), 1, DAY, None, None, "timeout"))
    rows.append((len(CASES) + 1, 1, DAY, None, body('"5"'), "HTTP Error 500"))
    rows.append((len(CASES), 1, DAY, None, None, "timeout"))  # an exact repeated landing
    df = spark.createDataFrame(rows, "seq bigint, zone_id bigint, forecast_date date, fetched_at timestamp, body string, error string")
    return {r.seq: r for r in ingest.parse_responses(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason_and_values(parsed, i):
    _, reason, temp, desc = CASES[i]
    row = parsed[i]
    assert (row.reason, row.temperature, row.description) == (reason, temp, desc)


def test_text_is_read_again_only_if_it_has_a_null(spark):
    texts = spark.createDataFrame([("[1]",), ("1,2]x",), ("[null]",), ("1,null]x",)], "text string")
    parts = texts.select("text", *enclosed_parts(texts.text))
    got = {r.text: (r["__alone"], r.one) for r in parts.select("*", enclosed_json(parts["__enclosed"], parts["__alone"]).isNotNull().alias("one")).collect()}
    assert got == {"[1]": (None, True), "1,2]x": (None, False), "[null]": (True, True), "1,null]x": (False, False)}


def test_fetch_failures_and_copies(parsed):
    assert parsed[len(CASES)].reason == "fetch"
    assert parsed[len(CASES) + 1].reason == "fetch"
    assert len(parsed) == len(CASES) + 2


def test_request_urls(spark):
    # Made-up zone rows covering spaces, accents, slashes, symbols and a NULL city.
    zones = spark.createDataFrame(
        [(1, "Port Alba"), (2, "São Brás"), (3, "East/West"), (4, "A&B <Bay>"), (5, "a*b~c+d_e.f-g"), (6, None), (7, "é")],
        "id bigint, city string",
    )
    urls = {r.id: r.url for r in ingest.build_requests(zones, "https://w.example.com/{city}?format=j1").collect()}
    assert urls[1] == "https://w.example.com/Port%20Alba?format=j1"
    assert urls[2] == "https://w.example.com/S%C3%A3o%20Br%C3%A1s?format=j1"
    assert urls[3] == "https://w.example.com/East/West?format=j1"
    assert urls[4] == "https://w.example.com/A%26B%20%3CBay%3E?format=j1"
    assert urls[5] == "https://w.example.com/a%2Ab~c%2Bd_e.f-g?format=j1"
    assert urls[6] is None
    assert urls[7] == "https://w.example.com/e%CC%81?format=j1"


def test_reject_log_covers_unknown_zones(spark):
    use_json_semantics(spark)
    responses = spark.createDataFrame(
        [(1, 1, DAY, None, body('"5"'), None), (2, 99, DAY, None, body('"5"'), None), (3, 2, DAY, None, None, "timeout")],
        "seq bigint, zone_id bigint, forecast_date date, fetched_at timestamp, body string, error string",
    )
    zones = spark.createDataFrame([(1, "Norton"), (2, None)], "id bigint, city string")
    checked = ingest.with_zone_check(ingest.parse_responses(responses), zones)
    log = {r.seq: (r.reason, r.message) for r in ingest.reject_log(checked).collect()}
    assert log == {
        2: ("unknown_zone", "Error fetching weather for : unknown_zone"),
        3: ("fetch", "Error fetching weather for : fetch"),
    }
    assert ingest.accepted(checked).count() + len(log) == 3
