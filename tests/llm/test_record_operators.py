"""URL lists and tool calls on small tables with known results. All rows are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gazette.llm import tool_calls, url_lists


def test_lists_apply_as_of_the_fetch_day(spark):
    entries = spark.createDataFrame(
        [
            ("spam", "Bad.example", "2026-01-10", True), ("spam", "bad.example", "2026-02-01", False),
            ("spam", "bad.example", "2026-03-01", True), ("adult", "x.bad.example", "2026-01-05", True),
            ("spam", None, "2026-01-01", True),
        ],
        "list string, domain string, day string, listed boolean",
    )
    days = {1: "2026-01-09", 2: "2026-01-10", 3: "2026-01-31", 4: "2026-02-01", 5: "2026-03-05"}
    pages = [(i, "http://X.bad.example/p", d) for i, d in days.items()]
    pages += [(6, "http://notbad.example/", "2026-01-15"), (7, "no url", "2026-01-15"), (8, None, None), (8, None, None)]
    got = url_lists.check_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_on string"), entries)
    rows = sorted((r.page_id, tuple(r.lists), r.blocked) for r in got.collect())
    both, one, none = (("adult", "spam"), True), (("adult",), True), ((), False)
    assert rows == [(1, *one), (2, *both), (3, *both), (4, *one), (5, *both), (6, *none), (7, *none), (8, *none), (8, *none)]


def test_hosts_of_urls_that_are_not_strict(spark):
    urls = {
        "http://bad_site.example/a": "bad_site.example", "http://bad.example/a|b": "bad.example", "http://bad.example/?q=a b": "bad.example",
        "http://bad.example/100%": "bad.example", "http://BÜCHER.example/": "bücher.example", "https://me:pw@Bad.example.:80?x=a@b": "bad.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]", " http://bad.example ": "bad.example", "http:///a": None, "a//b.example": None, "mailto:a@b.example": None,
    }
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_lists.host(F.col("url")).alias("host"))
    assert {r.url: r.host for r in got.collect()} == urls


def test_calls_are_linked_ordered_and_checked(spark):
    message = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, needs array<string>"
    call = lambda turn, name, arguments, *needs: (1, turn, "call", None, name, "add", arguments, list(needs))
    rows = [
        (1, 0, "user", "hello", None, None, None, None),
        call(1, "b", '{"y": 2, "x": 1}', "a"), call(2, "a", '{"x": "1"}'), call(3, "c", "{", "d"), call(4, "d", '{"x": 1, "z": 0}', "c"),
        (1, 5, "tool", "3", "a", None, None, None), (1, 6, "tool", "4", "lost", None, None, None), (None, None, None, None, None, None, None, None),
    ]
    tools = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", False)], "tool string, parameter string, type string, required boolean")
    got = {(r.role, r.call_id): r for r in tool_calls.format_chats(spark.createDataFrame(rows, message), tools).collect()}
    assert len(got) == len(rows)
    assert got["call", "a"].place < got["tool", "a"].place < got["call", "b"].place
    assert got["call", "a"].errors == ["wrong type: x"]
    assert got["call", "b"].errors == ["no result"]
    assert got["call", "c"].errors == ["arguments are not an object", "no result", "circular needs"]
    assert got["call", "d"].errors == ["unknown z", "no result", "circular needs"]
    assert got["tool", "lost"].errors == ["no such call"]
    assert got["call", "b"].record == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","role":"assistant"}'
    assert json.loads(got["call", "c"].record)["arguments"] == "{"


def test_repeated_and_unnamed_calls_keep_their_records(spark):
    message = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, needs array<string>"
    call = lambda turn, name, x: (1, turn, "call", None, name, "add", f'{{"x":{x}}}', None)
    answer = lambda turn, name, text: (1, turn, "tool", text, name, None, None, None)
    rows = [call(1, "a", 1), call(1, "a", 2), call(3, "a", 3), call(3, "a", 3), call(4, None, 4), call(None, "b", 5)]
    rows += [answer(5, "a", "one"), answer(6, "a", "two"), answer(7, None, "three"), answer(8, "b", "four")]
    tools = spark.createDataFrame([("add", "x", "number", True)], "tool string, parameter string, type string, required boolean")
    got = [(r.role, json.loads(r.record), r.errors) for r in tool_calls.format_chats(spark.createDataFrame(rows, message), tools).collect()]
    again, unnamed = ["repeated identifier"], ["no identifier"]
    calls = sorted((record["arguments"]["x"], record["name"], errors) for role, record, errors in got if role == "call")
    assert calls == [(1, "add", []), (2, "add", again), (3, "add", again), (3, "add", again), (4, "add", unnamed), (5, "add", [])]
    answers = {record["content"]: (record["name"], errors) for role, record, errors in got if role == "tool"}
    assert answers == {"one": ("add", []), "two": ("add", again), "three": (None, unnamed), "four": ("add", [])}


def test_text_after_the_arguments_is_an_error_and_kept(spark):
    message = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, needs array<string>"
    rows = [(1, 1, "call", None, "a", "add", '{"x":1} and more text', None), (1, 2, "tool", "3", "a", None, None, None)]
    tools = spark.createDataFrame([("add", "x", "number", True)], "tool string, parameter string, type string, required boolean")
    call = next(r for r in tool_calls.format_chats(spark.createDataFrame(rows, message), tools).collect() if r.role == "call")
    assert call.errors == ["arguments are not an object"]
    assert json.loads(call.record)["arguments"] == '{"x":1} and more text'
