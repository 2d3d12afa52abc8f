"""Licence names against a plain search, and notices with edits. All texts are made up."""

from __future__ import annotations

import random
import re

from gazette.llm import licenses


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = words_of(text)
    places = [(i, label) for name, label in licenses.NAMES for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    return len(words), sorted(places)


def test_names_equal_a_plain_search(spark):
    draw = random.Random(3)
    parts = ["GNU General Public License", "gnu", "general public license", "Apache", "License", "CC-BY", "cc by", "MIT", "mit license", "é", "É1", "x_y", "Apache, License!", "\n", "7"]
    rows = [(draw.choice([None, *range(9)]), " ".join(draw.choices(parts, k=draw.randint(0, 25)))) for _ in range(120)]
    rows += [(1, None), (None, None), (2, ""), (3, "cc"), (4, "mit license " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in rows], "doc_id long, text string, label string").repartition(4)
    got = licenses.find_licenses(docs).collect()
    found = [(r.doc_id, r.n_words, sorted((p.first, p.label) for p in r.places if p.exact)) for r in got]
    assert sorted(found, key=repr) == sorted(((i, *expected(t)) for i, t in rows), key=repr)


def test_notices_may_be_edited(spark):
    notice = next(text for text, label in licenses.NOTICES if label == "bsd")
    words = notice.split()
    texts = {
        1: f"Copyright by nobody. {notice.capitalize()}: first",
        2: " ".join([*words[:8], "very", *words[8:]]),  # a word more
        3: " ".join([*words[:5], *words[6:]]),  # a word less
        4: " ".join(words[:9]),  # less than half
        5: " ".join(random.Random(1).sample(words, len(words))),  # out of order
        6: " ".join(f"{w} and" for w in words),
    }
    got = licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    spans = {r.doc_id: [(p.label, p.first, p.end) for p in r.places] for r in got.collect()}
    n = len(words)
    assert spans == {1: [("bsd", 3, n + 3)], 2: [("bsd", 0, n + 1)], 3: [("bsd", 0, n - 1)], 4: [], 5: [], 6: []}


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
