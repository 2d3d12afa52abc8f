"""Collocations against a plain count of every phrase. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from gazette.llm import collocations


def expected(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        wanted = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in wanted.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if q[i:j] != q and a >= found[q[i:j]]}
        scored = []
        for phrase, a in wanted.items():
            if phrase not in inside:
                score, k = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def check(spark, rows: list[tuple], least: int = 3, top: int = 30) -> None:
    docs = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, score int").repartition(5)
    got = collocations.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, 5, top)


def test_equals_a_plain_count(spark, monkeypatch):
    draw = random.Random(5)
    words = ["new", "york", "City", "é", "É", "of", "the", "the", "the", "a b", "x\x1fy", "zoë"]
    phrases = ["new york city council", "de facto", "the the the", "a b a b a b a", "one. two", "ice\tcream , van"]
    make = lambda: draw.choice([" ", "  ", "\t"]).join(draw.choice([draw.choice(words), draw.choice(phrases)]) + draw.choice(["", "", ".", ",\n", "!?"]) for _ in range(draw.randint(0, 60)))
    rows = [(make(), draw.choice(["en", "en", "fr", None, "und"])) for _ in range(80)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("only", "de"), rows[0], rows[0]]
    check(spark, rows)
    monkeypatch.setattr(collocations, "HOT_SHARE", 10**9)  # every word is split
    check(spark, rows, least=2, top=7)


def test_portions_and_empty_tables(spark):
    text = b"One two, three. four"
    batch = collocations.pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, b"five"]})
    (_, ids, words, _), = collocations._portions(iter([batch]))
    assert [words[i].as_py() for i in ids] == [b"one", b"two", b"\xff", b"three", b"\xff", b"four", b"\xff", b"five", b"\xff"]
    check(spark, [])
    check(spark, [(None, None)])
