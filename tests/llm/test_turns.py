"""Repaired conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from gazette.llm import turns


def faults_of(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple], faults: list[str]) -> tuple[int, str, str]:
    """Uniform-cost search over whole edit sequences: cost, audit and the repaired text."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in made)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in made)
        if len(made) < 2 * len(rows) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            (_, role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, (*made, (new, text))))


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(11)
    texts, roles = ["Hi.", "Hi.", "Why? ", "cut of", " \t\n", "", "é!", "No.\x1f"], ["system", "user", "user", "assistant", "assistant", "tool", "User", ""]
    rows = {conv: sorted(((draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))), key=lambda r: (r[0] is not None, r)) for conv in range(150)}
    rows[None] = [(1, "system", "Be kind."), (2, "user", "Hello."), (4, "assistant", "Hello!")]
    table = spark.createDataFrame([(conv, *row, 0) for conv, turns in rows.items() for row in turns], "conv_id long, turn long, role string, text string, place int")
    report, repaired = turns.repair_conversations(table.repartition(7))
    digests = {r.conv_id: r.sha256 for r in turns.conversation_digests(repaired).collect()}
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == set(rows)
    for conv, said in rows.items():
        faults, found = faults_of(said), got[conv]
        numbers = {turn for turn, _, _ in said if turn is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:], strict=False))
        cost, audit, text = cheapest(said, faults)
        assert (found.cost, found.audit) == (cost, audit), said
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_long_conversation_and_nulls(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)] + [(2, None, None, None), (2, None, None, None)]
    report, repaired = turns.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in report.collect()}
    assert (got[1].cost, got[1].audit) == (0, "K" * 9000)
    assert (got[2].blank, got[2].gaps, got[2].audit) == (2, 0, "DD")
    assert repaired.count() == 9000


def test_empty_table(spark):
    report, repaired = turns.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.collect() == repaired.collect() == turns.conversation_digests(repaired).collect() == []
