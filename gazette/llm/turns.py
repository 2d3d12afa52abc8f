"""Repair the structure of conversations at the least cost.

A good conversation is an optional system turn, then user and assistant turns in alternation,
ending with an assistant. Each turn is reduced to one letter for its role and its fault, and a
conversation to a signature. Conversations share most endings, so distinct signatures are sorted
from their end and read into an automaton whose nodes are the shared suffixes. The cheapest way
from a node to a good ending is worked out once per node and grammar state, whichever and however
many conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.common import prepare
from gazette.operators.numbering import number_rows

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
PRICE = {KEEP: 0, DELETE: 3, REROLE: 2, INSERT: 2}
TRUNCATED_PRICE = 1  # for leaving a truncated turn in

_ROLES = "suao"  # system, user, assistant and any other, by first letter
_NONE, _TRUNCATED, _DUPLICATE, _BLANK = range(4)
_BLANKS = " \t\n\x0b\x0c\r"
_PIECE = 4096  # turns per piece of a signature

# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after the user or assistant turn that must follow
_ACCEPTS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})


class _Node(NamedTuple):
    """A suffix of signatures: its faults, and by grammar state the least cost and the first edit."""

    role: str
    faults: tuple[int, int, int, int]  # blank, duplicate, truncated, illegal neighbours
    costs: tuple[int, ...]
    edits: tuple[str, ...]


def _settled(options: list[dict[str, int]]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Least costs and edits by state, once inserted turns may come before any option."""
    costs = [min(choice.values(), default=1 << 60) for choice in options]
    for _ in _NEXT:
        costs = [min(cost, PRICE[INSERT] + costs[after]) for cost, after in zip(costs, _NEXT, strict=True)]
    edits = []
    for cost, after, choice in zip(costs, _NEXT, options, strict=True):
        choice = choice | {INSERT: PRICE[INSERT] + costs[after]}
        edits.append(min(edit for edit, price in choice.items() if price == cost))
    return tuple(costs), tuple(edits)


_END = _Node("", (0, 0, 0, 0), *_settled([{"": 0}, {}, {}, {"": 0}]))


def _before(letter: str, rest: _Node) -> _Node:
    """The node for a turn followed by ``rest``."""
    role, fault = _ROLES[(ord(letter) - 65) // 4], (ord(letter) - 65) % 4
    options = []
    for state, accepted in enumerate(_ACCEPTS):
        choice = {DELETE: PRICE[DELETE] + rest.costs[state]}
        if fault in (_NONE, _TRUNCATED):
            extra = TRUNCATED_PRICE if fault == _TRUNCATED else 0
            choice[REROLE] = PRICE[REROLE] + extra + rest.costs[_NEXT[state]]
            if role in accepted:
                choice[KEEP] = PRICE[KEEP] + extra + rest.costs[accepted[role]]
        options.append(choice)
    blank, duplicate, truncated, illegal = rest.faults
    illegal += bool(rest.role) and role + rest.role not in ("su", "ua", "au")
    faults = (blank + (fault == _BLANK), duplicate + (fault == _DUPLICATE), truncated + (fault == _TRUNCATED), illegal)
    return _Node(role, faults, *_settled(options))


def _edits(nodes: list[_Node]) -> tuple[str, list[str]]:
    """The audit of a signature, and what becomes of each of its turns.

    ``nodes`` holds its suffixes from the end. A turn becomes u or a for each turn inserted before
    it, then K (kept), U or A (given that role) or D (deleted); the last also has later insertions.
    """
    audit, turns, made, state, at = [], [], "", _BEGIN, len(nodes) - 1
    while edit := nodes[at].edits[state]:
        audit.append(edit)
        if edit == INSERT:
            state = _NEXT[state]
            made += "ua"[state == _ASSISTANT]
            continue
        if edit == KEEP:
            state = _ACCEPTS[state][nodes[at].role]
        elif edit == REROLE:
            state = _NEXT[state]
        turns.append(made + ("UA"[state == _ASSISTANT] if edit == REROLE else edit))
        made, at = "", at - 1
    if turns:
        turns[-1] += made
    return "".join(audit), turns


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repairs of signatures in the order of their reversed letters.

    The nodes shared with the signature before are still there, so each is built once.
    """
    nodes, known = [_END], ""
    for batch in batches:
        rows = []
        for signature in batch["signature"]:
            backwards = signature[::-1]
            shared = 0
            for a, b in zip(backwards, known, strict=False):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for letter in backwards[shared:]:
                nodes.append(_before(letter, nodes[-1]))
            known = backwards
            rows.append((signature, *nodes[-1].faults, nodes[-1].costs[_BEGIN], *_edits(nodes)))
        yield pd.DataFrame(rows, columns=["signature", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def _joined(pieces: DataFrame, keys: list[str], order: str, text: str) -> DataFrame:
    """The texts of each group in order, as one."""
    listed = F.array_sort(F.collect_list(F.struct(order, text)))
    return pieces.groupBy(*keys).agg(F.min(order).alias(order), F.array_join(F.transform(listed, lambda p: p[text]), "").alias(text))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Structure report per conversation, and the turns of the repaired conversations.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, those without one
    first; turns of equal number by role and text. The first fault of each counts: ``blank``
    (no visible character), ``duplicate`` (role and text occurred before) or ``truncated`` (the
    last visible character is none of ``.!?``). The report has conv_id, gaps (missing numbers),
    the count of each fault, illegal (neighbours whose roles may not follow each other), the
    least cost and ``audit``, the edits in order: K keep, R change the role to user or assistant,
    D delete (blank and duplicate turns must go), I insert an empty turn. Of equally cheap audits
    it is the first in the alphabet.

    The second table has conv_id, place and part (their order), role and text.

    Null roles and texts are empty. Turns without a conv_id form one conversation. Empty tables
    give empty results. Other columns of ``turns`` play no part. A conversation may be of any
    length: its turns are spread over tasks, and only its letters, one per turn, come together.
    """
    prepare(turns.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    rows = number_rows(rows, ["conv_id", "turn", "role", F.substring("text", 1, 100), "digest"], name="place", start=0)
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    seen = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(seen == "", _BLANK).when(F.col("new").isNull(), _DUPLICATE).when(F.substring(seen, -1, 1).isin(".", "!", "?"), _NONE).otherwise(_TRUNCATED)
    role = F.when(F.substring("role", 1, 1).isin(*_ROLES[:3]), F.instr(F.lit(_ROLES), F.substring("role", 1, 1)) - 1).otherwise(3)
    letters = rows.join(first, "place", "left").select("conv_id", "place", F.char(65 + role * 4 + fault).alias("signature"))
    pieces = _joined(letters.withColumn("piece", F.floor(F.col("place") / _PIECE)), ["conv_id", "piece"], "place", "signature")
    signatures = _joined(pieces, ["conv_id"], "place", "signature").checkpoint()
    backwards = F.reverse("signature")
    found = signatures.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards).mapInPandas(
        _repairs, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<string>"
    )
    found = signatures.join(found, "signature").checkpoint()
    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy(F.col("conv_id").alias("known_id"))
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    report = found.join(gaps, F.col("conv_id").eqNullSafe(F.col("known_id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = found.select("place", F.posexplode("edits").alias("at", "edit")).select((F.col("place") + F.col("at")).alias("place"), "edit")
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    empty, old = F.lit(""), F.col("text")
    become = lambda e: (
        F.when(e == "u", turn(F.lit("user"), empty)).when(e == "a", turn(F.lit("assistant"), empty))
        .when(e == "U", turn(F.lit("user"), old)).when(e == "A", turn(F.lit("assistant"), old)).when(e == KEEP, turn(F.col("role"), old))
    )
    repaired = rows.join(edits, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("part", "step"))
    repaired = repaired.where(F.col("step") != DELETE).select("conv_id", "place", "part", become(F.col("step")).alias("turn"))
    return report, repaired.select("conv_id", "place", "part", "turn.role", "turn.text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of place and part: conv_id, sha256.

    Turns pass through the hash one by one, so no conversation is held in memory. A digest of a
    whole text can only be computed in order: one task reads all turns of a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = lambda ids, digests: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield done(ids, digests)
        if state is not None:
            yield done([current], [state.hexdigest()])

    prepare(turns.sparkSession)
    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").mapInArrow(run, "conv_id bigint, sha256 string")
