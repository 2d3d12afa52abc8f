"""Counts of hashed keys over a whole corpus, readable from every task.

Tasks count their own keys and send them, sorted and summed, to equal ranges of the hash. Each
range becomes one table: exact counts, or a log-frequency Bloom filter. Tables are bundled into
broadcast segments of bounded size, and a reader holds one segment at a time, so more data
means more segments and never a larger one.

In the filter a count is rounded down to a power of two and entered once per power. Readers
probe level after level until a key is missing: frequent keys take a few probes more, and rare
ones almost no room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.common import free_worker_memory
from gazette.llm.hashing import mix

SLICE_CHARS = 32_000_000  # text behind one table
SEGMENT_BYTES = 48_000_000
BITS_PER_KEY = 12
PROBES = 4
_HELD_KEYS = 1_000_000
_SALT = 0x9E3779B97F4A7C15
_COARSE = ~np.uint64(0xFFFF)  # a filter errs more often than 48 bits of a hash

#: Kinds of tables: exact counts, the same with the least mark of each key, or a filter.
EXACT, MARKED, BLOOM = "exact", "marked", "bloom"


def slices(keys: np.ndarray, n: int) -> np.ndarray:
    """Limits between the n equal hash ranges within sorted keys."""
    cuts = [(i << 64) // n for i in range(1, n)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(cuts, np.uint64)), [len(keys)]]).astype(np.int64)


def _slots(keys: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    keys = keys & _COARSE
    salt = np.uint64((level * PROBES + probe + 1) * _SALT % (1 << 64))
    return mix(keys + salt) % np.uint64(bits)


def bloom(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Filter bits for keys with their counts; always room for every key."""
    levels = np.log2(counts).astype(np.int64) + 1
    bits = max(64, int(levels.sum()) * BITS_PER_KEY // 8 * 8)
    table = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        there = keys[levels >= level]
        for probe in range(PROBES):
            table[_slots(there, level, probe, bits)] = True
    return np.packbits(table)


def probe_counts(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Estimated counts: the middle of the highest level whose keys are all present, or 0."""
    bits, out = len(table) * 8, np.zeros(len(keys))
    left, level = np.arange(len(keys)), 1
    while len(left):
        for probe in range(PROBES):
            slot = _slots(keys[left], level, probe, bits)
            left = left[(table[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 == 1]
        out[left] = 2.0 ** (level - 1) if level == 1 else 1.5 * 2.0 ** (level - 1) - 0.5
        level += 1
    return out


def _packed(keys: np.ndarray, kind: str) -> bytes:
    return keys.tobytes() if kind != BLOOM else keys.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    if kind != BLOOM:
        return np.frombuffer(data, np.uint64)
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _send(docs: DataFrame, build: Callable, kinds: dict[int, str], n: int) -> DataFrame:
    """Sorted keys and counts of each task, cut to n hash ranges."""

    def emit(held: dict[int, list]) -> Iterator[pd.DataFrame]:
        while held:
            kind, parts = held.popitem()
            keys, counts, marks = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            parts.clear()  # tasks hold one kind's arrays at a time
            cuts = slices(keys, n)
            rows = [
                (kind, i, _packed(keys[a:b], kinds[kind]), counts[a:b].astype("<u4").tobytes(), marks[a:b].astype("<u4").tobytes())
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                if b > a
            ]
            del keys, counts, marks
            yield pd.DataFrame(rows, columns=["kind", "slice", "keys", "counts", "marks"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker_memory()
        keys_of, held, size = build(), {}, 0
        for batch in batches:
            for kind, keys in keys_of(batch).items():
                keys, marks = keys if isinstance(keys, tuple) else (keys, np.zeros(len(keys), np.int64))
                held.setdefault(kind, []).append(summed(keys, np.ones(len(keys), np.int64), marks))
                size += len(keys)
            if size > _HELD_KEYS:
                yield from emit(held)
                size = 0
        yield from emit(held)
        free_worker_memory()

    return docs.mapInPandas(run, "kind int, slice int, keys binary, counts binary, marks binary")


def summed(keys: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts and the least of its marks."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if not len(first):
        return keys, counts, marks
    return keys[first], np.add.reduceat(counts[order], first), np.minimum.reduceat(marks[order], first)


class CountTables:
    """Counts of the keys that ``build()``'s function finds in batches of rows, by kind of key.

    The function returns keys, or keys with a mark below 2**32 for each; ``build`` runs once
    per task.

    ``kinds`` gives the kind of table for each; keys counted fewer than ``least`` times are
    left out. ``total`` and ``distinct`` hold the sums over all keys of each kind.
    """

    def __init__(self, docs: DataFrame, build: Callable, kinds: dict[int, str], least: int = 1):
        chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        self.slices = n = max(1, -(-chars // SLICE_CHARS))
        self.kinds = kinds

        def merge(group: pd.DataFrame) -> pd.DataFrame:
            kind = int(group["kind"].iloc[0])
            keys = np.concatenate([_unpacked(k, kinds[kind]) for k in group["keys"]])
            counts, marks = (np.concatenate([np.frombuffer(c, "<u4") for c in group[name]]).astype(np.int64) for name in ("counts", "marks"))
            keys, counts, marks = summed(keys, counts, marks)
            total, distinct = counts.sum(), len(keys)
            keys, counts, marks = (x[counts >= least] for x in (keys, counts, marks))
            if kinds[kind] == BLOOM:
                data = bloom(keys, counts).tobytes()
            else:
                data = keys.tobytes() + counts.tobytes() + (marks.tobytes() if kinds[kind] == MARKED else b"")
            return pd.DataFrame({"kind": [kind], "slice": group["slice"].iloc[:1].to_numpy(), "total": [total], "distinct": [distinct], "data": [data]})

        merged = _send(docs, build, kinds, n).groupBy("kind", "slice").applyInPandas(merge, "kind int, slice int, total long, distinct long, data binary")
        self.total, self.distinct = dict.fromkeys(kinds, 0), dict.fromkeys(kinds, 0)

        def tables() -> Iterator[tuple[int, int, bytes]]:
            for row in merged.toLocalIterator():  # one partition's tables at a time
                self.total[row["kind"]] += row["total"]
                self.distinct[row["kind"]] += row["distinct"]
                yield row["kind"], row["slice"], bytes(row["data"])

        self.segments = broadcast_segments(docs, tables())

    def reader(self) -> Callable[[dict[int, np.ndarray]], dict[int, np.ndarray]]:
        """A function for tasks: counts of sorted distinct keys by kind."""
        segments, n, kinds = self.segments, self.slices, self.kinds
        return lambda wanted: look_up(segments, n, kinds, wanted)


def broadcast_segments(docs: DataFrame, tables: Iterator[tuple]) -> list[Broadcast]:
    """Broadcast tables (tuples that end with their bytes) in bundles of at most SEGMENT_BYTES."""
    context, segments, held, size = docs.sparkSession.sparkContext, [], [], 0
    for table in tables:
        if held and size + len(table[-1]) > SEGMENT_BYTES:
            segments.append(context.broadcast(held))
            held, size = [], 0
        held.append(table)
        size += len(table[-1])
    return [*segments, context.broadcast(held)] if held else segments


def load_segment(segment: Broadcast) -> list:
    """A segment's slices, without the worker keeping the segment afterwards."""
    held = segment.value
    vars(segment).pop("_value", None)
    return held


def look_up(segments: list[Broadcast], n: int, kinds: dict[int, str], wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Counts of sorted distinct keys by kind; each segment is loaded once and let go.

    For marked kinds the result is a pair of counts and marks.
    """
    cuts = {kind: slices(keys, n) for kind, keys in wanted.items()}
    found = {kind: np.zeros((2, len(keys))) for kind, keys in wanted.items()}
    for segment in segments:
        for kind, at, data in load_segment(segment):
            a, b = cuts[kind][at], cuts[kind][at + 1]
            keys = wanted[kind][a:b]
            if kinds[kind] == BLOOM:
                found[kind][0, a:b] = probe_counts(np.frombuffer(data, np.uint8), keys)
                continue
            columns = np.frombuffer(data, np.int64).reshape(3 if kinds[kind] == MARKED else 2, -1)
            known = columns[0].view(np.uint64)
            if len(known):
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found[kind][: len(columns) - 1, a:b] = np.where(known[place] == keys, columns[1:, place], 0)
    return {kind: tuple(rows) if kinds[kind] == MARKED else rows[0] for kind, rows in found.items()}
