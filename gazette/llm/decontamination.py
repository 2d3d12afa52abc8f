"""Find benchmark passages in documents by q-gram counts in diagonal bands, then alignment.

A passage that occurs with at most k edits shares at least m + 1 - q - k*q of its m + 1 - q
q-grams with the document, and their offsets against the passage differ by at most k. Counting
shared q-grams in overlapping bands of offsets therefore finds every such occurrence; what
reaches the count is aligned within its band, which gives the edits and the exact span.

Passages of under 32 bytes would occur by chance if edits were allowed, so those are found only
word for word, where no word runs on past either end.

Texts are compared as UTF-8 bytes with A-Z in lower case and all ASCII white space alike.
Passages are sent to the documents in blocks of bounded size, so documents are not shuffled
and any number of passages can be searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import map_rows, prepare, texts
from gazette.llm.hashing import BYTE_CODES, mix, window_hashes

EDITS = 0.1  # edits allowed per byte of the passage
GRAM = 8
LEAST_BYTES = 32  # shorter passages must occur word for word
BLOCK_BYTES = 2_000_000
GAP = 255  # stands between texts, as UTF-8 never has it
_TABLE_BITS = 22
_TOGETHER = 256  # candidates aligned at once

HITS = "doc_id long, item_id long, start long, end long, edits int"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32

# First bytes of characters that form words between spaces; ideographs and kana stand alone.
_WORD = np.zeros(256, bool)
_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789_", *range(0xC3, 0xE2)]] = True


def fold(text: str) -> np.ndarray:
    """The bytes that are compared."""
    return _FOLD[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


class PassageIndex:
    """The q-grams of a block of passages, with where they stand."""

    def __init__(self, item_ids: list[int], passages: list[str], edits: float = EDITS):
        folded = [(i, fold(p)) for i, p in zip(item_ids, passages, strict=True)]
        self._short: dict[int, dict[bytes, list[int]]] = {}  # by size
        for item_id, passage in folded:
            body = passage.tobytes().strip()
            if len(passage) < LEAST_BYTES and (_WORD[passage] | (passage > 127)).any():
                self._short.setdefault(len(body), {}).setdefault(body, []).append(item_id)
        folded = [(i, p) for i, p in folded if len(p) >= LEAST_BYTES]
        self.item_ids = np.array([i for i, _ in folded], np.int64)
        self.passages = [p for _, p in folded]
        self.sizes = np.array([len(p) for _, p in folded], np.int64)
        self.budget = (self.sizes * edits).astype(np.int64)
        self.least = np.maximum(1, self.sizes + 1 - GRAM * (self.budget + 1))
        grams = [mix(window_hashes(BYTE_CODES[p], GRAM)) for p in self.passages]
        keys = np.concatenate([*grams, np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams] + [np.empty(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self._item, self._at = item[order], at[order]
        self._keys, self._first, self._count = np.unique(keys[order], return_index=True, return_counts=True)
        self._present = np.zeros(1 << _TABLE_BITS, bool)
        self._present[self._keys >> np.uint64(64 - _TABLE_BITS)] = True

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and bands of offsets in which enough q-grams are shared with the data."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(data) < GRAM or not len(self._keys):
            return none
        grams = mix(window_hashes(BYTE_CODES[data], GRAM))
        where = np.flatnonzero(self._present[grams >> np.uint64(64 - _TABLE_BITS)])
        found = np.minimum(np.searchsorted(self._keys, grams[where]), len(self._keys) - 1)
        same = self._keys[found] == grams[where]
        where, found = where[same], found[same]
        counts = self._count[found]
        posting = np.repeat(self._first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self._item[posting]
        offset = np.repeat(where, counts) - self._at[posting] + self.sizes[item]  # never negative
        width = self.budget[item] + 1
        band = offset // width
        # Bands are two widths long and start every width, so each offset lies in two of them.
        keys = np.concatenate([(item << 40) | band, (item << 40) | np.maximum(band - 1, 0)])
        least = np.concatenate([self.least[item]] * 2)
        # Most bands hold few q-grams. Counts of band hashes are never too low, so they sift those out.
        bits = len(keys).bit_length() + 2
        slot = (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)
        keys = keys[np.bincount(slot, minlength=1)[slot] >= least]
        keys, shared = np.unique(keys, return_counts=True)
        item = keys >> 40
        enough = shared >= self.least[item]
        return item[enough], (keys & ((1 << 40) - 1))[enough]

    def align(self, data: np.ndarray, item: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Best alignment of each candidate within its band: start, end and edits.

        All candidates advance together, one passage byte at a time. A cell holds the edits
        in its high bits and where the alignment began in its low ones.
        """
        width, sizes = self.budget[item] + 1, self.sizes[item]
        low = band * width - sizes - self.budget[item]  # room for drift to either side
        span = int((2 * width + 2 * self.budget[item]).max()) + 1
        one, far = np.int64(1) << 40, np.int64(1) << 60
        column = np.arange(span)
        begin = low[:, None] + column
        outside = (begin < 0) | (begin > len(data))
        cells = np.where(outside, far, begin)
        best = np.full(len(item), far)
        end = np.zeros(len(item), np.int64)
        longest = int(sizes.max())
        passages = np.zeros((len(item), longest), np.int16)
        for row, i in enumerate(item):
            passages[row, : sizes[row]] = self.passages[i]
        # Bytes between texts belong to no occurrence; else one could begin before its text.
        padded = np.concatenate([np.where(data == GAP, -1, data.astype(np.int16)), [-1]])
        for i in range(longest + 1):
            done = np.flatnonzero(sizes == i)
            if len(done):
                at = cells[done].argmin(1)
                best[done], end[done] = cells[done, at], low[done] + i + at
            if i == longest:
                break
            here = begin + i
            inside = (here >= 0) & (here < len(data))
            byte = padded[np.where(inside, here, -1)]
            step = np.where(byte >= 0, cells + (byte != passages[:, i, None]) * one, far)
            skip = np.concatenate([cells[:, 1:], np.full((len(item), 1), far)], 1) + one
            cells = np.minimum(step, skip)
            cells = np.minimum.accumulate(cells - column * one, 1) + column * one
        start = best & (one - 1)
        return np.stack([start, end, np.minimum(best >> 40, 1 << 30)], 1)

    def find_short(self, data: np.ndarray) -> np.ndarray:
        """Occurrences of short passages: item_id, start, end and no edits."""
        rows: list[tuple[int, int, int, int]] = []
        if self._short and len(data):
            first = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))
            word = _WORD[data[first]]
            edge = np.concatenate([[True], ~(word[1:] & word[:-1]), [True]])
            for size, bodies in self._short.items():
                if size > len(data):
                    continue
                hashes = window_hashes(BYTE_CODES[data], size)
                keys = np.concatenate([window_hashes(BYTE_CODES[np.frombuffer(b, np.uint8)], size) for b in bodies])
                at = np.flatnonzero(edge[: len(hashes)] & edge[size:])
                for start in at[np.isin(hashes[at], keys)].tolist():
                    rows += [(i, start, start + size, 0) for i in bodies.get(data[start : start + size].tobytes(), [])]
        return np.array(rows, np.int64).reshape(-1, 4)

    def find(self, batch: list[str]) -> np.ndarray:
        """Occurrences in texts: number of the text, item_id, start, end (bytes) and edits.

        The texts are searched as one, kept apart by more foreign bytes than edits are allowed.
        """
        gap = np.full(int(self.budget.max(initial=0)) + 1, GAP, np.uint8)
        folded = [part for text in batch for part in (fold(text), gap)]
        data = np.concatenate([*folded, np.empty(0, np.uint8)])
        starts = np.cumsum([0] + [len(a) + len(gap) for a in folded[::2]])
        item, band = self.candidates(data)
        hits = [self.find_short(data)]
        for i in range(0, len(item), _TOGETHER):
            some = item[i : i + _TOGETHER]
            got = self.align(data, some, band[i : i + _TOGETHER])
            good = got[:, 2] <= self.budget[some]
            hits.append(np.concatenate([self.item_ids[some][good, None], got[good]], 1))
        found = np.concatenate(hits)
        found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
        # Neighbouring bands report the same place; the alignment with the fewest edits stays.
        same = (found[1:, 0] == found[:-1, 0]) & (found[1:, 1] < found[:-1, 2])
        place = np.cumsum(np.concatenate([[True], ~same]))[: len(found)]
        found = found[np.lexsort((found[:, 3], place))]
        found = found[np.unique(np.sort(place), return_index=True)[1]]
        text = np.searchsorted(starts, found[:, 1], side="right") - 1
        found[:, 1:3] -= starts[text, None]
        return np.concatenate([text[:, None], found], 1)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The distinct passages in blocks of bounded size, one partition on the driver at a time."""
    ids, passages, size = [], [], 0
    rows = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    for item_id, text in rows.toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES:
            yield ids, passages
            ids, passages, size = [], [], 0
        ids.append(-1 if item_id is None else item_id)
        passages.append(text)
        size += len(text)
    yield ids, passages


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark passage in a document: doc_id, item_id, start, end, edits.

    ``start`` and ``end`` are byte offsets. Null texts hold nothing; passages without an id
    count as item -1. Passages without a letter or digit, and an empty benchmark, find nothing.
    """
    spark = docs.sparkSession
    prepare(spark)
    found = None
    for ids, passages in _blocks(benchmark):
        shared = spark.sparkContext.broadcast((ids, passages))

        def build(shared=shared):
            index = PassageIndex(*shared.value)

            def apply(batch: pd.DataFrame) -> pd.DataFrame:
                hits = index.find(batch["text"].tolist())
                out = pd.DataFrame(hits[:, 1:], columns=["item_id", "start", "end", "edits"])
                out.insert(0, "doc_id", batch["doc_id"].to_numpy()[hits[:, 0]])
                return out

            return apply

        part = map_rows(texts(docs), build, HITS)
        found = part if found is None else found.unionAll(part)
    return found


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
