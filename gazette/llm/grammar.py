"""Token ids written as Re-Pair grammars, with random access to single documents.

A shard holds the ids of consecutive documents. Pairs of neighbouring symbols that occur
often are replaced by new symbols, again and again; what is left is the shard's sequence.
The file keeps the rules and how many ids every symbol stands for, so a reader finds a
document's place from running lengths and expands only what covers it.

Shard layout (little endian): magic ``TGR1``; five uint32: first rule symbol, rules, symbols
of the sequence, documents, bytes per symbol; rule pairs; the number of ids of every rule
(uint32); the sequence; ids per document (uint32); document ids (int64).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from gazette.llm.bpe import tokenizer_text
from gazette.llm.common import prepare, texts
from gazette.llm.pretokens import BYTE_SYMBOLS, LATIN, pieces, special_pattern, word_pattern
from gazette.session import job_dir

END_ID = 1
NO_ID = -(1 << 63)  # stands in the files for a missing document id
SHARD_IDS = 1 << 20
LEAST_COUNT = 32
MOST_RULES = 12_000
CACHED_PIECES = 800_000
CHARS_TOGETHER = 4 << 20
SHORT = 64  # ids of a symbol that a reader lists in advance

_MAGIC = b"TGR1"
SHARDS = "part int, shard int, n_ids long, payload binary"


def compress(ids: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols; the i-th is symbol ``first + i``) and the sequence left over.

    Each round takes the most frequent pairs in which no symbol is the left part of one and
    the right part of another. Their occurrences cannot overlap, so all are replaced at once.
    """
    seq, rules, bar = ids.astype(np.uint32), [], None
    while len(seq) > 1 and len(rules) < MOST_RULES:
        # Rare pairs are sifted out by counts of their hashes, which are never below the true ones.
        slot = ((seq[:-1] * np.uint32(0x9E3779B1) + seq[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(15)).astype(np.int64)
        least = max(LEAST_COUNT, (bar or 0) // 4)
        often = np.flatnonzero(np.bincount(slot, minlength=1 << 17)[slot] >= least)
        pairs = (seq[often].astype(np.int64) << 32) | seq[often + 1]
        kinds, counts = np.unique(pairs, return_counts=True)
        bar = least if bar else max(LEAST_COUNT, int(counts.max(initial=0)) // 4)  # the most frequent come first
        order = np.argsort(-counts, kind="stable")
        order = order[counts[order] >= bar][: MOST_RULES - len(rules)]
        side: dict[int, int] = {}
        chosen = []
        for pair in kinds[order].tolist():
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if a != b and side.get(a, 0) == 0 and side.get(b, 1) == 1:
                side[a], side[b] = 0, 1
                chosen.append(pair)
        if not chosen:
            if bar == LEAST_COUNT:
                break
            continue
        table = np.sort(np.array(chosen, np.int64))
        lefts, rights = np.zeros((2, first + len(rules)), bool)
        lefts[table >> 32], rights[table & 0xFFFFFFFF] = True, True
        likely = np.flatnonzero(lefts[seq[often]] & rights[seq[often + 1]])
        found = np.minimum(np.searchsorted(table, pairs[likely]), len(table) - 1)
        hit = table[found] == pairs[likely]
        at = often[likely[hit]]
        seq[at] = first + len(rules) + found[hit]
        seq = np.delete(seq, at + 1)
        rules += table.tolist()
    pairs = np.array(rules, np.int64)
    return np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1), seq


def pack(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, first: int) -> bytes:
    """A shard's bytes."""
    rules, seq = compress(ids, first)
    lengths: list[int] = []
    size: dict[int, int] = {}
    for i, (a, b) in enumerate(rules.tolist()):
        size[first + i] = size.get(a, 1) + size.get(b, 1)
        lengths.append(size[first + i])
    wide = 2 if first + len(rules) <= 1 << 16 else 4
    head = np.array([first, len(rules), len(seq), len(doc_ids), wide], "<u4")
    symbols = f"<u{wide}"
    parts = [head, rules.astype(symbols), np.array(lengths, "<u4"), seq.astype(symbols), counts.astype("<u4"), doc_ids.astype("<i8")]
    return _MAGIC + b"".join(p.tobytes() for p in parts)


class Shard:
    """A shard read back from its bytes."""

    def __init__(self, payload: bytes):
        if payload[:4] != _MAGIC:
            raise ValueError("not a token grammar shard")
        first, n_rules, n_seq, n_docs, wide = (int(x) for x in np.frombuffer(payload, "<u4", 5, 4))
        at = 24

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(payload, kind, n, at)
            at += out.nbytes
            return out

        rules = take(f"<u{wide}", 2 * n_rules).reshape(-1, 2)
        self._lengths = np.concatenate([np.ones(first, np.int64), take("<u4", n_rules)])
        self._seq = take(f"<u{wide}", n_seq).astype(np.int64)
        self.counts, self.doc_ids = take("<u4", n_docs).astype(np.int64), take("<i8", n_docs)
        self._left = np.concatenate([np.arange(first), rules[:, 0]]).astype(np.int64)
        self._right = np.concatenate([np.full(first, -1), rules[:, 1]]).astype(np.int64)
        # The ids of every symbol that stands for few, one after another.
        short: dict[int, list[int]] = {}
        for i in np.flatnonzero(self._lengths[first:] <= SHORT).tolist():
            a, b = rules[i].tolist()
            short[first + i] = short.get(a, [a]) + short.get(b, [b])
        self._ids = np.concatenate([np.arange(first), np.array([i for ids in short.values() for i in ids], np.int64)])
        listed = np.where(self._lengths <= SHORT, self._lengths, 0)
        self._begin = np.cumsum(listed) - listed
        self._ends = np.cumsum(self._lengths[self._seq])
        self.starts = np.cumsum(self.counts) - self.counts

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (long := self._lengths[symbols] > SHORT).any():
            parts = np.stack([np.where(long, self._left[symbols], symbols), np.where(long, self._right[symbols], -1)], 1).ravel()
            symbols = parts[parts >= 0]
        size = self._lengths[symbols]
        before = np.cumsum(size) - size
        return self._ids[np.repeat(self._begin[symbols] - before, size) + np.arange(size.sum())]

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document, expanding only the symbols that cover it."""
        start, stop = self.starts[i], self.starts[i] + self.counts[i]
        if start == stop:
            return np.empty(0, np.int64)
        low, high = np.searchsorted(self._ends, [start, stop - 1], side="right")
        begin = self._ends[low] - self._lengths[self._seq[low]]
        return self._expand(self._seq[low : high + 1])[start - begin : stop - begin]

    def ids(self) -> np.ndarray:
        """All ids of the shard."""
        return self._expand(self._seq)


class _Encoder:
    """The tokenizers library, asked once for each distinct word."""

    def __init__(self, file_text: str):
        self._library = Tokenizer.from_str(file_text)
        self._library.no_truncation()
        self._library.no_padding()
        special = {t.content: i for i, t in self._library.get_added_tokens_decoder().items()}
        self._special = special
        self._pattern = special_pattern(list(special))
        spec = json.loads(file_text)
        self._split = word_pattern(spec)
        self._forget()
        self.size = max(self._library.get_vocab(with_added_tokens=True).values()) + 1
        suffix = spec["model"].get("end_of_word_suffix")
        self._final = np.zeros(self.size, bool)
        self._final[[i for t, i in spec["model"]["vocab"].items() if suffix and t.endswith(suffix)]] = True
        # The merge rules alone, for words that are normalized and split already.
        self._merges = Tokenizer(self._library.model)
        self._merges.pre_tokenizer = CharDelimiterSplit("\n")
        self._symbols = BYTE_SYMBOLS.copy()
        self._symbols[ord("\n")] = ord("\n")

    def _forget(self) -> None:
        """Know the special tokens only. Every known piece has a number, by which its ids are found."""
        self._known = {c: n for n, c in enumerate(self._special)}
        self._ids = np.array(list(self._special.values()), "<u4")
        self._ends = np.arange(len(self._special) + 1)

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        found, stops = pieces(batch, self._pattern, self._split)
        wanted = found.dictionary.to_pylist()
        new = [c for c in wanted if c not in self._known]
        if len(self._known) + len(new) > CACHED_PIECES:
            self._forget()
            new = [c for c in wanted if c not in self._known]
        self._learn(new)
        number = np.fromiter(map(self._known.__getitem__, wanted), np.int64, len(wanted))[found.indices.to_numpy()]
        begin, end = self._ends[number], self._ends[number + 1]
        after = np.concatenate([[0], np.cumsum(end - begin)])
        ids = self._ids[np.repeat(begin - after[:-1], end - begin) + np.arange(after[-1])]
        return np.split(ids, after[stops[:-1]])

    def _learn(self, new: list[str]) -> None:
        """Encode unseen pieces, each distinct word once, and remember their ids."""
        latin = new if LATIN.fullmatch("".join(new)) else [c for c in new if LATIN.fullmatch(c)]
        split = [[w] if w.isalpha() else self._split.findall(w) for w in map(str.lower, latin)]
        ids = self._encode_words(list(set().union(*split)))
        each = [ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for words in split]
        if len(latin) < len(new):  # the library normalizes the others
            others = [c for c in new if not LATIN.fullmatch(c)]
            each += self._each(self._library, others)
            new = latin + others
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(each), "<u4")])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(i) // 4 for i in each], dtype=np.int64)])

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words in lower case.

        They are encoded as one text, which is cheaper, and told apart by the tokens that only
        end a word. Should their number not fit, each is encoded by itself.
        """
        symbols = self._symbols[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self._merges.encode_batch_fast([symbols], add_special_tokens=False)[0].ids, "<u4")
        stops = ((np.flatnonzero(self._final[ids]) + 1) * 4).tolist()
        if len(stops) != len(words):
            return dict(zip(words, self._each(self._merges, symbols.split("\n")), strict=True))
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(words, [0, *stops], stops, strict=False)}

    @staticmethod
    def _each(encoder: Tokenizer, parts: list[str]) -> list[bytes]:
        return [np.array(got.ids, "<u4").tobytes() for got in encoder.encode_batch_fast(parts, add_special_tokens=False)]


_LOADED: dict[str, _Encoder] = {}


def _load(file_text: str) -> _Encoder:
    """The encoder of a tokenizer file, kept with what it has seen for a Python worker's next tasks."""
    if file_text not in _LOADED:
        _LOADED.clear()
        _LOADED[file_text] = _Encoder(file_text)
    return _LOADED[file_text]


def _together(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of several batches at a time, so that pieces they share are looked up once."""
    doc_ids, bodies, size = [], [], 0
    for batch in batches:
        doc_ids += batch["doc_id"].tolist()
        bodies += batch["text"].tolist()
        size += batch["text"].str.len().sum()
        if size >= CHARS_TOGETHER:
            yield doc_ids, bodies
            doc_ids, bodies, size = [], [], 0
    if bodies:
        yield doc_ids, bodies


def write_grammars(docs: DataFrame, path: str, file_text: str, end_id: int = END_ID) -> None:
    """Encode documents and write them to ``path`` as grammar shards in ascending doc_id.

    Every document ends with ``end_id``. Rows are dealt to id ranges and sorted there, so text
    is shuffled once and no task holds more than a shard of about SHARD_IDS ids. The files are
    Parquet, one row per shard: ``part`` and ``shard`` give the order, ``payload`` the bytes.
    Documents without an id come first, dealt by a hash of their text, as there may be many.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(file_text)
    # Rows that share an id are ordered by their text.
    tie = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("tie")
    rows = texts(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), tie, "text")
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text").drop("tie")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        encoder, part, shard = _load(shared.value), TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def flush() -> pd.DataFrame:
            counts = np.array([len(h) for h in held])
            payload = pack(np.array(keys, np.int64), counts, np.concatenate(held), encoder.size)
            return pd.DataFrame({"part": [part], "shard": [shard], "n_ids": [size], "payload": [payload]})

        for doc_ids, bodies in _together(batches):
            for doc_id, ids in zip(doc_ids, encoder.encode(bodies), strict=True):
                keys.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= SHARD_IDS:
                    yield flush()
                    keys, held, size, shard = [], [], 0, shard + 1
        if keys:
            yield flush()

    ordered.mapInPandas(run, SHARDS).write.mode("errorifexists").parquet(path)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's place and content: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. Running totals are taken over one
    row per part, then over the shards within each part.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    by_part = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = by_part.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard")
    places = shards.select("part", "shard", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("shard_start")).join(before, "part")
    placed = shards.join(places.select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("base")), ["part", "shard"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for payload, base in zip(batch["payload"], batch["base"], strict=True):
                shard = Shard(payload)
                ids = shard.ids().astype("<u4")
                sums = [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(shard.starts, shard.counts, strict=True)]
                yield pd.DataFrame({"doc_id": shard.doc_ids, "start": base + shard.starts, "n_tokens": shard.counts, "ids_crc32": sums})

    found = placed.select("payload", "base").mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` as grammar shards, then report what the files hold.

    Documents without an id come first; null texts have only the end id.
    """
    path = job_dir(spark, "token_grammars")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_grammars(docs, path, tokenizer_text(tokenizer_dir))
    return read_positions(spark, path)
