"""BPE encoding by speculation: propose greedily, verify pairs, merge only what fails.

A word's greedy longest-match tokens are its BPE encoding exactly when no merge rule would
ever have joined symbols across a boundary between two of them. That is a property of
adjacent tokens alone, so it is checked for all new pairs of a batch at once in numpy and
remembered. Only words with a failing pair run through the merge rules one by one.

Texts are encoded in the tasks that read them, without a shuffle. Tokenizer files are read
on the driver and travel to executors as text of a few megabytes.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gazette.llm.common import free_worker_memory, map_rows, prepare, texts, worker_cache
from gazette.llm.pretokens import BYTE_SYMBOLS, LATIN, chunks, special_pattern, word_pattern

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_CHUNKS = 800_000
_NEVER = np.iinfo(np.int64).max

DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Contents of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PairRules:
    """Which adjacent tokens BPE leaves apart, from the merge rules alone."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocab.values()) + 1
        left, right, born = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            whole = vocab[a + b]
            self.rank.setdefault((vocab[a], vocab[b]), (rank, whole))
            if born[whole] < 0:
                left[whole], right[whole], born[whole] = vocab[a], vocab[b], rank
        self._size, self._born = size, born
        pairs = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], _NEVER)
        self._ranks = np.append(np.array([r for r, _ in self.rank.values()], np.int64)[order], _NEVER)
        self._last, self._last_until = self._edge(right)
        self._first, self._first_until = self._edge(left)
        self._known: dict[int, bool] = {}
        # A token that its own text does not encode to must never be proposed.
        made = np.flatnonzero(born >= 0)
        clean = np.ones(size, bool)
        clean[made] = ~self._joined(left[made], right[made], born[made])
        for token in made[np.argsort(born[made])]:
            clean[token] &= clean[left[token]] and clean[right[token]]
        self.proposable = clean

    def _edge(self, child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token, the symbols that once stood at one edge, and the rank that used each up."""
        level, until = np.arange(self._size), np.full(self._size, _NEVER)
        levels, untils = [], []
        while (level >= 0).any():
            levels.append(level)
            untils.append(until)
            until = np.where(level >= 0, self._born[level], -1)
            level = np.where(level >= 0, child[level], -1)
        return np.stack(levels, 1), np.stack(untils, 1)

    def _joined(self, a: np.ndarray, b: np.ndarray, end: np.ndarray | None = None) -> np.ndarray:
        """Whether some rule joins symbols across the boundary before both tokens are complete.

        ``end`` names the rank that joins the two complete tokens, if one is meant to.
        """
        joined = np.zeros(len(a), bool)
        for i in range(self._last.shape[1]):
            x, x_until = self._last[a, i], self._last_until[a, i]
            for j in range(self._first.shape[1]):
                y, y_until = self._first[b, j], self._first_until[b, j]
                at = np.flatnonzero((x >= 0) & (y >= 0))
                if not len(at):
                    continue
                key = x[at] * self._size + y[at]
                found = np.searchsorted(self._pairs, key)
                rank = np.where(self._pairs[found] == key, self._ranks[found], _NEVER)
                x_end, y_end = x_until[at], y_until[at]
                if end is not None:
                    x_end, y_end = np.minimum(x_end, end[at]), np.minimum(y_end, end[at] - (i == j == 0))
                together = np.maximum(self._born[x[at]], self._born[y[at]]) < np.minimum(x_end, y_end)
                # On equal ranks the leftmost pair goes first: x's own merge is left of this one, y's is right.
                joined[at] |= together & (rank < x_end) & (rank <= y_end) & (rank < _NEVER)
        return joined

    def apart(self, pairs: Iterable[tuple[int, int]]) -> dict[int, bool]:
        """Verdict for each pair by ``a * size + b``; new pairs are checked together."""
        keys = {a * self._size + b for a, b in pairs}
        new = np.array([k for k in keys if k not in self._known], np.int64)
        if len(new):
            if len(self._known) > 2_000_000:
                self._known.clear()
                new = np.array(list(keys), np.int64)
            good = ~self._joined(new // self._size, new % self._size)
            self._known.update(zip(new.tolist(), good.tolist(), strict=True))
        return self._known

    def fits(self, tokens: list[int], known: dict[int, bool]) -> bool:
        """Whether all adjacent tokens stay apart."""
        return all(known[a * self._size + b] for a, b in zip(tokens, tokens[1:], strict=False))


class SpeculativeBpe:
    """Encodes and decodes as the tokenizers library does with the same file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        self._rules = PairRules(self.vocab, [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = special_pattern(list(self.special))
        self.token = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self._split = word_pattern(spec)
        self._library = Tokenizer.from_str(file_text)
        self._symbols = [chr(c) for c in BYTE_SYMBOLS]
        ok = self._rules.proposable
        self._inner = {t: i for t, i in self.vocab.items() if ok[i]}
        self._longest = max(map(len, self.vocab))
        self._reach: dict[str, int] = {}  # longest token inside a word that starts with two given symbols
        for t in self._inner:
            if not (self._end and t.endswith(self._end)):
                self._reach[t[:2]] = max(self._reach.get(t[:2], 1), len(t))
        # Chunks seen so far, with their ids and tokens as text; special tokens stand for themselves.
        self._ids = {c: str(i) for c, i in self.special.items()}
        self._tokens = {c: c for c in self.special}
        self._words: dict[str, list[int]] = {}

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk, each as a string of byte symbols."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if LATIN.fullmatch(chunk):
            table = self._symbols
            return ["".join([table[b] for b in w.encode()]) for w in self._split.findall(chunk.lower())]
        text = self._library.normalizer.normalize_str(chunk)
        return [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _propose(self, word: str) -> list[int]:
        out, i, n, known, end = [], 0, len(word), self._inner, self._end
        while i < n:
            token = known.get(word[i:] + end) if n - i <= self._longest else None
            if token is not None:
                out.append(token)
                break
            for j in range(min(n - 1, i + self._reach.get(word[i : i + 2], 1)), i, -1):
                token = known.get(word[i:j])
                if token is not None:
                    break
            out.append(token)
            i = j
        return out

    def _merge(self, word: str) -> list[int]:
        """The merge rules applied one by one, lowest rank first and leftmost on ties."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self._end]]
        rank = self._rules.rank
        if len(ids) <= 40:  # a plain search for the lowest rank is quicker than a heap
            never = (_NEVER, -1)
            ranks = [rank.get(p, never) for p in zip(ids, ids[1:], strict=False)]
            while ranks and (least := min(ranks)) is not never:
                i = ranks.index(least)
                ids[i : i + 2] = [least[1]]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank.get((ids[i - 1], ids[i]), never)
                if i < len(ranks):
                    ranks[i] = rank.get((ids[i], ids[i + 1]), never)
            return ids
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(rank[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in rank]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j < 0 or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = rank[pair][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (ids[k], ids[after[k]])) in rank:
                    heapq.heappush(heap, (rank[p][0], k, p))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word of byte symbols."""
        proposed = [self._propose(w) for w in words]
        known = self._rules.apart(p for tokens in proposed for p in zip(tokens, tokens[1:], strict=False))
        return [t if self._rules.fits(t, known) else self._merge(w) for w, t in zip(words, proposed, strict=True)]

    def _learn(self, new: list[str]) -> None:
        """Encode unseen chunks together and remember their ids and tokens as text."""
        split = [self.words(c) for c in new]
        ids = self._words
        if len(ids) > CACHED_CHUNKS:
            ids.clear()
        each = [w for w in {w for words in split for w in words} if w not in ids]
        ids.update(zip(each, self.encode_words(each), strict=True))
        token = self.token.__getitem__
        for chunk, words in zip(new, split, strict=True):
            tokens = ids[words[0]] if len(words) == 1 else [t for w in words for t in ids[w]]
            self._ids[chunk] = " ".join(map(str, tokens))
            self._tokens[chunk] = " ".join(map(token, tokens))

    def encode_texts(self, batch: list[str]) -> list[tuple[int, str, str]]:
        """Per text: its number of ids, the ids joined by spaces, and the decoded text."""
        split = [chunks(t, self._special_pattern) for t in batch]
        wanted = set().union(*split)
        new = wanted - self._ids.keys()
        if len(self._ids) + len(new) > CACHED_CHUNKS:
            self._ids, self._tokens = {c: str(i) for c, i in self.special.items()}, {c: c for c in self.special}
            new = wanted - self._ids.keys()
        self._learn(list(new))
        out = []
        for parts in split:
            ids = " ".join(map(self._ids.__getitem__, parts))
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join(map(self._tokens.__getitem__, parts))))
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without added start or end tokens."""
        return [int(i) for i in self.encode_texts([text])[0][1].split()]

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens of the ids joined by spaces; special tokens are kept."""
        return " ".join([self.token[i] for i in ids if i in self.token])


_LOADED: dict[str, SpeculativeBpe] = worker_cache()


def load(file_text: str) -> SpeculativeBpe:
    """The encoder of a tokenizer file, built once per Python worker."""
    key = hashlib.sha256(file_text.encode()).hexdigest()
    if key not in _LOADED:
        free_worker_memory()
        gc.disable()  # the caches hold millions of small objects and no cycles
        _LOADED[key] = SpeculativeBpe(file_text)
    return _LOADED[key]


def encode_documents(docs: DataFrame, file_text: str) -> DataFrame:
    """Ids of every document: doc_id, ids array<int>.

    A null text counts as empty and has no ids. Rows that repeat give repeated results.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(file_text)

    def build():
        bpe = load(shared.value)

        def apply(batch: pd.DataFrame) -> pd.DataFrame:
            ids = [np.array(r[1].split(), np.int32) for r in bpe.encode_texts(batch["text"].tolist())]
            return pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

        return apply

    return map_rows(texts(docs), build, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, file_text: str) -> DataFrame:
    """Texts of encoded documents: doc_id, text. Null ids give an empty text; unknown ids are skipped."""
    prepare(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(file_text)

    def build():
        bpe = load(shared.value)

        def apply(batch: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"doc_id": batch["doc_id"], "text": [bpe.decode([] if i is None else i) for i in batch["ids"]]})

        return apply

    return map_rows(encoded.select(encoded.doc_id.cast("long").alias("doc_id"), "ids"), build, "doc_id long, text string")


def token_digests(docs: DataFrame, file_text: str) -> DataFrame:
    """Token count and SHA-256 digests of each document's ids and decoded text.

    The digests are taken where the text is encoded, so ids never leave the task. Null and
    empty texts have no tokens and the digest of the empty string.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(file_text)

    def build():
        bpe = load(shared.value)

        def apply(batch: pd.DataFrame) -> pd.DataFrame:
            rows = bpe.encode_texts(batch["text"].tolist())
            digest = lambda i: [hashlib.sha256(r[i].encode()).hexdigest() for r in rows]
            return pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [r[0] for r in rows], "ids_sha256": digest(1), "decoded_sha256": digest(2)})

        return apply

    return map_rows(texts(docs), build, DIGESTS)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_text(tokenizer_dir))
