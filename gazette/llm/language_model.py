"""A bigram language model whose counts live in a log-frequency Bloom filter.

Bigram counts are quantised and spread to tasks as a filter; word counts are kept exactly.
Both come from all training texts. Scoring probes the filter for every distinct bigram of a
group of texts and mixes what it finds with the word frequencies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import prepare, texts
from gazette.llm.frequency import BLOOM, EXACT, CountTables
from gazette.llm.hashing import mix, word_hashes

PRIOR = 8.0  # weight of the word frequencies against a history's own counts
GROUP_CHARS = 6_000_000

_END = np.uint64(1)
_START = np.uint64(2)
_WORD, _PAIR = 0, 1
_FOLLOWS = np.uint64(0x9E3779B97F4A7C15)

SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def tokens(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of the texts in order, the token before each, and where each text starts.

    Every text ends with an end token; its first token follows the start mark.
    """
    words, begins = word_hashes(batch)
    ids = np.insert(words, begins[1:], _END)
    starts = begins + np.arange(len(begins))
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[starts[:-1]] = _START
    return ids, before, starts


def pair_keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it."""
    return mix(before * _FOLLOWS + ids)


def _keys(batch: pd.DataFrame) -> dict[int, np.ndarray]:
    ids, before, _ = tokens(batch["text"].tolist())
    return {_WORD: ids, _PAIR: pair_keys(before, ids)}


def score_texts(batch: list[str], count: Callable[[dict], dict], total: int, distinct: int, n_docs: int) -> dict[str, np.ndarray]:
    """Token numbers and log10 probabilities of each text under both models."""
    ids, before, starts = tokens(batch)
    words, word_at = np.unique(ids, return_inverse=True)
    pairs, pair_first, pair_at = np.unique(pair_keys(before, ids), return_index=True, return_inverse=True)
    counts = count({_WORD: words, _PAIR: pairs})
    word_counts = counts[_WORD]
    share = (word_counts + 0.5) / (total + 0.5 * (distinct + 1))
    # A history's count is its word's count, since something follows every word.
    history = before[pair_first]
    place = np.minimum(np.searchsorted(words, history), len(words) - 1)
    past = np.where(history == _START, n_docs, word_counts[place])
    together = np.minimum(counts[_PAIR], np.minimum(past, word_counts[word_at[pair_first]]))
    chance = (together + PRIOR * share[word_at[pair_first]]) / (past + PRIOR)
    sums = lambda values: np.add.reduceat(values, starts[:-1])
    return {
        "n_tokens": np.diff(starts),
        "n_known": sums((word_counts > 0)[word_at].astype(np.int64)),
        "base_score": sums(np.log10(share)[word_at]),
        "score": sums(np.log10(chance)[pair_at]),
    }


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows.

    ``base_score`` uses word frequencies alone; ``score`` mixes them with what followed the
    word before. Null and empty texts have one token, the end. With no training rows every
    token is equally unknown.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where("NOT held_out")
    tables = CountTables(train, lambda: _keys, {_WORD: EXACT, _PAIR: BLOOM})
    count, total, distinct, n_docs = tables.reader(), tables.total[_WORD], tables.distinct[_WORD], train.count()

    def score(group: pd.DataFrame) -> pd.DataFrame:
        scores = score_texts(group["text"].tolist(), count, total, distinct, n_docs)
        return group[["doc_id", "held_out"]].assign(train_tokens=total, **scores)[[c.split()[0] for c in SCORES.split(", ")]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["text"].str.len().sum()
            if size >= GROUP_CHARS:
                yield score(pd.concat(held, ignore_index=True))
                held, size = [], 0
        if held and sum(map(len, held)):
            yield score(pd.concat(held, ignore_index=True))

    return rows.mapInPandas(run, SCORES)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; a fifth of them, by a hash of the id, is kept out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
