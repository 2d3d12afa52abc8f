"""Near-duplicate documents: an exact Jaccard join of word shingles by T-occurrence search.

Two documents link when their sets of five-word shingles have a similarity of at least 3/4.

1. Shingles are counted over the corpus, to know which occur in several texts.
2. Of each set, the quarter that is rarest must hold a shingle of any linked set. Sets that
   share such a shingle fall into one family; others can have no link.
3. A family's most typical set is compared with all members. Those that link to it form one
   component already, which keeps large groups of copies linear.
4. The other members search the whole family: a set needs T shared shingles, so short
   inverted lists are merged first, and only what they leave possible is probed in the long
   ones (DivideSkip). Large families are spread over shards, and every search visits them all.

Equal sets are one set throughout; documents only return in the final join. Sets are known by
a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import free_worker_memory, prepare, texts
from gazette.llm.components import components
from gazette.llm.frequency import BLOOM, CountTables
from gazette.llm.hashing import mix, window_hashes, word_hashes
from gazette.session import job_dir

WORDS = 5
SHARD_SETS = 20_000
GROUP_CHARS = 4_000_000

_SETS = "doc_id long, set_id long, n_shingles long, own long, rare array<long>, shingles binary"
_LINKS = "a long, b long"


def shingle_sets(batch: list[str]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words has one shingle."""
    words, begins = word_hashes(batch)
    cut = [words[a:b] for a, b in zip(begins, begins[1:], strict=False)]
    return [np.unique(mix(window_hashes(w, min(WORDS, len(w))))) if len(w) else w for w in cut]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def needed(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Shingles that sets of these sizes must share: 100 * both >= 75 * (a + b - both)."""
    return -(-3 * (a + b) // 7)


def _counted() -> Callable[[pd.DataFrame], dict[int, np.ndarray]]:
    """Keys of a task's sets, each distinct set once."""
    seen: set[int] = set()

    def keys_of(batch: pd.DataFrame) -> dict[int, np.ndarray]:
        new = []
        for shingles in shingle_sets(batch["text"].tolist()):
            if len(shingles) and (key := _set_id(shingles)) not in seen:
                seen.add(key)
                new.append(shingles)
        return {0: np.concatenate([*new, np.empty(0, np.uint64)])}

    return keys_of


def _describe(docs: DataFrame, tables: CountTables) -> DataFrame:
    """Every document's set, and for sets that may have links, their rare shared shingles.

    ``own`` counts shingles found in no other text. The shingles themselves are kept only
    where ``rare`` is not empty, and once per task for equal sets.
    """
    count = tables.reader()

    def describe(group: pd.DataFrame, seen: set[int]) -> pd.DataFrame:
        sets = shingle_sets(group["text"].tolist())
        keys, where = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True)
        often = count({0: keys})[0][where]
        rows, at = [], 0
        for doc_id, shingles in zip(group["doc_id"], sets, strict=True):
            n, counts = len(shingles), often[at : at + len(shingles)]
            at += n
            rare, key, kept = np.empty(0, np.uint64), _set_id(shingles) if n else None, None
            if n:
                first = np.lexsort((shingles, counts))[: n - -(-3 * n // 4) + 1]
                rare = shingles[first[counts[first] > 0]]
                if len(rare) and key not in seen:
                    seen.add(key)
                    kept = shingles.tobytes()
                elif len(rare):
                    rare = rare[:0]
            rows.append((doc_id, key, n, int((counts == 0).sum()), rare.view(np.int64), kept))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _SETS.split(", ")]).astype({"set_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker_memory()
        held, size, seen = [], 0, set()
        for batch in batches:
            held.append(batch)
            size += batch["text"].str.len().sum()
            if size >= GROUP_CHARS:
                yield describe(pd.concat(held, ignore_index=True), seen)
                held, size = [], 0
        if held and sum(map(len, held)):
            yield describe(pd.concat(held, ignore_index=True), seen)

    return docs.mapInPandas(run, _SETS)


def _families(sets: DataFrame) -> DataFrame:
    """set_id and family of the sets that share a rare shingle with another."""
    holders = sets.select("set_id", F.explode("rare").alias("shingle"))
    first = holders.groupBy("shingle").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first <> last")
    edges = holders.join(first, "shingle").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def _typical(members: DataFrame) -> DataFrame:
    """Each member with ``near``: whether it links to its family's most typical set."""
    best = members.groupBy("family").agg(F.min(F.struct("own", "set_id")).alias("best")).select(F.col("best.set_id").alias("set_id"))
    hubs = members.join(best, "set_id").select("family", F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for mine, other in zip(batch["shingles"], batch["hub_shingles"], strict=True):
                a, b = np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64)
                near.append(len(np.intersect1d(a, b, assume_unique=True)) >= needed(len(a), len(b)))
            yield batch[["set_id", "family", "size", "hub", "shingles"]].assign(near=near)

    pairs = members.join(hubs, "family").select("set_id", "family", "size", "hub", "shingles", "hub_shingles")
    return pairs.mapInPandas(run, "set_id long, family long, size long, hub long, shingles binary, near boolean")


class ShingleIndex:
    """Inverted lists of a shard's sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate([*sets, np.empty(0, np.uint64)])
        self._shingles, where = np.unique(every, return_inverse=True)
        # One ascending array of (list, set) holds all lists and can be searched as a whole.
        self._lists = np.sort(where.astype(np.int64) * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self._starts = np.searchsorted(self._lists, np.arange(len(self._shingles) + 1) * len(sets))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Numbers of the sets that link to the query."""
        n, least = len(self.sizes), -(-3 * len(query) // 4)  # no linked set shares fewer
        at = np.searchsorted(self._shingles, query)
        at = at[(at < len(self._shingles))]
        at = at[np.isin(self._shingles[at], query, assume_unique=False)] if len(at) else at
        at = np.unique(at)
        if len(at) < least:
            return np.empty(0, np.int64)
        length = self._starts[at + 1] - self._starts[at]
        at = at[np.argsort(length, kind="stable")]
        # All but the longest lists are merged; those left out can add one to a count each.
        long = min(least - 1, len(at) - 1)
        short, probed = at[: len(at) - long], at[len(at) - long :]
        counts = self._starts[short + 1] - self._starts[short]
        place = np.repeat(self._starts[short] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found, shared = np.unique(self._lists[place] % n, return_counts=True)
        possible = shared + long >= needed(len(query), self.sizes[found])
        found, shared = found[possible], shared[possible]
        if len(found) and long:
            keys = probed[:, None] * n + found
            there = np.minimum(np.searchsorted(self._lists, keys), len(self._lists) - 1)
            shared = shared + (self._lists[there] == keys).sum(0)
        return found[shared >= needed(len(query), self.sizes[found])]


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Links of a shard's searches, as few as connect all that is linked."""
    index = group[~group["query"]].reset_index(drop=True)
    sets = ShingleIndex([np.frombuffer(s, np.uint64) for s in index["shingles"]])
    label, ids = index["label"].to_numpy().copy(), index["label"].to_numpy()
    links = []
    for set_id, shingles in group.loc[group["query"], ["set_id", "shingles"]].itertuples(index=False):
        hits = sets.search(np.frombuffer(shingles, np.uint64))
        if len(hits):
            joined, first = np.unique(label[hits], return_index=True)
            links += [(set_id, ids[hits[i]]) for i in first]
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (least linked doc_id) of every document.

    A document without words or text has no shingles and is linked with nothing, not even
    with its like. Rows without an id take part in links, but never name a component unless
    all its rows lack one.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = texts(docs)
    path = job_dir(spark, "shingle_sets")
    _describe(rows, CountTables(rows, _counted, {0: BLOOM}, least=2)).write.parquet(path)
    sets = spark.read.schema(_SETS).parquet(path)

    family = _families(sets.where("size(rare) > 0"))
    sizes = family.groupBy("family").agg(F.count("*").alias("size"))
    bodies = sets.where("shingles IS NOT NULL").select("set_id", "own", "shingles").dropDuplicates(["set_id"])
    members = bodies.join(family, "set_id").join(sizes, "family")
    compared_path = job_dir(spark, "shingle_families")
    _typical(members).write.parquet(compared_path)
    compared = spark.read.schema("set_id long, family long, size long, hub long, shingles binary, near boolean").parquet(compared_path)

    shards = F.ceil(F.col("size") / SHARD_SETS).cast("int")
    label = F.when(F.col("near"), F.col("hub")).otherwise(F.col("set_id")).alias("label")
    # Families with members still apart; many small ones share a shard.
    open_families = compared.where("NOT near").select("family").distinct()
    waiting = compared.join(open_families, "family", "left_semi")
    n_shards = max(1, -(-waiting.count() // SHARD_SETS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard_of = lambda part: F.pmod(F.xxhash64("family", part), F.lit(n_shards)).alias("shard")
    own_part = F.pmod(F.xxhash64("set_id"), shards).cast("int")
    indexed = waiting.select("set_id", label, "shingles", F.lit(False).alias("query"), shard_of(own_part))
    searches = waiting.where("NOT near").withColumn("part", F.explode(F.sequence(F.lit(0), shards - 1)))
    searches = searches.select("set_id", label, "shingles", F.lit(True).alias("query"), shard_of(F.col("part")))
    found = indexed.unionAll(searches).groupBy("shard").applyInPandas(_search, _LINKS)

    hub_links = compared.where("near").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    groups = components(hub_links.unionAll(found)).select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    distinct_sets = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classed = distinct_sets.join(groups, "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    least = classed.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classed.join(least, "class").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
