"""Remove long passages that occur more than once, with suffix arrays over text shards.

A repeat is a string of LENGTH bytes that starts anywhere else in the corpus too. Almost all
text has none, so suffix arrays are built only where one is possible:

1. Winnowing gives every LENGTH-byte window an anchor that depends on the window's content
   alone, so equal windows have equal anchors. A stretch is the run of windows with one anchor.
2. Anchors and whole stretches are counted over the corpus. If a whole stretch occurs twice,
   all its windows are repeats; if its anchor occurs once, none is.
3. The other stretches, mostly the edges of copied passages, go to shards by anchor. Each shard
   sorts its suffixes (Larsson-Sadakane), takes the common prefixes of neighbours (Kasai), and
   finds the windows that occur twice.
4. An anchor with very many different stretches is dealt to several shards, whose sorted
   windows are then merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import free_worker_memory, prepare, texts
from gazette.llm.frequency import EXACT, MARKED, CountTables
from gazette.llm.hashing import BYTE_CODES, least_positions, mix, run_hashes, running_totals, window_hashes
from gazette.session import job_dir

LENGTH = 200
GRAM = 96
BLOCK = 1 << 15  # windows hashed at once
SHARD_BYTES = 1_000_000
SPREAD = 4_000  # stretches of one anchor that a shard takes
GROUP_CHARS = 2_000_000

_ANCHOR, _STRETCH = 0, 1
_SPANS = "row_key long, starts array<long>, ends array<long>"
_FOUND = f"{_SPANS}, anchor long, parts int, sought boolean, body binary"
_DIGESTS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the data, and the 8 bytes at each position.

    Suffixes start sorted by 5 bytes. Each round sorts only groups that are still tied, by
    the rank of what follows the bytes already compared, which doubles those.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words |= padded[i : i + n] << np.uint64(56 - 8 * i)
    order = _order(words >> np.uint64(24), 40)
    prefix = words[order] >> np.uint64(24)
    new = np.concatenate([[True], prefix[1:] != prefix[:-1]])[:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done, bits = 5, (n + 1).bit_length()
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        those = order[tied]
        keys = (rank[those] << bits) | (rank[np.minimum(those + done, n)] + 1)
        by = _order(keys, 2 * bits)
        those, keys = those[by], keys[by]
        order[tied] = those  # groups are contiguous, so each keeps its own places
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[those] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        done *= 2
    return order, words


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Positions of the keys in ascending order; keys have at most ``bits`` bits.

    Where key and position fit into one integer, sorting those is several times faster.
    """
    room = len(keys).bit_length()
    if bits + room > 63:
        return np.argsort(keys)
    joined = np.sort((keys.astype(np.int64) << room) | np.arange(len(keys)))
    return joined & ((1 << room) - 1)


def same_as_before(order: np.ndarray, words: np.ndarray, depth: int = LENGTH, lane: int = 128) -> np.ndarray:
    """Whether each sorted suffix shares its first ``depth`` bytes with the one sorted before it.

    Kasai's rule: moving on by one byte loses at most one byte of the common prefix, so
    little is compared twice. The text is cut into lanes that advance together. Prefixes are
    compared 8 bytes at a time and known to that precision, which ``depth`` is a multiple of.
    """
    n = len(order)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    words = np.concatenate([words, np.zeros(depth + 1, np.uint64)])
    begin = np.arange(0, n, lane)
    shared, out = np.zeros(len(begin), np.int64), np.zeros(n, bool)
    for step in range(min(lane, n)):
        at = begin[begin + step < n] + step
        other, have = before[at], np.maximum(shared[: len(at)] - 1, 0)
        live = np.arange(len(at))
        while len(live):
            offset = np.minimum(have[live], depth - 8)
            equal = words[at[live] + offset] == words[other[live] + offset]
            live = live[equal]
            have[live] = offset[equal] + 8
            live = live[have[live] < depth]
        shared[: len(at)] = have
        out[at] = (have >= depth) & (np.maximum(at, other) <= n - depth)
    return out[order]


def repeated_starts(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Of the valid starts, whether their LENGTH bytes also begin at another valid start."""
    order, words = suffix_order(data)
    block = np.cumsum(~same_as_before(order, words))
    counted = np.bincount(block, valid[order])
    out = np.zeros(len(data), bool)
    out[order] = counted[block] > 1
    return out & valid


def stretches(data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start, and hash of each stretch of the texts that ``data`` joins.

    Many short texts cost no more than a long one: hashes run over all texts in blocks that
    fit a core's cache, and windows that cross from one text into the next are left out.
    """
    codes, ends = np.frombuffer(data, np.uint8), np.cumsum(sizes)
    inside, opens = np.ones(len(codes), bool), np.zeros(len(codes), bool)
    for begin, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        inside[max(begin, end - LENGTH + 1) : end] = False
        if end - begin >= LENGTH:
            opens[begin] = True
    found, before = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64))], -1
    for a in range(0, len(codes) - LENGTH + 1, BLOCK):
        totals = running_totals(BYTE_CODES[codes[a : a + BLOCK + LENGTH]])  # the next block's first window tells what ends here
        grams = run_hashes(totals, GRAM)
        at = least_positions(grams, LENGTH - GRAM + 1)
        here, new = inside[a : a + len(at)], opens[a : a + len(at)].copy()
        new[0] |= at[0] + a != before
        new[1:] |= at[1:] != at[:-1]
        first = np.flatnonzero((new & here)[:BLOCK])
        last = np.flatnonzero((np.append(new[1:] | ~here[1:], True) & here)[:BLOCK])
        found.append((mix(grams[at[first]]), first + a, run_hashes(totals, LENGTH, first), last + a, run_hashes(totals, LENGTH, last)))
        before = int(at[:BLOCK][-1]) + a
    anchor, first, head, last, tail = (np.concatenate(x) for x in zip(*found, strict=True))
    # The first and the last window overlap, so they and their distance tell all of a stretch.
    return anchor, first, last, mix(mix(head) + tail + (last - first).astype(np.uint64))


def _read(texts: pd.Series) -> tuple[bytes, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The joined bytes of texts, where each begins, and their stretches."""
    bodies = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes, data = np.array([len(b) for b in bodies], np.int64), b"".join(bodies)
    return data, np.cumsum(sizes) - sizes, stretches(data, sizes)


def _texts_of(begin: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which text each stretch belongs to."""
    return np.searchsorted(begin, first, side="right") - 1


def _keys(batch: pd.DataFrame) -> dict:
    """Anchors and stretches to count; a stretch's mark later picks one of its copies."""
    _, begin, (anchor, first, _, whole) = _read(batch["text"])
    return {_ANCHOR: anchor, _STRETCH: (whole, batch["row_key"].to_numpy()[_texts_of(begin, first)] & 0xFFFFFFFF)}


def _sift(rows: DataFrame, tables: CountTables, spread: int) -> DataFrame:
    """Spans known to repeat, and the stretches that shards must compare."""
    count = tables.reader()

    def sift(batch: pd.DataFrame) -> pd.DataFrame:
        data, begin, (anchor, first, last, whole) = _read(batch["text"])
        anchors, anchor_at = np.unique(anchor, return_inverse=True)
        wholes, whole_at = np.unique(whole, return_inverse=True)
        found = count({_ANCHOR: anchors, _STRETCH: wholes})
        of_anchor, of_whole, mark = found[_ANCHOR][anchor_at], found[_STRETCH][0][whole_at], found[_STRETCH][1][whole_at]
        text = _texts_of(begin, first)
        keys, start, stop = batch["row_key"].to_numpy()[text], first - begin[text], last + LENGTH - begin[text]
        known = of_whole > 1
        out = []
        at = np.flatnonzero(known)
        for those in np.split(at, np.flatnonzero(np.diff(text[at])) + 1) if len(at) else ():
            out.append((keys[those[0]], start[those], stop[those], None, None, None, None))
        varied = of_anchor > np.maximum(of_whole, 1)
        # Of a stretch with copies one is enough, even where its document has it many times.
        marked = np.flatnonzero(varied & known & (mark == keys & 0xFFFFFFFF))
        marked = marked[np.unique(whole_at[marked], return_index=True)[1]]
        for i in np.concatenate([np.flatnonzero(varied & ~known), marked]).tolist():
            piece = data[first[i] : last[i] + LENGTH]
            out.append((keys[i], start[i : i + 1], None, int(anchor[i : i + 1].view(np.int64)[0]), -(-int(of_anchor[i]) // spread), not known[i], piece))
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in _FOUND.split(", ")])
        return frame.astype({"anchor": "Int64", "parts": "Int32", "sought": "boolean"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker_memory()
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["text"].str.len().sum()
            if size >= GROUP_CHARS:
                yield sift(pd.concat(held, ignore_index=True))
                held, size = [], 0
        if held and sum(map(len, held)):
            yield sift(pd.concat(held, ignore_index=True))

    return rows.mapInPandas(run, _FOUND)


def _spans(row_key: int, begin: int, hit: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Spans covered by the repeated windows of a stretch that begins at a text position."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return row_key, begin + edge[::2], begin + edge[1::2] - 1 + LENGTH


def _search_shard(group: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows among the stretches of one shard."""
    free_worker_memory()
    sizes = group["body"].str.len().to_numpy()
    data = np.frombuffer(b"".join(group["body"]), np.uint8)
    begin = np.cumsum(sizes) - sizes
    # Windows stay within their stretch; its last LENGTH - 1 bytes start none.
    valid = np.ones(len(data), bool)
    for end in (begin + sizes).tolist():
        valid[end - LENGTH + 1 : end] = False
    hit = repeated_starts(data, valid)
    rows = []
    for key, starts, sought, a, n in zip(group["row_key"], group["starts"], group["sought"], begin, sizes, strict=True):
        if sought and hit[a : a + n].any():
            rows.append(_spans(key, int(starts[0]), hit[a : a + n]))
    return pd.DataFrame(rows, columns=["row_key", "starts", "ends"])


def _windows(body: bytes) -> np.ndarray:
    return mix(window_hashes(BYTE_CODES[np.frombuffer(body, np.uint8)], LENGTH))


def _list_windows(group: pd.DataFrame) -> pd.DataFrame:
    """Sorted distinct windows of one part of an anchor's stretches, cut to as many ranges as parts."""
    windows, parts = np.unique(np.concatenate([_windows(b) for b in group["body"]])), int(group["parts"].iloc[0])
    cuts = np.searchsorted(windows, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
    pieces = np.split(windows, cuts)
    anchor, part = group["anchor"].iloc[0], group["part"].iloc[0]
    return pd.DataFrame([(anchor, part, i, p.tobytes()) for i, p in enumerate(pieces)], columns=["anchor", "part", "range", "windows"])


def _merge_lists(group: pd.DataFrame) -> pd.DataFrame:
    """For each part, its windows in one range that other parts have too.

    Each sorted list is looked up by binary search in the union of those before it, then the
    other way round.
    """
    lists = [np.frombuffer(w, np.uint64) for w in group["windows"]]
    shared = [np.zeros(len(w), bool) for w in lists]
    for turn in (range(len(lists)), range(len(lists) - 1, -1, -1)):
        union = np.empty(0, np.uint64)
        for i in turn:
            place = np.searchsorted(union, lists[i])
            there = place < len(union)
            there[there] = union[place[there]] == lists[i][there]
            shared[i] |= there
            union = np.insert(union, place[~there], lists[i][~there])
    return group[["anchor", "part"]].assign(windows=[w[s].tobytes() for w, s in zip(lists, shared, strict=True)])


def _apply_shared(stretch: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """Spans of one part's stretches whose windows other parts have."""
    known = np.concatenate([np.frombuffer(w, np.uint64) for w in shared["windows"]] + [np.empty(0, np.uint64)])
    rows = []
    for key, starts, body in stretch.loc[stretch["sought"].astype(bool), ["row_key", "starts", "body"]].itertuples(index=False):
        hit = np.isin(_windows(body), known)
        if hit.any():
            rows.append(_spans(key, int(starts[0]), hit))
    return pd.DataFrame(rows, columns=["row_key", "starts", "ends"])


def with_repeats(docs: DataFrame, *keep: str, spread: int = SPREAD) -> DataFrame:
    """``keep`` columns, doc_id and text, with the sorted starts and ends of repeats in its bytes.

    Rows are told apart by a hash of id and text. Rows that are equal in both repeat each
    other like any two equal texts. A shard takes ``spread`` stretches of one anchor.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = texts(docs, *keep).withColumn("row_key", F.xxhash64("doc_id", "text"))
    narrow = rows.select("row_key", "text")
    path = job_dir(spark, "repeats")
    tables = CountTables(narrow, lambda: _keys, {_ANCHOR: EXACT, _STRETCH: MARKED}, least=2)
    _sift(narrow, tables, spread).write.parquet(path)
    found = spark.read.schema(_FOUND).parquet(path)

    open_ = found.where("body IS NOT NULL").drop("ends")
    part = F.pmod(F.xxhash64("row_key", F.col("starts")[0]), "parts").alias("part")
    dealt = open_.select("*", part)
    n_shards = max(1, -(-(open_.agg(F.sum(F.length("body"))).first()[0] or 0) // SHARD_BYTES))
    shard = F.pmod(F.xxhash64("anchor", "part"), F.lit(n_shards))
    in_shards = dealt.groupBy(shard.alias("shard")).applyInPandas(_search_shard, _SPANS)

    wide = dealt.where("parts > 1")
    lists = wide.groupBy("anchor", "part").applyInPandas(_list_windows, "anchor long, part long, range int, windows binary")
    shared = lists.groupBy("anchor", "range").applyInPandas(_merge_lists, "anchor long, part long, windows binary")
    across = wide.groupBy("anchor", "part").cogroup(shared.groupBy("anchor", "part")).applyInPandas(_apply_shared, _SPANS)

    spans = found.where("body IS NULL").select("row_key", "starts", "ends").unionAll(in_shards).unionAll(across)
    by_row = spans.groupBy("row_key").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    return rows.join(by_row, "row_key", "left").drop("row_key")


def removed_bytes(size: int, starts: np.ndarray | None, ends: np.ndarray | None) -> np.ndarray:
    """Which bytes of a text lie in any of its repeats."""
    edges = np.zeros(size + 1, np.int64)
    if starts is not None:
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
    return np.cumsum(edges)[:size] > 0


def kept_digests(docs: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Per document: its bytes, how many lie in repeats, in how many runs, and a digest of the rest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in batch[["doc_id", "text", "starts", "ends"]].itertuples(index=False):
                body = text.encode("utf-8", "surrogatepass")
                if starts is None:
                    rows.append((doc_id, len(body), 0, 0, hashlib.sha256(body).hexdigest()))
                    continue
                data = np.frombuffer(body, np.uint8)
                gone = removed_bytes(len(data), starts, ends)
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _DIGESTS.split(", ")])

    return with_repeats(docs, spread=spread).mapInPandas(run, _DIGESTS)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeats cut out of their texts, ``n_chars`` (if there) set anew.

    A character is cut if all its bytes lie in repeats. Null texts become empty.
    """
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}  # no clash with the names used here

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        kept = []
        for text, begin, end in zip(texts, starts, ends, strict=True):
            if begin is None:
                kept.append(text)
                continue
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            gone = removed_bytes(len(data), begin, end)
            lead = np.flatnonzero((data & 0xC0) != 0x80)
            whole = np.repeat(np.minimum.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
            kept.append(data[~whole].tobytes().decode("utf-8", "surrogatepass"))
        return pd.Series(kept, dtype="object")

    named = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    left = with_repeats(named, *others.values()).withColumn("text", cut("text", "starts", "ends"))
    if "n_chars" in others:
        left = left.withColumn(others["n_chars"], F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return left.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeats leaves of all ``documents``."""
    return kept_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
