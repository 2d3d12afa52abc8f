"""Phrases whose words occur together far more often than apart.

Text is cut into pieces at punctuation and line breaks, and pieces into words. Each task counts
stripes: a prefix of one to four words, with an associative counter of the words that follow it.
Stripes of equal prefixes are then added up entry by entry. The entries of a stripe are the counts
of the longer phrases, the sum of a word's stripe is the count of the word, and the largest entry
says whether the prefix ever stands without that next word.

A phrase is frequent only if every shorter phrase in it is. So the text is read three times: for
pairs of words, for triples made of frequent pairs, and for longer phrases made of frequent
triples. Tasks know those from a bitmap of fixed size. It never misses one; a wrong hit only costs
a count that is dropped later.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.llm.common import prepare
from gazette.session import job_dir

LONGEST = 5
LEAST = 100
TOP = 2000
BITMAP_BITS = 1 << 27
PORTION_BYTES = 8_000_000  # text counted at once; a piece is never cut
SHARD_CHARS = 12_000_000  # text behind the stripes that are added up together
HOT_SHARE = 1000  # a word is hot if more than one word in so many is this one
HOT_PARTS = 64

_BREAK = b"\xff"  # occurs in no UTF-8 text
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)
_STRIPE = "lang string, prefix binary, part int, next binary, n array<int>"
_NO_WORD = 0
_STEP = 1_000_003  # odd, so that every word of a phrase changes its place in the bitmap
_ID = 28  # bits of a word's number within a portion


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Language, word ids in text order, the words by id, and their hashes. Id 0 is a break."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def numbered(lang: str) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
        data = _BREAK.join([*held.pop(lang), b""]).lower().translate(_BREAKS)
        size.pop(lang)
        begin = 0
        while begin < len(data):
            end = data.find(_BREAK, begin + PORTION_BYTES) + 1 or len(data)
            words = data[begin:end].replace(_BREAK, b" \xff ").split()
            ids: dict[bytes, int] = defaultdict()
            ids.default_factory = ids.__len__
            ids[_BREAK] = _NO_WORD
            found = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
            del words
            yield lang, found, pa.array(list(ids), pa.binary()), np.fromiter(map(zlib.crc32, ids), np.int64, len(ids))
            begin = end

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            held[lang].append(text)
            size[lang] += len(text) + 1
            if size[lang] >= PORTION_BYTES:
                yield from numbered(lang)
    for lang in list(held):
        yield from numbered(lang)


def _hot_words(texts: DataFrame) -> frozenset[int]:
    """Hashes of words that are common in the first texts of each task; at most HOT_SHARE words.

    They only decide which stripes are split between tasks, never a count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(b" ".join(batch["text"].to_pylist()).lower().translate(_BREAKS).replace(_BREAK, b" ").split())
            total = words.total()
            often = [{"word": zlib.crc32(w), "n": n, "words": 0} for w, n in words.items() if n * HOT_SHARE > total]
            yield pa.RecordBatch.from_pylist([*often, {"word": 0, "n": 0, "words": total}])
            return

    found = texts.mapInArrow(run, "word bigint, n bigint, words bigint")
    total = found.agg(F.sum("words")).first()[0] or 0
    return frozenset(row.word for row in found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * HOT_SHARE > total).collect())


def _bitmap(phrases: DataFrame) -> Broadcast:
    """The places of all (lang, phrase) in a bitmap: 16 MB, however many phrases there are."""
    words = F.transform(F.split(F.col("phrase").cast("string"), " "), lambda w: F.crc32(w.cast("binary")))
    place = F.aggregate(words, F.crc32(F.col("lang").cast("binary")), lambda done, word: (done * _STEP + word) % BITMAP_BITS) + 1
    buckets = phrases.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.ravel())


def _begins(bitmap: np.ndarray, lang: str, ids: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether a phrase of ``size`` words of the bitmap begins at each place of the text."""
    count = max(0, len(ids) - size + 1)
    place, whole = np.full(count, zlib.crc32(lang.encode()), np.int64), np.zeros(len(ids) + size, bool)
    whole[:count] = True
    for i in range(size):
        place = (place * _STEP + hashes[ids[i : i + count]]) % BITMAP_BITS
        whole[:count] &= ids[i : i + count] != _NO_WORD
    whole[:count] &= (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return whole


def _stripes(lang: str, prefix: np.ndarray, prefixes: pa.Array, follower: np.ndarray, words: pa.Array, part: np.ndarray | int = 0) -> pa.RecordBatch:
    """Counters of the followers of each prefix. An empty word stands for no follower."""
    keys, counts = np.unique(prefix << _ID + 7 | part << _ID | follower, return_counts=True)
    first = np.flatnonzero(np.diff(keys >> _ID, prepend=-1))
    follower = keys & (1 << _ID) - 1
    offsets = pa.array(np.append(first, len(keys)), pa.int32())
    following = pc.fill_null(words.take(pa.array(follower, mask=follower == _NO_WORD)), b"")
    columns = [
        pa.array([lang] * len(first), pa.string()), prefixes.take(pa.array(keys[first] >> _ID + 7)), pa.array(keys[first] >> _ID & 127, pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, following), b" "), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next", "n"])


def _after_words(hot: frozenset[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of single words. Those of hot words are split by the next word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words, hashes in _portions(batches):
            split = np.array([h in hot for h in hashes.tolist()])
            at = np.flatnonzero(ids != _NO_WORD)
            follower = np.append(ids, _NO_WORD)[at + 1]
            yield _stripes(lang, ids[at], words, follower, words, np.where(split[ids[at]], hashes[follower] % HOT_PARTS, 0))

    return run


def _after_phrases(frequent: Broadcast, size: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of prefixes of ``size`` words and more, along runs of frequent phrases of that size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words, hashes in _portions(batches):
            begins = _begins(frequent.value, lang, ids, hashes, size)
            at = np.flatnonzero(begins[:-1] & begins[1:])
            phrase, texts = ids[at], words
            for length in range(1, longest):
                if length >= size:
                    at, phrase = (x[begins[at + length - size + 1]] for x in (at, phrase))
                    yield _stripes(lang, phrase, texts, ids[at + length], words)
                keys, phrase = np.unique(phrase << _ID | ids[np.minimum(at + length, len(ids) - 1)], return_inverse=True)
                texts = pc.binary_join_element_wise(texts.take(pa.array(keys >> _ID)), words.take(pa.array(keys & (1 << _ID) - 1)), b" ")

    return run


def _merged(stripes: DataFrame, shards: int, least: int) -> DataFrame:
    """Stripes added up entry by entry: a prefix with its frequent next words, and its sum with none.

    The parts of a split stripe stay apart, each with its share of the sum.
    """

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        following = pc.split_pattern(rows["next"], b" ")
        at = pc.list_parent_indices(following)
        flat = pa.table({
            "lang": rows["lang"].take(at), "prefix": rows["prefix"].take(at), "part": rows["part"].take(at),
            "next": pc.list_flatten(following), "n": pc.list_flatten(rows["n"]),
        })
        entries = flat.group_by(["lang", "prefix", "part", "next"]).aggregate([("n", "sum")])
        sums = entries.group_by(["lang", "prefix", "part"]).aggregate([("n_sum", "sum")])
        often = entries.filter(pc.and_(pc.not_equal(entries["next"], b""), pc.greater_equal(entries["n_sum"], least)))
        none = pa.nulls(len(sums), pa.binary())
        return pa.table({
            "lang": pa.chunked_array([*sums["lang"].chunks, *often["lang"].chunks], pa.string()),
            "prefix": pa.chunked_array([*sums["prefix"].chunks, *often["prefix"].chunks], pa.binary()),
            "next": pa.chunked_array([none, *often["next"].chunks], pa.binary()),
            "n": pa.chunked_array([*sums["n_sum_sum"].chunks, *often["n_sum"].chunks], pa.int64()),
        })

    shard = F.pmod(F.xxhash64("lang", "prefix", "part"), F.lit(shards))
    return stripes.groupBy(shard.alias("shard")).applyInArrow(merge, "lang string, prefix binary, next binary, n bigint")


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = job_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to ``longest`` words found ``least`` times: lang, phrase, size, n.

    The second table has the number of all words by language: lang, words.
    """
    prepare(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    shards = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS + 1

    def longer(stripes: DataFrame) -> DataFrame:
        phrase = F.concat("prefix", F.lit(b" "), "next")
        return stripes.where("next is not null").select("lang", phrase.cast("string").alias("phrase"), "n")

    def stored(count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], name: str) -> DataFrame:
        return _stored(_merged(texts.mapInArrow(count, _STRIPE), shards, least), name)

    after_words = stored(_after_words(_hot_words(texts)), "word_stripes")
    words = after_words.where("next is null").groupBy("lang", F.col("prefix").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    totals = _stored(words.groupBy("lang").agg(F.sum("n").alias("words")), "word_totals")
    counts = words.where(F.col("n") >= least).unionAll(longer(after_words))
    sizes = [size for size in (2, 3) if size < longest]
    for size in sizes:
        frequent = _bitmap(counts.where(F.size(F.split("phrase", " ")) == size))
        upto = longest if size == sizes[-1] else size + 1
        counts = counts.unionAll(longer(stored(_after_phrases(frequent, size, upto), "phrase_stripes")))
    return _stored(counts.withColumn("size", F.size(F.split("phrase", " "))), "phrase_counts"), totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut in two at the place
    where its parts, found l and r times, explain it best; with n words in the language its score
    is 1000 * a * n / (l * r), rounded down. Phrases that only ever occur inside one longer phrase
    are left out. Ties are broken by count, then by phrase.

    Texts and languages may be null (empty and ``und``). Repeated rows count as often as they
    occur. Without text the result is empty. Other columns of ``docs`` play no part.
    """
    counts, totals = phrase_counts(docs, least, longest)
    whole = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    span = lambda begin, length: F.array_join(F.slice(F.split("phrase", " "), begin, length), " ")
    inner = F.array(span(F.lit(1), F.col("size") - 1), span(F.lit(2), F.col("size") - 1))
    longer = whole.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = whole.join(longer, ["lang", "phrase"], "left").where("most is null or most < a")
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"head": span(F.lit(1), F.col("k")), "tail": span(F.col("k") + 1, F.col("size") - F.col("k"))})
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", (exact("a") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)") * exact("words")).withColumn("below", exact("l") * exact("r"))
    best = cuts.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    scored = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of all documents by language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
