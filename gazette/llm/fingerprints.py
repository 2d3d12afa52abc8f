"""Document fingerprints by winnowing, and likeness between a document and its neighbours.

Every run of GRAM code points is hashed, and of every WINDOW consecutive hashes the least is
kept with its position, the rightmost on ties. Two texts that share any stretch of
GRAM + WINDOW - 1 code points therefore share a kept hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import map_rows, prepare, texts
from gazette.llm.hashing import mix, window_hashes, winnow

GRAM = 12
WINDOW = 48

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Kept (hash, at) pairs of a text, in order of position; an empty text has none.

    A text shorter than one gram is hashed as a whole. Short texts use smaller windows, which
    keep all that the full window would keep and more, so the guarantee holds between any two.
    """
    codes = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1))
    hashes = mix(window_hashes(codes, max(1, min(gram, len(codes)))))
    at = winnow(hashes, max(1, min(window, len(hashes) // 16)))
    kept = np.empty(len(at), [("hash", "<u4"), ("at", "<u4")])
    kept["hash"], kept["at"] = hashes[at] >> np.uint64(32), at
    return kept


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct kept hashes of two fingerprints that both have; 1 if neither has any."""
    one, two = np.unique(a["hash"]), np.unique(b["hash"])
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both / (len(one) + len(two) - both) if len(one) + len(two) else 1.0


def _encoded(kept: np.ndarray) -> str:
    return base64.b64encode(kept.tobytes()).decode()


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint of every document: doc_id, hashes array<long>, positions array<long>."""
    prepare(docs.sparkSession)

    def build():
        def apply(batch: pd.DataFrame) -> pd.DataFrame:
            kept = [fingerprint(t, gram, window) for t in batch["text"]]
            return pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [k["hash"].astype("i8") for k in kept], "positions": [k["at"].astype("i8") for k in kept]})

        return apply

    return map_rows(texts(docs), build, "doc_id long, hashes array<long>, positions array<long>")


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents dealt to id ranges, so that each range also holds the row that follows its last.

    Adds ``span`` (the range) and ``follower`` (true on the extra row). The last document is
    followed by the first. Only the range limits and each range's least id reach the driver.
    """
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    limits = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<long>")
    spans = docs.withColumn("span", F.size(F.filter(limits, lambda cut: cut <= F.col("doc_id"))))
    least = sorted(tuple(r) for r in spans.groupBy("span").agg(F.min("doc_id")).collect())
    before = [r[0] for r in least[-1:] + least[:-1]]
    opens = F.lit(None).cast("int")
    if least:
        starts = F.create_map(*[F.lit(x) for (_, first), span in zip(least, before, strict=True) for x in (first, span)])
        opens = starts[F.col("doc_id")]
    own = F.struct(F.col("span").alias("span"), F.lit(False).alias("follower"))
    extra = F.struct(opens.alias("span"), F.lit(True).alias("follower"))
    places = F.when(opens.isNull(), F.array(own)).otherwise(F.array(own, extra))
    return spans.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")


def compare_neighbours(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document, its edited text and the document that follows it.

    The edited text has the last quarter of the code points replaced by as many from the
    start of the next document, in ascending doc_id; rows that share an id follow each other
    by their text. Rows without an id have no place in that order: an empty text follows each.
    Text is shuffled once. A single document is its own successor.
    """
    spark = docs.sparkSession
    prepare(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(docs)
    dealt = with_next(rows.where("doc_id IS NOT NULL"), parts)
    ordered = dealt.repartition(parts, "span").sortWithinPartitions("span", "follower", "doc_id", "text")

    def row(doc: tuple, following: tuple) -> tuple:
        (doc_id, text, own), (_, next_text, next_own) = doc, following
        keep = len(text) - len(text) // 4
        edited = text[:keep] + next_text[: len(text) - keep]
        changed = fingerprint(edited, gram, window)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, _encoded(own), _encoded(changed), likeness(own, changed), likeness(own, next_own)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        span, last = None, None
        for batch in batches:
            out = []
            for doc_id, text, at, follower in batch[["doc_id", "text", "span", "follower"]].itertuples(index=False):
                if at == span and last is None:  # further rows with the follower's id
                    continue
                doc = (doc_id, text, fingerprint(text, gram, window))
                if at == span:
                    out.append(row(last, doc))
                span, last = at, None if follower else doc
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    def run_alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = (None, "", fingerprint("", gram, window))
        for batch in batches:
            out = [row((None, text, fingerprint(text, gram, window)), nothing) for text in batch["text"]]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    return ordered.mapInPandas(run, RESULT).unionAll(rows.where("doc_id IS NULL").mapInPandas(run_alone, RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, of their edited texts, and their likeness."""
    return compare_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))
